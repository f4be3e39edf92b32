"""Watch for requests that no longer look like the trips the model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.operators.stats import ranked_values, stacked_values
from roadcast.plans.predictions import distinct_requests
from roadcast.sources.requests import parse_requests
from roadcast.sources.tables import REQUEST_NUMERIC_FIELDS, read_table

LEAST_SHARE = 0.0001


def decile_limits(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column (``_name``) its distinct decile values in order, least and greatest value."""
    p, n = F.col("_p"), F.col("_n")
    # The smallest value with i/10 of the rows at or below it stands at position ceil(i n / 10) - 1.
    tenth = F.exists(F.sequence(F.lit(1), F.lit(9)), lambda i: F.floor((i * n + 9) / 10) - 1 == p)
    ends = ranked_values(df, cols).withColumn("_tenth", tenth).where("_tenth OR _p = 0 OR _p = _n - 1")
    return ends.groupBy("_name").agg(
        F.sort_array(F.collect_set(F.when(F.col("_tenth"), F.col("_value")))).alias("_limits"),
        F.min("_value").alias("_least"), F.max("_value").alias("_greatest"))


def check_request_drift(spark: SparkSession, base: str) -> DataFrame:
    """Population stability index of each numeric request field, week by week.

    Bins end at the deciles of the training trips. ``outside_share`` is the share of request
    values beyond the range of the trips.
    """
    trips = read_table(spark, base, "trips")
    # One row per field: always small enough to broadcast.
    limits = F.broadcast(decile_limits(trips, REQUEST_NUMERIC_FIELDS).checkpoint())
    requests = parse_requests(distinct_requests(spark, base)).where(F.col("error").isNull()).withColumn(
        "week_start", F.to_date(F.date_trunc("week", "received_at")))
    bin_of = F.size(F.filter("_limits", lambda limit: limit < F.col("_value"))).alias("bin")

    trained = stacked_values(trips, REQUEST_NUMERIC_FIELDS).join(limits, "_name").groupBy("_name", bin_of).agg(
        F.count(F.lit(1)).alias("_trained"))
    seen = stacked_values(requests, REQUEST_NUMERIC_FIELDS, "week_start").join(limits, "_name").groupBy(
        "_name", "week_start", bin_of).agg(
        F.count(F.lit(1)).alias("_seen"),
        F.count_if(~F.col("_value").between(F.col("_least"), F.col("_greatest"))).alias("_outside"))
    weeks = seen.groupBy("_name", "week_start").agg(
        F.sum("_seen").alias("n_values"), F.sum("_outside").alias("_outside"))
    totals = trained.groupBy("_name").agg(F.sum("_trained").alias("_all"))
    bins = weeks.join(limits, "_name").join(totals, "_name").withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.size("_limits"))))
    cells = bins.join(trained, ["_name", "bin"], "left").join(
        seen.drop("_outside"), ["_name", "week_start", "bin"], "left")

    def share(part: str, whole: str):
        return F.greatest(F.coalesce(part, F.lit(0)) / F.col(whole), F.lit(LEAST_SHARE))

    p, q = share("_trained", "_all"), share("_seen", "n_values")
    return cells.groupBy(F.col("_name").alias("feature"), "week_start").agg(
        F.first("n_values").alias("n_values"),
        F.sum((q - p) * F.log(q / p)).alias("psi"),
        (F.first("_outside") / F.first("n_values")).alias("outside_share"))
