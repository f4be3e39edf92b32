"""The augmented training table: prepared observations scaled, copied with jitter and repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.functions import draws
from roadcast.functions.scalar import clip, round_even
from roadcast.operators.clean import distinct_by_key
from roadcast.operators.ordering import fill_forward_backward, positions
from roadcast.operators.scaling import apply_min_max, fit_min_max
from roadcast.operators.stats import impute_mean
from roadcast.plans.observations import observations, prepare_observations, weekday_effects
from roadcast.session import broadcast_if_small, materialize, work_path

SCALED = ["traffic_distance_m", "traffic_duration_min", "no_traffic_duration_min", "temp", "tempmin",
          "tempmax", "humidity", "windspeed", "conditions", "traffic_pressure", "traffic_efficiency"]
SEED = 42


def ranked_text(df: DataFrame, col: str, missing: str = "nan") -> DataFrame:
    """``col`` as the 0-based rank of its text among the distinct ones; NULL reads as ``missing``."""
    df = df.withColumn(col, F.coalesce(col, F.lit(missing)))
    ranks = positions(df.select(col).distinct(), [col], pos_col="_rank")
    return df.join(broadcast_if_small(ranks), col).withColumn(col, F.col("_rank")).drop("_rank")


def jittered_copies(df: DataFrame, cols: list[str], key: str, copies: int, seed: int = SEED) -> DataFrame:
    """Each row as copy 0, and ``copies`` times with N(0, 0.05) on ``cols``, clipped to [0, 1]."""
    out = df.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies))))
    return out.withColumns({
        c: F.when(F.col("copy") == 0, F.col(c)).otherwise(
            clip(F.col(c) + draws.normal(0, 0.05, seed, f"jitter_{c}", key, "copy"), 0.0, 1.0))
        for c in cols})


def build_augmented_table(spark: SparkSession, base: str, copies: int = 3) -> DataFrame:
    """Prepared observations as a training table four times their size.

    In order: weather texts are coded, route ids filled in collection order, numbers scaled to
    [0, 1], rows copied with jitter and a random day, gaps filled with column means, and
    durations and pressures given the traffic of their weekday.
    """
    when = distinct_by_key(observations(spark, base).select("obs_id", "collected_at"), "obs_id")
    rows = ranked_text(prepare_observations(spark, base).join(when, "obs_id"), "conditions")
    rows = fill_forward_backward(rows, "route_id", ["collected_at", "obs_id"])
    rows = apply_min_max(rows, fit_min_max(rows, SCALED), SCALED)
    rows = jittered_copies(rows, SCALED, "obs_id", copies)
    drawn = draws.integer_between(1, 7, SEED, "day_of_week", "obs_id", "copy")
    day = F.when(F.col("copy") == 0, F.coalesce(F.col("weekday") + 1, drawn)).otherwise(drawn)
    rows = rows.withColumn("day_of_week", day.cast("int")).withColumns({
        "is_weekend": F.col("day_of_week").isin(6, 7).cast("int"),
        "weekday": F.col("day_of_week") - 1,
        "precip": F.lit(0.0),
    })
    rows = weekday_effects(impute_mean(rows, SCALED), SEED, ("obs_id", "copy"))
    out = rows.select("obs_id", "copy", F.col("route_id").cast("int"), "source", "destination",
                      *[round_even(c, 6).alias(c) for c in SCALED[:9]], "day_of_week", "is_weekend",
                      *[round_even(c, 6).alias(c) for c in SCALED[9:]])
    return materialize(out, work_path(spark, "augmented_table"))
