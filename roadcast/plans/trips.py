"""Jobs over the labelled trips table: summaries, features, scaling, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadcast.functions import draws
from roadcast.functions.scalar import (
    clip, congestion_pressure, day_part, efficiency, is_peak, round_even, speed_kmph,
    variant_base,
)
from roadcast.operators.clean import drop_repeats
from roadcast.operators.ordering import positions, quantile_bins, rank_first
from roadcast.operators.scaling import fit_min_max, fit_standard, apply_min_max, apply_standard
from roadcast.operators.splitting import balanced_weights, stratified_folds, stratified_split
from roadcast.operators.stats import (
    approx_medians, exact_medians, impute_mean, rank_groups_by_mean,
)
from roadcast.session import work_path
from roadcast.sources.tables import read_table

TRIP_NUMERIC = [
    "traffic_distance_m", "traffic_duration_min", "temp", "tempmin", "tempmax", "humidity",
    "windspeed", "conditions", "is_weekend", "traffic_pressure", "traffic_efficiency",
    "day_of_week", "hour_of_day",
]
SEED = 42


def trips(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "trips")


def distinct_trips(spark: SparkSession, base: str) -> DataFrame:
    """Trips equal in every column but trip_id count once (smallest trip_id kept)."""
    return drop_repeats(trips(spark, base), "trip_id")


def peak_offpeak_route_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per route and peak flag: trip count and mean duration, pressure and efficiency."""
    df = distinct_trips(spark, base).withColumn("is_peak", is_peak("hour_of_day"))
    return df.groupBy("route_id", "is_peak").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg("traffic_duration_min").alias("mean_duration_min"),
        F.avg("traffic_pressure").alias("mean_pressure"),
        F.avg("traffic_efficiency").alias("mean_efficiency"),
    )


def route_weekday_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per route and weekday: means and the duration relative to the route's own mean.

    The route means come from the per-(route, weekday) sums, so the trips are
    aggregated once and the route level is a second, tiny aggregate.
    """
    df = distinct_trips(spark, base)
    cell = df.groupBy("route_id", "day_of_week").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg("traffic_duration_min").alias("mean_duration_min"),
        F.avg("traffic_pressure").alias("mean_pressure"),
        F.sum("traffic_duration_min").alias("_sum_d"),
        F.count("traffic_duration_min").alias("_n_d"),
    )
    w = Window.partitionBy("route_id")
    route_mean = F.sum("_sum_d").over(w) / F.sum("_n_d").over(w)
    return cell.withColumn("duration_index", F.col("mean_duration_min") / route_mean).select(
        "route_id", "day_of_week", "n_trips", "mean_duration_min", "mean_pressure",
        "duration_index",
    )


def impute_weather_means(spark: SparkSession, base: str) -> DataFrame:
    cols = ["temp", "humidity", "windspeed"]
    return impute_mean(trips(spark, base).select("trip_id", *cols), cols)


def rank_conditions_by_duration(spark: SparkSession, base: str) -> DataFrame:
    r = rank_groups_by_mean(trips(spark, base), "conditions", "traffic_duration_min")
    return r.select("conditions", "n_rows", F.col("mean_value").alias("mean_duration_min"), "rank")


def typical_request(spark: SparkSession, base: str) -> DataFrame:
    """One row of exact medians of every numeric trip feature."""
    df = trips(spark, base).select(*TRIP_NUMERIC)
    return exact_medians(df, TRIP_NUMERIC)


APPROX_MEDIAN_COLUMNS = [
    "traffic_distance_m", "traffic_duration_min", "temp", "humidity", "windspeed",
    "traffic_pressure", "traffic_efficiency",
]


def approx_trip_feature_medians(spark: SparkSession, base: str) -> DataFrame:
    """Approximate medians (rank error well under 0.1%) in one aggregate pass."""
    return approx_medians(trips(spark, base), APPROX_MEDIAN_COLUMNS, accuracy=20_000)


def approx_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per route: exact row count and approximate p50 / p90 of duration."""
    return trips(spark, base).groupBy("route_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("traffic_duration_min", F.array(F.lit(0.5), F.lit(0.9)), 10_000)
        .alias("_q"),
    ).select(
        "route_id", "n_rows", F.col("_q")[0].alias("p50_duration_min"),
        F.col("_q")[1].alias("p90_duration_min"),
    )


def distance_quantile_bins(spark: SparkSession, base: str) -> DataFrame:
    """Whole-table distance rank (ties by trip_id) cut into four quantile bins."""
    df = trips(spark, base).select("trip_id", "traffic_distance_m")
    r = rank_first(df, "traffic_distance_m", "trip_id", rank_col="distance_rank")
    return r.select(
        "trip_id", F.col("distance_rank").cast("long"),
        quantile_bins(F.col("distance_rank"), F.col("_n"), 4).alias("distance_bin"),
    )


def slowest_routes_top20(spark: SparkSession, base: str) -> DataFrame:
    """The 20 routes with the highest mean duration; a top-k over one row per route."""
    means = trips(spark, base).groupBy("route_id").agg(
        F.avg("traffic_duration_min").alias("mean_duration_min")
    )
    top = means.orderBy(F.col("mean_duration_min").desc_nulls_last(), F.col("route_id")).limit(20)
    w = Window.orderBy(F.col("mean_duration_min").desc_nulls_last(), F.col("route_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), "route_id", "mean_duration_min"
    )


def time_of_day_features(spark: SparkSession, base: str) -> DataFrame:
    return trips(spark, base).select(
        "trip_id", is_peak("hour_of_day").alias("is_peak"), day_part("hour_of_day").alias("day_part")
    )


def trip_speed_features(spark: SparkSession, base: str) -> DataFrame:
    m, t = F.col("traffic_distance_m"), F.col("traffic_duration_min")
    return trips(spark, base).select(
        "trip_id",
        (m / 1000.0).alias("distance_km"),
        speed_kmph(m, t).alias("speed_kmph"),
        efficiency(m, t, "m_per_min").alias("m_per_min"),
        efficiency(m, t, "km_per_min").alias("km_per_min"),
    )


def check_congestion_pressure(spark: SparkSession, base: str) -> DataFrame:
    """Recomputed congestion pressure and whether the stored value agrees with it."""
    df = trips(spark, base)
    h = F.col("hour_of_day")
    expected = F.when(
        h.isNotNull(),
        congestion_pressure(
            "traffic_duration_min", F.col("traffic_distance_m") / 1000.0, "conditions",
            is_peak(h), variant_base("variant"),
        ),
    )
    stored = F.col("traffic_pressure")
    matches = F.abs(F.col("expected_pressure") - stored) <= 0.01 * F.abs(stored) + 0.002
    return df.select("trip_id", expected.alias("expected_pressure"), stored).select(
        "trip_id", "expected_pressure", matches.alias("matches")
    )


def balanced_class_weights(spark: SparkSession, base: str) -> DataFrame:
    return balanced_weights(trips(spark, base), "route_id")


MIN_MAX_COLUMNS = TRIP_NUMERIC


def min_max_scale_trips(spark: SparkSession, base: str) -> DataFrame:
    """Every numeric trip column but the label scaled to [0, 1]; the fitted state is saved."""
    df = trips(spark, base)
    state = fit_min_max(df, MIN_MAX_COLUMNS)
    state.write.parquet(work_path(spark, "min_max_state"))
    return apply_min_max(df, state, MIN_MAX_COLUMNS).select(
        "trip_id", "route_id", *[F.col(c).cast("double") for c in MIN_MAX_COLUMNS]
    )


STANDARD_COLUMNS = [
    "traffic_distance_m", "traffic_duration_min", "temp", "humidity", "windspeed",
    "traffic_pressure", "traffic_efficiency", "hour_of_day",
]


def standardize_trip_features(spark: SparkSession, base: str) -> DataFrame:
    """Population z-scores of the trip features; means and deviations are saved for scoring."""
    df = trips(spark, base)
    state = fit_standard(df, STANDARD_COLUMNS)
    state.write.parquet(work_path(spark, "standard_state"))
    return apply_standard(df, state, STANDARD_COLUMNS).select(
        "trip_id", *[F.col(c).cast("double") for c in STANDARD_COLUMNS]
    )


def seeded_shuffle(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Positions 1..n in a seeded pseudo-random order that ignores partitioning."""
    df = trips(spark, base).select("trip_id")
    df = df.withColumn("_h", F.xxhash64(F.lit(seed), F.lit("shuffle"), "trip_id"))
    out = positions(df, ["_h", "trip_id"], pos_col="_p")
    return out.select("trip_id", (F.col("_p") + 1).alias("position"))


def stratified_train_test_split(spark: SparkSession, base: str) -> DataFrame:
    df = trips(spark, base).select("trip_id", "route_id")
    return stratified_split(df, "route_id", "trip_id", 0.2, SEED).select(
        "trip_id", "route_id", "is_test"
    )


def stratified_five_folds(spark: SparkSession, base: str) -> DataFrame:
    df = trips(spark, base).select("trip_id", "route_id")
    return stratified_folds(df, "route_id", "trip_id", 5, SEED).select("trip_id", "route_id", "fold")


def oversample_scaled_trips(spark: SparkSession, base: str, factor: int = 3, seed: int = SEED) -> DataFrame:
    """The min-max scaled trips plus ``factor`` jittered copies of every row.

    Copies are an ``explode`` of a short sequence, so no row is shipped more
    than once. Numeric values get N(0, 0.05) noise clipped to [0, 1]; variant
    is drawn uniformly from its distinct values; day_of_week is a uniform
    integer 1..7 (as a double, like the scaled columns).
    """
    df = trips(spark, base)
    state = fit_min_max(df, MIN_MAX_COLUMNS)
    scaled = apply_min_max(df, state, MIN_MAX_COLUMNS)
    variants = (
        df.select("variant").distinct()
        .withColumn("_vi", F.row_number().over(Window.orderBy(F.col("variant").asc_nulls_last())) - 1)
    )
    n_var = variants.count()
    copies = scaled.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(factor))))
    k = [F.col("trip_id"), F.col("copy")]
    jitter = {
        c: F.when(F.col("copy") == 0, F.col(c)).otherwise(
            clip(F.col(c) + draws.normal(0, 0.05, seed, f"jitter_{c}", *k), 0.0, 1.0)
        )
        for c in MIN_MAX_COLUMNS if c != "day_of_week"
    }
    pick = F.floor(draws.uniform(seed, "variant", *k) * n_var).cast("long")
    out = copies.withColumns(jitter).withColumn("_vi", pick)
    out = out.join(F.broadcast(variants.withColumnRenamed("variant", "_new_variant")), "_vi", "left")
    out = out.withColumn(
        "variant", F.when(F.col("copy") == 0, F.col("variant")).otherwise(F.col("_new_variant"))
    ).withColumn(
        "day_of_week",
        F.when(F.col("copy") == 0, F.col("day_of_week")).otherwise(
            draws.integer_between(1, 7, seed, "day_of_week", *k).cast("double")
        ),
    )
    return out.select(
        "trip_id", F.col("copy").cast("int"), "route_id", "source", "destination", "variant",
        "traffic_duration_min", "traffic_distance_m", F.col("day_of_week").cast("double"),
    )


def engineer_trip_features(spark: SparkSession, base: str) -> DataFrame:
    """Model features for trips: peak flag, speed, km, whole-table distance bins, day part.

    Speed is km/h with an undefined value filled by its exact median; distance
    bins are the quantile cut of the whole-table distance rank; every numeric
    feature left null is filled with its exact median.
    """
    df = trips(spark, base)
    m, t = F.col("traffic_distance_m"), F.col("traffic_duration_min")
    df = df.withColumns({
        "is_peak": is_peak("hour_of_day"),
        "speed_kmph": speed_kmph(m, t),
        "distance_km": m / 1000.0,
        "day_part": day_part("hour_of_day"),
        "is_weekend": F.when(F.col("day_of_week").isin(6, 7), 1).otherwise(0),
    })
    ranked = rank_first(df, "traffic_distance_m", "trip_id", rank_col="_rank")
    df = ranked.withColumn("distance_bin", quantile_bins(F.col("_rank"), F.col("_n"), 4)).drop("_rank", "_n")
    numeric = [c for c in ["traffic_distance_m", "traffic_duration_min", "temp", "tempmin", "tempmax",
                           "humidity", "windspeed", "traffic_pressure", "traffic_efficiency", "speed_kmph",
                           "distance_km", "hour_of_day"]]
    med = exact_medians(df, numeric)
    from roadcast.operators.stats import impute_with_row
    return impute_with_row(df.withColumns({c: F.col(c).cast("double") for c in numeric}), med, numeric)
