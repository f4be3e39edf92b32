"""Jobs over the collected route-weather-traffic observations.

Every job takes the Spark session and the folder holding the tables, reads
``observations`` with its declared schema, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.functions import draws
from roadcast.functions.scalar import (
    is_weekend, nan_to_null, parse_date, pressure_index, read_number, round_even, weekday0,
)
from roadcast.operators.clean import (
    distinct_by_key, drop_repeats, drop_sparse_rows, keep_positive, keep_varying_groups,
    varying_groups,
)
from roadcast.operators.ordering import cyclic_index, fill_forward_backward
from roadcast.operators.resampling import redraw_texts
from roadcast.operators.stats import exact_medians, impute_with_row, value_domains
from roadcast.session import materialize, work_path
from roadcast.sources.tables import SCHEMAS, read_csv_table, read_table

MEASURES = ["traffic_distance_m", "traffic_duration_min"]
OBS_VALUE_COLUMNS = [
    "route_id", "source", "destination", "positions_sampled", "traffic_distance_m",
    "traffic_duration_min", "no_traffic_duration_min", "date", "temp", "tempmin", "tempmax",
    "humidity", "windspeed", "precip", "conditions", "collected_at",
]


def observations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "observations")


def read_measures(df: DataFrame) -> DataFrame:
    """Distance text to a number and NaN durations to NULL."""
    return df.withColumns({
        "traffic_distance_m": read_number("traffic_distance_m"),
        "traffic_duration_min": nan_to_null("traffic_duration_min"),
    })


def with_measures(df: DataFrame) -> DataFrame:
    return df.where(F.col("traffic_distance_m").isNotNull() & F.col("traffic_duration_min").isNotNull())


def clean_measures(df: DataFrame) -> DataFrame:
    """Numeric reading, non-null and positive measures, repeats removed."""
    return drop_repeats(keep_positive(with_measures(read_measures(df)), MEASURES), "obs_id")


# ---- queries -------------------------------------------------------------------------------


def deduplicate_observations(spark: SparkSession, base: str) -> DataFrame:
    """Repeated rows, including copies under a new obs_id, collapse to the smallest obs_id."""
    return drop_repeats(observations(spark, base), "obs_id")


def keep_varying_destinations(spark: SparkSession, base: str) -> DataFrame:
    """Rows of destinations whose distance or duration varies (all rows if none varies)."""
    df = observations(spark, base)
    read = read_measures(df.select("obs_id", "destination", *MEASURES))
    groups = varying_groups(read, "destination", MEASURES)
    if groups.limit(1).count() == 0:
        return df.select("obs_id", "destination", *MEASURES)
    return df.select("obs_id", "destination", *MEASURES).join(groups, "destination", "left_semi") \
        .select("obs_id", "destination", *MEASURES)


def staged_clean(spark: SparkSession, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run the deterministic cleaning chain once; return (cleaned rows, per-stage counts).

    The three filter stages are counted in one aggregate pass with conditional
    counts. The de-duplicated rows are written to the shared folder, so the
    varying-destination stage and its counts reuse them instead of recomputing
    the shuffle.
    """
    read = read_measures(df)
    has = F.col("traffic_distance_m").isNotNull() & F.col("traffic_duration_min").isNotNull()
    pos = has & (F.col("traffic_distance_m") > 0) & (F.col("traffic_duration_min") > 0)
    dest = F.col("destination")
    first = read.agg(
        F.count(F.lit(1)).alias("n1"), F.count_distinct(dest).alias("d1"),
        F.count_if(has).alias("n2"), F.count_distinct(F.when(has, dest)).alias("d2"),
        F.count_if(pos).alias("n3"), F.count_distinct(F.when(pos, dest)).alias("d3"),
    )
    dedup = materialize(drop_repeats(read.where(pos), "obs_id"), work_path(spark, "clean", "dedup"))
    varying = keep_varying_groups(dedup, "destination", MEASURES)
    c4 = dedup.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(dest).alias("d"))
    c5 = varying.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(dest).alias("d"))

    def stage(step: int, name: str, n: str, d: str):
        return F.struct(F.lit(step).alias("step"), F.lit(name).alias("stage"),
                        F.col(n).alias("n_rows"), F.col(d).alias("n_destinations"))

    head = first.select(F.explode(F.array(
        stage(1, "read", "n1", "d1"), stage(2, "has_measures", "n2", "d2"),
        stage(3, "positive", "n3", "d3"),
    )).alias("s")).select("s.*")
    tail = c4.select(stage(4, "deduplicated", "n", "d").alias("s")).select("s.*").unionByName(
        c5.select(stage(5, "varying", "n", "d").alias("s")).select("s.*"))
    counts = head.unionByName(tail).select(
        F.col("step").cast("int"), "stage", F.col("n_rows").cast("long"),
        F.col("n_destinations").cast("long"),
    )
    return varying, counts


def profile_stage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct destinations left after each cleaning stage."""
    _, counts = staged_clean(spark, observations(spark, base))
    return counts


def calendar_columns(df: DataFrame, date_col: str = "date") -> DataFrame:
    d = parse_date(date_col)
    return df.withColumns({
        "date": d,
        "weekday": weekday0(d),
        "day_of_week": (weekday0(d) + 1).cast("int"),
        "is_weekend": is_weekend(weekday0(d)),
        "month": F.month(d),
        "day": F.dayofmonth(d),
    })


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Mixed-format dates parsed, with weekday, day_of_week, weekend flag, month and day."""
    df = distinct_by_key(observations(spark, base).select("obs_id", "date"), "obs_id")
    return calendar_columns(df).select(
        "obs_id", "date", "weekday", "day_of_week", "is_weekend", "month", "day"
    )


def impute_duration_median(spark: SparkSession, base: str) -> DataFrame:
    """Missing (or NaN) durations filled with the exact median duration."""
    df = distinct_by_key(observations(spark, base).select("obs_id", "traffic_duration_min"), "obs_id")
    df = df.withColumn("traffic_duration_min", nan_to_null("traffic_duration_min")).cache()
    med = exact_medians(df, ["traffic_duration_min"])
    return impute_with_row(df, med, ["traffic_duration_min"])


def distinct_value_domains(spark: SparkSession, base: str) -> DataFrame:
    """Value domain of source, destination and conditions with per-value row counts."""
    return value_domains(observations(spark, base), ["source", "destination", "conditions"])


def drop_sparse_observations(spark: SparkSession, base: str) -> DataFrame:
    """Rows holding at least 70% of the 16 value columns, with their value count."""
    df = observations(spark, base)
    return drop_sparse_rows(df, OBS_VALUE_COLUMNS, 0.7).select("obs_id", "n_values")


def assign_cyclic_day(spark: SparkSession, base: str) -> DataFrame:
    """Position in collection order and a repeating day 1..7."""
    df = distinct_by_key(observations(spark, base).select("obs_id", "collected_at"), "obs_id")
    return cyclic_index(df, ["collected_at", "obs_id"], 7).select(
        "obs_id", F.col("position").cast("long"), "day"
    )


def fill_route_ids(spark: SparkSession, base: str) -> DataFrame:
    """Missing route ids carried forward in collection order, leading gaps filled backward."""
    df = distinct_by_key(
        observations(spark, base).select("obs_id", "route_id", "collected_at"), "obs_id"
    )
    return fill_forward_backward(df, "route_id", ["collected_at", "obs_id"]).select(
        "obs_id", F.col("route_id").cast("int")
    )


# ---- noise and preparation ----------------------------------------------------------------

NOISE_SEED = 42


def add_noise(df: DataFrame, key: str = "obs_id", seed: int = NOISE_SEED) -> DataFrame:
    """Multiplicative noise on distance and duration, additive noise on weather.

    distance x (1 + N(0, 0.015)), duration x (1 + N(0, 0.02)); temp + N(0, 0.2),
    humidity + N(0, 1), windspeed + N(0, 0.5). Draws are keyed by ``key`` and
    column, so they do not depend on partitioning. NULL stays NULL.
    """
    k = F.col(key)
    return df.withColumns({
        "traffic_distance_m": F.col("traffic_distance_m") * (1 + draws.normal(0, 0.015, seed, "distance", k)),
        "traffic_duration_min": F.col("traffic_duration_min") * (1 + draws.normal(0, 0.02, seed, "duration", k)),
        "temp": F.col("temp") + draws.normal(0, 0.2, seed, "temp", k),
        "humidity": F.col("humidity") + draws.normal(0, 1.0, seed, "humidity", k),
        "windspeed": F.col("windspeed") + draws.normal(0, 0.5, seed, "windspeed", k),
    })


def add_observation_noise(spark: SparkSession, base: str) -> DataFrame:
    """Noisy distance, duration and weather for rows with positive measures."""
    df = distinct_by_key(observations(spark, base), "obs_id")
    df = keep_positive(with_measures(read_measures(df)), MEASURES)
    noisy = keep_positive(add_noise(df), MEASURES)
    return noisy.select("obs_id", "traffic_distance_m", "traffic_duration_min", "temp",
                        "humidity", "windspeed")


def featurize(df: DataFrame) -> DataFrame:
    """Calendar parts, pressure and efficiency from the (noisy) measures."""
    return calendar_columns(df).withColumns({
        "traffic_pressure": pressure_index("windspeed", "humidity", "traffic_duration_min"),
        "traffic_efficiency": F.try_divide("traffic_distance_m", "traffic_duration_min"),
    }).select(
        "obs_id", F.col("route_id").cast("int"), "source", "destination",
        "traffic_distance_m", "traffic_duration_min", "no_traffic_duration_min", "date",
        "temp", "tempmin", "tempmax", "humidity", "windspeed", "precip", "conditions",
        F.col("weekday").cast("int"), "is_weekend", F.col("month").cast("int"),
        F.col("day").cast("int"), "traffic_pressure", "traffic_efficiency",
    )


def prepare_observations(spark: SparkSession, base: str, seed: int = NOISE_SEED) -> DataFrame:
    """Cleaned, noisy and featurized observations, written once to the shared folder.

    Beside the table, a step-count table records the rows left and removed at
    each cleaning step, including rows dropped because noise made them non-positive.
    """
    varying, counts = staged_clean(spark, observations(spark, base))
    noisy = keep_positive(add_noise(varying, seed=seed), MEASURES)
    out = materialize(featurize(noisy), work_path(spark, "prepared_observations"))
    after_noise = out.agg(F.count(F.lit(1)).alias("n_rows"),
                          F.count_distinct("destination").alias("n_destinations")).select(
        F.lit(6).alias("step"), F.lit("positive_after_noise").alias("stage"),
        F.col("n_rows").cast("long"), F.col("n_destinations").cast("long"))
    # Six rows: a whole-table lag over them is cheap.
    from pyspark.sql import Window
    w = Window.orderBy("step")
    steps = counts.unionByName(after_noise).withColumn(
        "rows_removed", F.lag("n_rows").over(w) - F.col("n_rows"))
    steps.write.parquet(work_path(spark, "prepared_observations_steps"))
    return out


def weekday_effects(df: DataFrame, seed: int = NOISE_SEED, key: tuple[str, ...] = ("obs_id",)) -> DataFrame:
    """Weekday congestion: duration and pressure rescaled by a factor with small variation.

    New duration = (d f + 0.05 humidity + 0.02 windspeed + 0.01 temp + 0.10 precip)
    x U(0.95, 1.05), a NULL term counting 0; new pressure = p (f + U(-0.05, 0.05));
    efficiency = 1 / (duration + 1e-6); all rounded half-even to 6 places.
    """
    factor = F.element_at(F.create_map(*[
        x for pair in WEEKDAY_FACTORS.items() for x in (F.lit(pair[0]), F.lit(pair[1]))
    ]), F.col("weekday"))

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0.0))

    duration = (
        F.col("traffic_duration_min") * factor + 0.05 * z("humidity") + 0.02 * z("windspeed")
        + 0.01 * z("temp") + 0.10 * z("precip")
    ) * draws.uniform_between(0.95, 1.05, seed, "weekday_duration", *key)
    pressure = F.col("traffic_pressure") * (
        factor + draws.uniform_between(-0.05, 0.05, seed, "weekday_pressure", *key)
    )
    return df.withColumns({
        "traffic_duration_min": round_even(duration, 6),
        "traffic_pressure": round_even(pressure, 6),
    }).withColumn("traffic_efficiency", round_even(1.0 / (F.col("traffic_duration_min") + 1e-6), 6))


# Weekday congestion factor, Monday (0) to Sunday (6).
WEEKDAY_FACTORS = {0: 1.35, 1: 1.25, 2: 1.20, 3: 1.25, 4: 1.15, 5: 0.85, 6: 0.75}


def apply_weekday_effects(spark: SparkSession, base: str) -> DataFrame:
    """Weekday-rescaled durations, pressures and efficiencies of cleaned observations."""
    df = clean_measures(observations(spark, base))
    df = df.withColumn("date", parse_date("date")).where(F.col("date").isNotNull())
    df = df.withColumns({
        "weekday": weekday0("date"),
        "traffic_pressure": pressure_index("windspeed", "humidity", "traffic_duration_min"),
    })
    return weekday_effects(df).select(
        "obs_id", F.col("weekday").cast("int"), "traffic_duration_min", "traffic_pressure",
        "traffic_efficiency",
    )


# Weather, pressure and efficiency columns filled with their means in the one-hot table.
ONE_HOT_MEAN_COLUMNS = ["temp", "tempmin", "tempmax", "humidity", "windspeed", "traffic_pressure",
                        "traffic_efficiency"]


def prepare_one_hot_table(spark: SparkSession, base: str) -> DataFrame:
    """Observations as a modelling table with one-hot weather conditions.

    Empty and unused columns are dropped, dates parsed into calendar parts,
    weather, pressure and efficiency filled with their means and duration with
    its exact median, conditions one-hot coded, a repeating day 1..7 assigned
    in collection order, and rows holding under 70% of their values dropped.
    """
    from roadcast.operators.columns import drop_columns, drop_empty_columns, one_hot
    from roadcast.operators.stats import impute_mean

    # Several passes follow (empty columns, means, medians, vocabulary, order), so the
    # de-duplicated rows are written once and every pass reads them instead of re-shuffling.
    df = materialize(read_measures(distinct_by_key(observations(spark, base), "obs_id")),
                     work_path(spark, "one_hot_input"))
    df = drop_empty_columns(df, keep=("obs_id",))
    df = drop_columns(df, ["positions_sampled", "month", "day", "precip"])
    d = parse_date("date")
    df = df.withColumns({"date": d, "weekday": weekday0(d), "is_weekend": is_weekend(weekday0(d)),
                         "traffic_pressure": pressure_index("windspeed", "humidity", "traffic_duration_min"),
                         "traffic_efficiency": F.try_divide("traffic_distance_m", "traffic_duration_min")})
    df = impute_mean(df, [c for c in ONE_HOT_MEAN_COLUMNS if c in df.columns])
    med = exact_medians(df, ["traffic_duration_min"])
    df = impute_with_row(df, med, ["traffic_duration_min"])
    df = one_hot(df, "conditions", "cond")
    df = cyclic_index(df, ["collected_at", "obs_id"], 7).drop("position")
    value_cols = [c for c in df.columns if c != "obs_id"]
    return drop_sparse_rows(df, value_cols, 0.7).drop("n_values")


def resample_observation_texts(spark: SparkSession, base: str, cols: tuple[str, ...] = ("date", "conditions")) -> DataFrame:
    """A synthetic copy of the observations with ``cols`` redrawn from their own values; places and routes stay."""
    df = distinct_by_key(observations(spark, base), "obs_id").select("obs_id", "route_id", "source", "destination", *cols)
    df = materialize(df, work_path(spark, "observation_texts"))
    return materialize(redraw_texts(df, [*cols], "obs_id"), work_path(spark, "resampled_observations"))


def import_observation_csv(spark: SparkSession, files: str) -> DataFrame:
    """Typed observations from header CSV files; damaged records are written to a reject table with their reason."""
    accepted, rejected = read_csv_table(spark, files, SCHEMAS["observations"])
    rejected.write.parquet(work_path(spark, "rejected_observations"))
    return accepted
