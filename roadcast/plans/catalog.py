"""Jobs over the route catalog: the published route map, route variants, labelled trips,
and weather-severity levels of trip pressure."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadcast.functions import draws
from roadcast.functions.scalar import (
    clip, congestion_pressure, is_peak, is_weekend, round_even, travel_minutes, variant_base,
)
from roadcast.operators.clean import drop_repeats
from roadcast.session import materialize, work_path
from roadcast.sources.tables import read_table

SEED = 42
ROUTE_MAP_SCHEMA = "map<string, struct<source: string, destination: string>>"


def route_map_rows(catalog: DataFrame) -> DataFrame:
    """(route_key, source, destination) per distinct route id; the later row in file order wins."""
    pos = F.col("_metadata.row_index")
    best = catalog.select("route_id", "source", "destination", pos.alias("_pos")).groupBy("route_id").agg(
        F.max_by(F.struct("source", "destination"), "_pos").alias("r"))
    return best.select(F.col("route_id").cast("string").alias("route_key"), "r.source", "r.destination")


def write_route_map(rows: DataFrame, path: str) -> None:
    """One JSON object {route_key: {source, destination}} in one text file.

    The catalog is a dimension (one row per route), so gathering it into one
    object is bounded by the number of routes.
    """
    obj = rows.agg(F.to_json(F.map_from_entries(F.sort_array(F.collect_list(
        F.struct("route_key", F.struct("source", "destination"))
    )))).alias("value"))
    obj.coalesce(1).write.mode("error").text(path)


def read_route_map(spark: SparkSession, path: str) -> DataFrame:
    """The route map file back into (route_key, source, destination) rows."""
    text = spark.read.option("wholetext", True).text(path)
    return text.select(F.explode(F.from_json("value", ROUTE_MAP_SCHEMA)).alias("route_key", "r")).select(
        "route_key", "r.source", "r.destination")


def export_route_map(spark: SparkSession, base: str) -> DataFrame:
    """Publish the catalog as a route map file and read it back, checking the round trip."""
    rows = route_map_rows(read_table(spark, base, "route_catalog"))
    path = work_path(spark, "route_map")
    write_route_map(rows, path)
    back = read_route_map(spark, path)
    if rows.exceptAll(back).limit(1).count() or back.exceptAll(rows).limit(1).count():
        raise RuntimeError("route map round trip changed the rows")
    return back


# Per variant: distance factor range, speed range (km/h), and the variant number.
VARIANTS = [("A", 1, 0.92, 0.98, 35.0, 55.0), ("B", 2, 0.98, 1.06, 25.0, 40.0), ("C", 3, 1.06, 1.25, 18.0, 32.0)]


def expand_variants(pairs: DataFrame, seed: int = SEED) -> DataFrame:
    """Pairs (source, destination, i, n) to three variants each with drawn base measures."""
    variants = F.array(*[F.struct(F.lit(v).alias("variant"), F.lit(num).alias("vnum"), F.lit(flo).alias("flo"),
                                  F.lit(fhi).alias("fhi"), F.lit(slo).alias("slo"), F.lit(shi).alias("shi"))
                         for v, num, flo, fhi, slo, shi in VARIANTS])
    x = pairs.select("*", F.explode(variants).alias("var")).select("*", "var.*").drop("var")
    rid = (3 * F.col("i") + F.col("vnum")).cast("int")
    x = x.withColumn("route_id", rid)
    ramp = 5 + 30 * F.col("i") / F.greatest(F.lit(1), F.col("n") - 1)
    factor = F.col("flo") + (F.col("fhi") - F.col("flo")) * draws.uniform(seed, "km_factor", "route_id")
    km = clip(ramp * factor, 5.0, 35.0)
    speed = F.col("slo") + (F.col("shi") - F.col("slo")) * draws.uniform(seed, "speed", "route_id")
    x = x.withColumns({"_km": km, "base_speed_kmph": speed})
    x = x.withColumn("_min", travel_minutes("_km", "base_speed_kmph"))
    return x.select(
        "route_id", (F.col("i") + 1).cast("int").alias("pair_idx"), "source", "destination", "variant",
        (F.col("_km") + draws.normal(0, 0.2, seed, "km_noise", "route_id")).alias("base_distance_km"),
        (F.col("_min") + draws.normal(0, 1.2, seed, "min_noise", "route_id")).alias("base_duration_min"),
        "base_speed_kmph",
    )


def expand_route_variants(spark: SparkSession, base: str) -> DataFrame:
    """The catalog's distinct pairs, numbered by pair_idx, expanded to variants A, B and C."""
    cat = read_table(spark, base, "route_catalog")
    pairs = cat.groupBy("source", "destination").agg(F.min("pair_idx").alias("_p"))
    # One row per pair: numbering this small table in one partition is cheap.
    w = Window.orderBy("_p", "source", "destination")
    pairs = pairs.withColumn("i", F.row_number().over(w) - 1).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy()))
    return expand_variants(pairs)


# Duration factor by weather severity 0..3 and peak factor, per variant; weekend factor.
WEATHER_FACTORS = {"A": [1.0, 1.04, 1.08, 1.15], "B": [1.0, 1.07, 1.14, 1.25], "C": [1.0, 1.10, 1.20, 1.40]}
PEAK_FACTORS = {"A": 1.10, "B": 1.25, "C": 1.40}
WEEKEND_FACTOR = 0.92
SEVERITY_PROBS = [0.50, 0.30, 0.15, 0.05]


def _by_variant(table: dict, variant, index=None):
    out = None
    for v, val in table.items():
        value = F.element_at(F.array(*[F.lit(x) for x in val]), index + 1) if index is not None else F.lit(val)
        out = F.when(variant == v, value) if out is None else out.when(variant == v, value)
    return out


def generate_trips(catalog: DataFrame, per_route: int = 200, seed: int = SEED) -> DataFrame:
    """Labelled synthetic trips: ``per_route`` rows per catalog route with random conditions."""
    x = catalog.select("*", F.explode(F.sequence(F.lit(1), F.lit(per_route))).alias("sample"))
    k = [F.col("route_id"), F.col("sample")]
    x = x.withColumns({
        "hour_of_day": draws.integer_between(0, 23, seed, "hour", *k),
        "day_of_week": draws.integer_between(1, 7, seed, "dow", *k),
        "conditions": draws.weighted_choice(SEVERITY_PROBS, seed, "severity", *k),
    })
    v = F.col("variant")
    peak = is_peak("hour_of_day")
    weekend = F.col("day_of_week").isin(6, 7).cast("int")
    dur = (F.col("base_duration_min") * _by_variant(WEATHER_FACTORS, v, F.col("conditions"))
           * F.when(peak == 1, _by_variant(PEAK_FACTORS, v)).otherwise(F.lit(1.0))
           * F.when(weekend == 1, F.lit(WEEKEND_FACTOR)).otherwise(F.lit(1.0))
           * draws.normal(1.0, 0.05, seed, "duration", *k))
    dur = round_even(F.greatest(F.lit(2.0), dur), 3)
    km = F.greatest(F.lit(0.5), draws.normal(0, 0.15, seed, "km", *k) + F.col("base_distance_km"))
    x = x.withColumns({"traffic_duration_min": dur, "_km": km, "is_weekend": weekend, "_peak": peak})
    x = x.withColumn("traffic_distance_m", round_even(F.col("_km") * 1000, 2))
    temp = round_even(draws.uniform_between(23, 36, seed, "temp_u", *k) + draws.normal(0, 1, seed, "temp_n", *k), 2)
    x = x.withColumn("temp", temp).withColumns({
        "tempmin": round_even(F.col("temp") - draws.uniform_between(2, 6, seed, "tmin", *k), 2),
        "tempmax": round_even(F.col("temp") + draws.uniform_between(1, 4, seed, "tmax", *k), 2),
        "humidity": round_even(draws.uniform_between(40, 90, seed, "hum_u", *k) + draws.normal(0, 3, seed, "hum_n", *k), 2),
        "windspeed": round_even(F.abs(draws.normal(6, 4, seed, "wind", *k)), 2),
        "traffic_efficiency": round_even(F.col("traffic_distance_m") / 1000 / F.col("traffic_duration_min"), 6),
        "traffic_pressure": congestion_pressure("traffic_duration_min", F.col("traffic_distance_m") / 1000,
                                                "conditions", "_peak", variant_base(v)),
    })
    return x.select(
        "route_id", F.col("sample").cast("int"), "source", "destination", "variant", "traffic_distance_m",
        "traffic_duration_min", "temp", "tempmin", "tempmax", "humidity", "windspeed",
        F.col("conditions").cast("int"), F.col("is_weekend").cast("int"), "traffic_pressure",
        "traffic_efficiency", F.col("day_of_week").cast("int"), F.col("hour_of_day").cast("int"),
    )


def generate_training_rows(spark: SparkSession, base: str, per_route: int = 200) -> DataFrame:
    """Expand the catalog to labelled trips and write them in a seeded shuffled order."""
    rows = generate_trips(read_table(spark, base, "route_catalog"), per_route)
    key = F.xxhash64(F.lit(SEED), F.lit("shuffle"), "route_id", "sample")
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    path = work_path(spark, "training_rows")
    rows.withColumn("_order", key).repartitionByRange(n_parts, "_order").sortWithinPartitions("_order") \
        .drop("_order").write.parquet(path)
    return spark.read.parquet(path)


SEVERITY_NAMES = ["Clear", "Cloudy", "Rainy", "Storm"]


def severity_levels(values: DataFrame, col: str, k: int = 4, seed: int = SEED) -> DataFrame:
    """1-D k-means levels of ``col``: MLlib k-means, then Lloyd steps until assignments are stable.

    Each polishing step is one aggregate pass over the values. Levels are
    numbered by ascending centre; fewer distinct values give fewer levels.
    """
    spark = values.sparkSession
    v = values.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    v = v.persist()
    n_distinct = v.select("x").distinct().limit(k).count()
    vec = VectorAssembler(inputCols=["x"], outputCol="features").transform(v)
    model = KMeans(k=min(k, max(1, n_distinct)), seed=seed, maxIter=100, tol=1e-9).fit(vec)
    centres = sorted({float(c[0]) for c in model.clusterCenters()})
    k = min(k, n_distinct)
    moved = True
    while moved and centres:
        while len(centres) < k:  # a level that lost its values starts anew at the value farthest from all others
            gap = F.least(*[F.abs(F.col("x") - c) for c in centres], F.lit(float("inf")))
            centres = sorted([*centres, float(v.agg(F.max_by("x", gap)).first()[0])])
        stats = v.groupBy(_nearest(F.col("x"), centres).alias("level")).agg(F.avg("x").alias("c")).collect()
        new = sorted(float(r["c"]) for r in stats)
        moved = len(new) < k or any(abs(a - b) > 1e-10 * max(1.0, abs(b)) for a, b in zip(new, centres))
        centres = new
    assigned = v.withColumn("level", _nearest(F.col("x"), centres))
    out = assigned.groupBy("level").agg(
        F.avg("x").alias("centre"), F.count(F.lit(1)).alias("n_values"),
        F.min("x").alias("min_value"), F.max("x").alias("max_value"))
    names = spark.createDataFrame(list(enumerate(SEVERITY_NAMES[:len(centres)])), "level INT, name STRING")
    return out.join(F.broadcast(names), "level").select(
        F.col("level").cast("int"), "name", "centre", F.col("n_values").cast("long"), "min_value", "max_value")


def _nearest(x, centres: list[float]):
    """Index of the nearest centre (ascending list), ties to the lower centre."""
    out = F.lit(len(centres) - 1)
    # Boundaries halfway between neighbours; a value on a boundary goes to the lower centre.
    for i in range(len(centres) - 2, -1, -1):
        mid = (centres[i] + centres[i + 1]) / 2.0
        out = F.when(x <= mid, F.lit(i)).otherwise(out)
    return out.cast("int")


def cluster_weather_severity(spark: SparkSession, base: str) -> DataFrame:
    """Four pressure levels by 1-D k-means, named Clear to Storm; centres are saved for scoring."""
    out = severity_levels(read_table(spark, base, "trips"), "traffic_pressure")
    path = work_path(spark, "severity_levels")
    out.write.parquet(path)
    return spark.read.parquet(path)


def calibrate_condition_factors(spark: SparkSession, base: str) -> DataFrame:
    """How much weather, peak hours and weekends stretch the duration of each route variant.

    A trip's ratio is its duration over the base duration of its route. ``multiplier`` is the
    mean ratio of a level over that of level 0 (NULL where level 0 has no trips).
    """
    catalog = read_table(spark, base, "route_catalog").where(F.col("base_duration_min") > 0)
    trips = drop_repeats(read_table(spark, base, "trips"), "trip_id").drop("variant")
    ratios = trips.join(catalog.select("route_id", "variant", "base_duration_min"), "route_id").withColumn(
        "ratio", F.col("traffic_duration_min") / F.col("base_duration_min"))
    levels = {"weather": F.col("conditions"),
              "peak": F.when(F.col("hour_of_day").isNotNull(), is_peak("hour_of_day")),
              "weekend": is_weekend("day_of_week", monday=1)}
    means = ratios.select("variant", "ratio", F.explode(F.array(*[
        F.struct(F.lit(name).alias("factor"), level.alias("level")) for name, level in levels.items()
    ])).alias("f")).where(F.col("f.level").isNotNull()).groupBy("f.factor", "variant", "f.level").agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg("ratio").alias("_mean"))
    plain = F.max(F.when(F.col("level") == 0, F.col("_mean"))).over(Window.partitionBy("factor", "variant"))
    out = means.withColumn("multiplier", F.try_divide("_mean", plain)).drop("_mean")
    return materialize(out, work_path(spark, "condition_factors"))
