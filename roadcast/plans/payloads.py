"""Jobs over the stored weather and traffic responses, and route enrichment with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadcast.functions.scalar import latlon_text
from roadcast.operators.waypoints import last_point_key, positions_key, sampled_waypoints
from roadcast.plans.network import waypoint_table
from roadcast.session import broadcast_if_small, materialize, work_path
from roadcast.sources.payloads import (
    WEATHER_BODY, WEATHER_FIELDS, TRAFFIC_BODY, audit, flatten_traffic, flatten_weather,
    latest_successful, traffic_measures, weather_quarantine,
)
from roadcast.sources.routes import parse_routes
from roadcast.sources.tables import read_table


def ingest_weather_payloads(spark: SparkSession, base: str) -> DataFrame:
    """One row per forecast day of every successful weather payload; failures quarantined."""
    w = read_table(spark, base, "weather_payloads")
    weather_quarantine(w).write.parquet(work_path(spark, "weather_quarantine"))
    return materialize(flatten_weather(w), work_path(spark, "weather_days"))


def ingest_traffic_payloads(spark: SparkSession, base: str) -> DataFrame:
    """One summary row per traffic payload, in metres and minutes."""
    t = read_table(spark, base, "traffic_payloads")
    return materialize(flatten_traffic(t), work_path(spark, "traffic_summaries"))


def audit_payloads(spark: SparkSession, base: str) -> DataFrame:
    return audit(read_table(spark, base, "weather_payloads"), read_table(spark, base, "traffic_payloads"))


def _latest_weather_days(spark: SparkSession, base: str) -> DataFrame:
    """Per weather key, the days[] array of its newest successful payload."""
    latest = latest_successful(read_table(spark, base, "weather_payloads"))
    return latest.select(
        F.col("request_key").alias("weather_key"),
        F.from_json("body", WEATHER_BODY).getField("days").alias("days"),
    )


def _latest_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Per traffic key, the three measures of its newest successful payload."""
    latest = latest_successful(read_table(spark, base, "traffic_payloads"))
    summary = F.try_element_at(F.from_json("body", TRAFFIC_BODY).getField("routes"), F.lit(1)).getField("summary")
    return latest.select(F.col("request_key").alias("traffic_key"), *traffic_measures(summary))


def _attach(routes: DataFrame, spark: SparkSession, base: str, extra: list[str]) -> DataFrame:
    """Join routes to their weather days (inner) and traffic (left), then one row per day."""
    days = broadcast_if_small(_latest_weather_days(spark, base))
    traffic = broadcast_if_small(_latest_traffic(spark, base))
    joined = routes.join(days, "weather_key").join(traffic, "traffic_key", "left")
    exploded = joined.select(
        "plan_id", "route_id", "source", "destination", *extra,
        "traffic_distance_m", "traffic_duration_min", "no_traffic_duration_min",
        F.explode("days").alias("d"),
    )
    return exploded.select(
        "plan_id", "route_id", "source", "destination", *extra,
        "traffic_distance_m", "traffic_duration_min", "no_traffic_duration_min",
        F.col("d.datetime").alias("date"), *[F.col(f"d.{c}").alias(c) for c in WEATHER_FIELDS],
    )


def enrich_routes_by_endpoints(spark: SparkSession, base: str) -> DataFrame:
    """Weather at the destination place and traffic between the two places, per route and day."""
    routes = read_table(spark, base, "route_paths")
    places = broadcast_if_small(read_table(spark, base, "places").select(
        "place_name", latlon_text("lat", "lon").alias("key")))
    src = places.select(F.col("place_name").alias("source"), F.col("key").alias("src_key"))
    dst = places.select(F.col("place_name").alias("destination"), F.col("key").alias("dst_key"))
    located = routes.join(src, "source", "left").join(dst, "destination", "left")
    rejected = located.where(F.col("src_key").isNull() | F.col("dst_key").isNull())
    rejected.select("plan_id", "source", "destination").write.parquet(
        work_path(spark, "endpoint_rejects"))
    ok = located.where(F.col("src_key").isNotNull() & F.col("dst_key").isNotNull()).select(
        "plan_id", "route_id", "source", "destination",
        F.col("dst_key").alias("weather_key"),
        F.concat_ws(":", "src_key", "dst_key").alias("traffic_key"),
    )
    out = _attach(ok, spark, base, [])
    return materialize(out, work_path(spark, "enriched_by_endpoints"))


def enrich_routes_by_geometry(spark: SparkSession, base: str, max_points: int = 8) -> DataFrame:
    """Weather at each route's last waypoint and traffic over its sampled waypoints, per day."""
    good, bad = parse_routes(read_table(spark, base, "route_paths"))
    bad.write.parquet(work_path(spark, "geometry_quarantine"))
    sampled = sampled_waypoints(good, read_table(spark, base, "road_nodes"), max_points).where(F.size("waypoints") >= 2).select(
        "plan_id",
        F.size("waypoints").cast("int").alias("positions_sampled"),
        last_point_key(F.col("waypoints")).alias("weather_key"),
        positions_key(F.col("waypoints")).alias("traffic_key"),
    )
    routes = good.select("plan_id", "route_id", "source", "destination").join(sampled, "plan_id")
    out = _attach(routes, spark, base, ["positions_sampled"])
    return materialize(out, work_path(spark, "enriched_by_geometry"))


def recommend_fastest_routes(spark: SparkSession, base: str) -> DataFrame:
    """Per origin and destination, the stored route of the shortest current travel time in traffic.

    Plans over the same waypoints are one alternative, named by the smallest plan id.
    ``lead_min`` is how much longer the second-fastest alternative takes. Pairs for which no
    alternative has a travel time are written to their own table.
    """
    routes = read_table(spark, base, "route_paths").select("plan_id", "route_id", "source", "destination")
    pair = ["source", "destination"]
    keys = waypoint_table(spark, base).select("plan_id", F.col("positions_key").alias("traffic_key"))
    alternatives = routes.join(keys.where(F.col("traffic_key").isNotNull()), "plan_id").groupBy(
        *pair, "traffic_key").agg(F.min(F.struct("plan_id", "route_id")).alias("plan"))
    timed = materialize(
        alternatives.join(_latest_traffic(spark, base), "traffic_key").where(F.col("traffic_duration_min") > 0)
        .select(*pair, "plan.*", "traffic_duration_min", "traffic_distance_m"),
        work_path(spark, "timed_routes"))
    # Spark keeps two rows per pair in each task before it shuffles them.
    place = F.row_number().over(Window.partitionBy(*pair).orderBy("traffic_duration_min", "plan_id"))
    columns = ["plan_id", "route_id", "traffic_duration_min", "traffic_distance_m"]
    two = timed.withColumn("_place", place).where(F.col("_place") <= 2).groupBy(*pair).agg(
        F.min_by(F.struct(*columns), "_place").alias("best"),
        F.max("traffic_duration_min").alias("_second"))
    counts = timed.groupBy(*pair).agg(F.count(F.lit(1)).alias("n_timed"))
    routes.select(*pair).distinct().join(counts, pair, "left_anti").write.parquet(
        work_path(spark, "pairs_without_timed_route"))
    lead = F.when(F.col("n_timed") > 1, F.col("_second") - F.col("traffic_duration_min"))
    return two.join(counts, pair).select(*pair, "best.*", "n_timed", "_second").select(
        *pair, *columns, "n_timed", lead.alias("lead_min"))
