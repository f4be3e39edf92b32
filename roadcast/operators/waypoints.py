"""Waypoint sampling along a path and the position keys built from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.functions.scalar import latlon_text


def sample_indices(n: Column, max_points: int = 8, spacing: str = "inner") -> Column:
    """0-based indices to keep from n points: all when n <= m, else 0, n - 1 and rint(i s).

    ``inner``: s = (n - 2) / (m - 1) clamped to [1, n - 2]; ``tail``: s = (n - 2) / (m - 2).
    ``rint`` rounds half to even.
    """
    m = max_points
    if spacing == "inner":
        raw = (n - 2) / float(m - 1)
        s = F.when(raw < 1, F.lit(1.0)).when(raw > n - 2, (n - 2).cast("double")).otherwise(raw)
    elif spacing == "tail":
        s = (n - 2) / float(m - 2)
    else:
        raise ValueError(f"unknown spacing {spacing!r}")
    inner = F.transform(F.sequence(F.lit(1), F.lit(m - 2)), lambda i: F.rint(i * s).cast("int"))
    sampled = F.concat(F.array(F.lit(0)), inner, F.array((n - 1).cast("int")))
    return F.when(n <= m, F.sequence(F.lit(0), (n - 1).cast("int"))).otherwise(sampled)


def sampled_waypoints(routes: DataFrame, nodes: DataFrame, max_points: int = 8, key: str = "plan_id",
                      path: str = "node_sequence") -> DataFrame:
    """Per route: ``n_points``, how many of its nodes are known, and the ``waypoints`` sampled from them.

    Points are picked while they are still rows, so only the sampled ones are put into lists.
    """
    known = routes.select(key, F.posexplode(path).alias("pos", "node_id")).join(
        nodes.where("lat is not null").select("node_id", "lat", "lon"), "node_id")
    own = Window.partitionBy(key)
    numbered = known.withColumns({"_n": F.count("*").over(own), "_i": F.row_number().over(own.orderBy("pos")) - 1})
    picked = numbered.where(F.array_contains(sample_indices(F.col("_n").cast("int"), max_points), F.col("_i")))
    points = picked.groupBy(key).agg(
        F.max("_n").alias("_n"), F.sort_array(F.collect_list(F.struct("pos", "lat", "lon"))).alias("_points"))
    latlon = F.transform("_points", lambda p: F.struct(p["lat"].alias("lat"), p["lon"].alias("lon")))
    return routes.select(key).join(points, key, "left").select(
        key, F.coalesce("_n", F.lit(0)).cast("int").alias("n_points"),
        F.coalesce(dedupe_consecutive(latlon), F.array().cast("array<struct<lat:double,lon:double>>")).alias("waypoints"))


def dedupe_consecutive(points: Column) -> Column:
    """Drop points with no coordinates, then points equal to their predecessor."""
    kept = F.filter(points, lambda p: p["lat"].isNotNull() & p["lon"].isNotNull())
    return F.filter(
        kept, lambda p, i: (i == 0) | ~p.eqNullSafe(F.get(kept, i - 1))
    )


def positions_key(points: Column) -> Column:
    """'lat,lon:lat,lon:...' with 7 decimals; NULL below 2 points."""
    text = F.array_join(F.transform(points, lambda p: latlon_text(p["lat"], p["lon"])), ":")
    return F.when(F.size(points) >= 2, text)


def last_point_key(points: Column) -> Column:
    """The last point as 'lat,lon'; NULL below 2 points."""
    last = F.get(points, F.size(points) - 1)
    return F.when(F.size(points) >= 2, latlon_text(last["lat"], last["lon"]))
