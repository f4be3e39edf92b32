"""Connected components of a link table, as rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.session import materialize, work_path


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node in ``links`` (columns ``a`` and ``b``, longs).

    Nodes share a root exactly if a chain of links joins them. Each round joins a
    node to the neighbour, or itself, that comes first in an order drawn anew for
    the round, then keeps the links between the merged nodes; about half of the
    nodes or more disappear each time, also in long chains. A hub with very many
    links is pre-aggregated before it is shuffled. Every round is a written table.
    """
    spark = links.sparkSession
    both = links.where("a <> b").select("a", "b")
    edges = materialize(both.distinct(), work_path(spark, "components", "links"))
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        ends = edges.union(edges.select("b", "a"))
        turn = F.lit(len(merges))
        first = ends.groupBy(F.col("a").alias("node")).agg(F.min_by("b", F.xxhash64("b", turn)).alias("near"))
        root = F.when(F.xxhash64("near", turn) < F.xxhash64("node", turn), F.col("near")).otherwise(F.col("node"))
        merge = materialize(first.select("node", root.alias("root")), work_path(spark, "components", "merged"))
        merges.append(merge)
        left, right = merge.toDF("a", "x"), merge.toDF("b", "y")
        edges = materialize(
            edges.join(left, "a").join(right, "b").where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            work_path(spark, "components", "links"),
        )
    if not merges:
        return links.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    found = merges[0]
    for merge in merges[1:]:
        later = merge.toDF("root", "next")
        found = found.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return found
