"""Deal documents to shards of equal bytes by a k-d tree over their metadata.

A node of the tree is split at the weighted median of the dimension in which its
rows spread widest, so that a shard holds documents that are alike in length,
source or language. Medians are exact: histograms of the bytes narrow them down over
the whole table, and a unique row number parts rows with equal metadata.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.tables import read_table
from roadcast.operators.ordering import positions
from roadcast.session import materialize, work_path

BINS = 1024


#: Node, dimension, value and row number up to which rows stay, and the node of the rest.
Split = tuple[int, int, float, float, int]


@dataclass
class Search:
    """The median of a node: within ``low`` to ``high``, ``below`` bytes lie before ``low``."""

    node: int
    dim: int
    want: float
    low: float
    high: float
    below: float = 0.0
    at: float | None = None  # the median's value, once known; then the row number is sought


def text_position(text: Column) -> Column:
    """A number that orders texts by their first six bytes; null is 0."""
    first = F.rpad(F.hex(F.substring(F.encode(text, "utf-8"), 1, 6)), 12, "0")
    return F.coalesce(F.conv(first, 16, 10).cast("double"), F.lit(0.0))


def _narrow(rows: DataFrame, searches: list[Search]) -> None:
    """One pass over the rows brings each search into one bin of its histogram."""
    known = rows.sparkSession.createDataFrame(
        [(s.node, s.dim, s.low, s.high, s.at) for s in searches],
        "shard int, dim int, low double, high double, at double",
    )
    value = F.element_at("dims", F.col("dim") + 1)
    place = F.when(F.col("at").isNull(), value).otherwise(F.col("row").cast("double"))
    share = (F.col("x") - F.col("low")) / F.greatest(F.col("high") - F.col("low"), F.lit(1e-300))
    bins = (
        rows.join(F.broadcast(known), "shard").where(F.col("at").isNull() | (value == F.col("at")))
        .withColumn("x", place).where("x between low and high")
        .groupBy("shard", F.least(F.floor(share * BINS), F.lit(BINS - 1)).alias("bin"))
        .agg(F.sum("bytes").alias("bytes"), F.min("x").alias("low"), F.max("x").alias("high"))
    )
    found: dict[int, list] = {}
    for b in bins.collect():  # at most BINS rows for each shard
        found.setdefault(b.shard, []).append(b)
    for s in searches:
        for b in sorted(found[s.node], key=lambda b: b.bin):
            s.low, s.high = b.low, b.high
            if s.below + b.bytes >= s.want:
                break
            s.below += b.bytes


def shard_tree(rows: DataFrame, shards: int) -> list[list[Split]]:
    """The splits of each level, from the root down.

    ``rows`` has ``row`` (unique), ``bytes`` and ``dims`` (an array of doubles). The
    leaves are the shards, numbered from 0; a node keeps its number on its left. With
    fewer rows than shards some stay empty, and an empty table needs no splits.
    """
    levels: list[list[Split]] = []
    leaves = {0: shards}
    spread: list[float] = []
    while any(n > 1 for n in leaves.values()):
        placed = with_shard(rows, levels)
        first = rows.select("dims").first()
        ranges = [f(F.element_at("dims", i + 1)).alias(f"{k}{i}") for i in range(len(first[0]) if first else 0) for k, f in (("a", F.min), ("b", F.max))]
        searches = []
        for s in placed.groupBy("shard").agg(F.sum("bytes").alias("bytes"), *ranges).collect():
            widths = [s[f"b{i}"] - s[f"a{i}"] for i in range(len(ranges) // 2)]
            spread = spread or [w or 1.0 for w in widths]
            if (n := leaves[s.shard]) > 1:
                dim = max(range(len(widths)), key=lambda i: widths[i] / spread[i])
                searches.append(Search(s.shard, dim, s.bytes * (n // 2) / n, s[f"a{dim}"], s[f"b{dim}"]))
        for _ in range(2):  # first the value, then the row number among equal values
            while wide := [s for s in searches if s.low < s.high]:
                _narrow(placed, wide)
            for s in searches:
                if s.at is None:
                    s.at, s.low, s.high = s.low, 0.0, float(1 << 62)
        half = {s.node: leaves[s.node] // 2 for s in searches}
        levels += [[(s.node, s.dim, s.at, s.low, s.node + half[s.node]) for s in searches]] if searches else []
        leaves = {k: n for k, n in leaves.items() if n == 1} | {
            k: n for s in searches for k, n in ((s.node, half[s.node]), (s.node + half[s.node], leaves[s.node] - half[s.node]))
        }
    return levels


def with_shard(rows: DataFrame, levels: list[list[Split]]) -> DataFrame:
    """``rows`` with the ``shard`` that the tree puts each in."""
    out = rows.withColumn("shard", F.lit(0))
    for level in levels:
        splits = rows.sparkSession.createDataFrame(level, "shard int, _dim int, _value double, _row double, _right int")
        x = F.element_at("dims", F.col("_dim") + 1)
        after = (x > F.col("_value")) | ((x == F.col("_value")) & (F.col("row") > F.col("_row")))
        out = (
            out.join(F.broadcast(splits), "shard", "left")  # a row for each shard at most
            .withColumn("shard", F.when(after, F.col("_right")).otherwise(F.col("shard")))
            .drop("_dim", "_value", "_row", "_right")
        )
    return out


def shard_by_size(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (near-equal sums of ``bytes``) and ``slot`` (gapless from 0 in each shard).

    ``rows`` needs ``bytes`` (above zero) and ``dims``; other columns are kept. It is
    written once with a number for each row, so that repeated rows are told apart.
    """
    numbered = rows.withColumn("row", F.monotonically_increasing_id())
    stored = materialize(numbered, work_path(rows.sparkSession, "shards"))
    placed = with_shard(stored, shard_tree(stored, shards))
    return positions(placed, ["row"], ["shard"], pos_col="slot").drop("row")


def sharded_documents(spark: SparkSession, tables: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document in a division of the corpus into equal bytes."""
    docs = read_table(spark, tables, "documents")
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    dims = F.array(F.log(size), text_position(F.col("source")), text_position(F.col("lang")))
    rows = docs.select(
        "doc_id", size.alias("bytes"), F.crc32(F.encode(text, "utf-8")).alias("text_crc32"), dims.alias("dims")
    )
    return shard_by_size(rows, shards).select(
        "doc_id", F.col("bytes").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
