"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Texts with equal fingerprints fall together first. Distinct fingerprints are then
joined with each other by walking a binary trie against itself: pairs of nodes
carry the bits in which they differ so far and are dropped beyond the allowed
distance. To spread the walk, fingerprints are dealt by groups of their bits: of
``n`` bit blocks, two fingerprints with ``d`` differing bits agree in ``n - d`` or
more, so every link lies within some group, and groups of any size are cut into
parts that meet pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.components import components
from roadcast.llm.tables import read_table
from roadcast.session import materialize, work_path

SEED = 42
#: Fingerprints of a group that one part holds; two parts meet in a task.
PART = 50_000
#: Node pairs that the trie walk widens at once.
FRONTIER = 500_000


def text_fingerprint(text: str, shingle: int = 4) -> int:
    """Bits set in over half of the hashes of the text's word shingles; 0 without words."""
    words = text.encode().lower().split()  # bytes: only A-Z change and only ASCII blanks separate
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends.tolist()[min(shingle, len(words)) - 1 :]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)], ">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        counts += np.unpackbits(hashes[at : at + 100_000].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash of each text as a long; null and blank texts have 0."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([text_fingerprint(x.as_py() or "", shingle) for x in batch], pa.int64())

    return simhash.asNondeterministic()(text)  # so that Spark computes it once, where it is asked for


def bit_groups(n: int, distance: int) -> list[int]:
    """Masks such that fingerprints within ``distance`` agree under at least one.

    More fingerprints get more, smaller blocks, which keeps the groups small.
    """
    blocks = distance + 1
    while blocks < distance + 4 and n >> (64 * (blocks - distance) // blocks) > 100:
        blocks += 1
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(some) for some in combinations(parts, blocks - distance)]


class Joined:
    """Components of array positions, updated with batches of links."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            if (x == y).all():
                return
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def trie_roots(bits: np.ndarray, part: np.ndarray, pairs: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the first position that a chain of links joins it with.

    ``bits`` are unsigned fingerprints, ascending and distinct within each ``part``;
    ``pairs`` has rows (start, end, start, end) of parts to join, with themselves
    too. Such ranges are trie nodes: fingerprints with the same leading bits. A pair
    whose fingerprints are all joined already is left out, so that a dense group
    doesn't cost all its pairs.
    """
    joined = Joined(len(bits))
    near = (part[1:] == part[:-1]) & (np.bitwise_count(bits[1:] ^ bits[:-1]) <= distance)
    joined.link(np.flatnonzero(near), np.flatnonzero(near) + 1)
    ones: dict[int, np.ndarray] = {}
    stack = [(63, np.column_stack([pairs, np.zeros(len(pairs), np.int64)]))]
    while stack:
        bit, nodes = stack.pop()
        changes = np.concatenate([[0], np.cumsum(joined.root[1:] != joined.root[:-1])])
        a, b, c, d, _ = nodes.T
        known = (joined.root[a] == joined.root[c]) & (changes[a] == changes[b - 1]) & (changes[c] == changes[d - 1])
        leaves = (b - a == 1) & (d - c == 1)
        linked = leaves & ~known & (np.bitwise_count(bits[a] ^ bits[c]) <= distance)
        joined.link(a[linked], c[linked])
        nodes = nodes[~known & ~leaves]
        if not len(nodes):
            continue
        if len(nodes) > FRONTIER:
            half = len(nodes) // 2
            stack += [(bit, nodes[:half]), (bit, nodes[half:])]
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum(bits >> np.uint64(bit) & np.uint64(1), dtype=np.int64)])
        a, b, c, d, differ = nodes.T
        mid, cut = b - (ones[bit][b] - ones[bit][a]), d - (ones[bit][d] - ones[bit][c])
        below = np.concatenate([
            np.column_stack([a, mid, c, cut, differ]),
            np.column_stack([mid, b, cut, d, differ]),
            np.column_stack([a, mid, cut, d, differ + 1]),
            np.column_stack([mid, b, c, cut, differ + 1])[a != c],  # of a node with itself, the same pair again
        ])
        full = (below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= distance)
        stack.append((bit - 1, below[full]))
    return joined.root


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where any of the columns differs from the row before, and the end."""
    changed = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.concatenate([[0], np.flatnonzero(changed) + 1, [len(columns[0])]])


def _join_groups(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within the groups of a partition that is sorted by group, part and fingerprint."""

    def join(rows: np.ndarray) -> pa.RecordBatch:
        groups, parts = _starts(*rows[:4]), _starts(*rows[:5])
        first = np.searchsorted(parts, groups)  # the number of each group's first part
        count = np.diff(first)
        one, two = first[:-1][(count == 1) & (rows[2] == rows[3])[groups[:-1]]], first[:-1][count == 2]
        pairs = np.concatenate([
            np.column_stack([parts[one], parts[one + 1]] * 2),
            np.column_stack([parts[two], parts[two + 1], parts[two + 1], parts[two + 2]]),
        ])
        part = np.repeat(np.arange(len(parts) - 1), np.diff(parts))
        roots = trie_roots(rows[5].view(np.uint64), part, pairs, distance)
        linked = roots != np.arange(len(roots))
        return pa.RecordBatch.from_arrays([pa.array(rows[5][linked]), pa.array(rows[5][roots[linked]])], ["a", "b"])

    waiting = np.empty((6, 0), np.int64)
    for batch in batches:
        rows = np.array([c.to_numpy() for c in batch.columns], np.int64)
        waiting = np.concatenate([waiting, rows], axis=1)
        last = _starts(*waiting[:4])[-2] if waiting.size else 0
        if last:
            yield join(np.ascontiguousarray(waiting[:, :last]))
            waiting = waiting[:, last:]
    if waiting.size:
        yield join(np.ascontiguousarray(waiting))


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints (column ``fp``) within ``distance``.

    Not every pair is listed: a group of n linked fingerprints gives at most n links
    in a task, through which all its members are connected.
    """
    masks = bit_groups(prints.count(), distance)
    keys = F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("key"))
        for i, m in enumerate(masks)
    ]))
    keyed = prints.select("fp", keys.alias("k")).select("fp", "k.*")
    large = (
        keyed.groupBy("mask", "key").count().where(F.col("count") > PART)
        .select("mask", "key", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    )
    own = F.pmod(F.xxhash64("fp"), F.coalesce("parts", F.lit(1))).cast("int")
    dealt = (
        keyed.join(large, ["mask", "key"], "left").withColumn("part", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
        .select("mask", "key", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "part", "fp")
    )
    group = ["mask", "key", "p", "q"]
    order = F.col("fp").bitwiseXOR(F.lit(-(1 << 63)))  # as unsigned numbers
    return (
        dealt.repartition(*group).sortWithinPartitions(*group, "part", order)
        .mapInArrow(lambda batches: _join_groups(batches, distance), "a long, b long")
    )


def similar_groups(prints: DataFrame, distance: int) -> DataFrame:
    """``fp`` and ``root`` for all distinct values of ``fp``: linked ones have the same root."""
    distinct = materialize(prints.select("fp").distinct(), work_path(prints.sparkSession, "simhash"))
    found = components(fingerprint_links(distinct, distance)).withColumnRenamed("node", "fp")
    return distinct.join(found, "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"))


def one_per_group(docs: DataFrame, text: str = "text", key: str = "doc_id", distance: int = 4, shingle: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near-duplicate texts: the smallest key.

    Of repeated rows with that key one stays; null keys stay only in groups that
    have no other. Columns may have any name, and an empty table stays empty.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{key}`").alias("key"), fingerprint(F.col(f"`{text}`"), shingle).alias("fp"))
    rows = materialize(rows, work_path(spark, "simhash"))
    firsts = (
        rows.groupBy("fp").agg(F.min("key").alias("key")).join(similar_groups(rows, distance), "fp")
        .groupBy("root").agg(F.min_by(F.struct("key", "fp"), F.struct(F.col("key").isNull(), "key", "fp")).alias("first"))
        .select(F.col("first.key").alias("_first_key"), F.col("first.fp").alias("_first_print"))
    )
    kept = docs.join(firsts, F.col(f"`{key}`").eqNullSafe(F.col("_first_key")))
    same = kept.withColumn("_print", fingerprint(F.col(f"`{text}`"), shingle)).where("_print = _first_print")
    return same.dropDuplicates(["_first_print"]).select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among all that a chain of near copies joins it with."""
    docs = read_table(spark, tables, "documents").select("doc_id", fingerprint(F.col("text")).alias("fp"))
    docs = materialize(docs, work_path(spark, "simhash"))
    ids = docs.groupBy("fp").agg(F.min("doc_id").alias("first"))
    groups = materialize(ids.join(similar_groups(docs, 4), "fp"), work_path(spark, "simhash"))
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    component = groups.join(smallest, "root").select("fp", "component_id")
    return docs.join(component, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
