"""Judge urls by a few written rules and a host list of any size.

The list becomes a cascade of Bloom filters: the first encodes the listed hosts, the
next those other hosts of the corpus that the first takes for listed, the next the
listed ones that the second takes for others, and so on until no host is mistaken.
For every host of the corpus the answer is exact, and pages need no join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.perfect_hash import mix
from roadcast.llm.tables import read_table
from roadcast.session import materialize, work_path


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
#: Parts of host names that put a host on the list.
LISTED_NAMES = ("ads", "bets", "casino", "pills", "spam")
#: Hosts for which one task builds a cascade, and bytes of cascades broadcast at once.
PART_KEYS, BLOCK_BYTES = 2_000_000, 64_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Cascade:
    """Exact membership among the keys it was built from; keys are pairs of 64-bit hashes."""

    def __init__(self, levels: list[tuple[int, np.ndarray]]):
        self.levels = levels

    @classmethod
    def build(cls, keys: np.ndarray, listed: np.ndarray) -> Cascade:
        inside, outside, levels = keys[listed], keys[~listed], []
        while len(inside):
            # The first filter lets through about as many others as are listed, later ones half.
            hashes = 1 if levels else max(1, round(math.log2(max(2, len(outside) / len(inside)))))
            bits = np.zeros(math.ceil(1.45 * hashes * len(inside)) + 8, bool)
            for place in _places(inside, len(levels), hashes, len(bits)):
                bits[place] = True
            levels.append((hashes, bits))
            mistaken = outside[_holds(outside, len(levels) - 1, hashes, bits)]
            inside, outside = mistaken, inside
        return cls(levels)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """A key is listed if the first filter without it has an odd number, counted from 0."""
        answer, left = np.zeros(len(keys), bool), np.arange(len(keys))
        for level, (hashes, bits) in enumerate(self.levels):
            left = left[_holds(keys[left], level, hashes, bits)]
            answer[left] = level % 2 == 0
        return answer


def _places(keys: np.ndarray, level: int, hashes: int, size: int) -> Iterator[np.ndarray]:
    for i in range(hashes):
        yield (mix(keys[:, 0] + np.uint64(i) * (keys[:, 1] | np.uint64(1)), level) % np.uint64(size)).astype(np.int64)


def _holds(keys: np.ndarray, level: int, hashes: int, bits: np.ndarray) -> np.ndarray:
    return np.all([bits[place] for place in _places(keys, level, hashes, len(bits))], axis=0)


def build_cascades(hosts: DataFrame) -> DataFrame:
    """Cascades over distinct ``host`` with ``listed``, dealt by hash into parts for one task each."""
    parts = math.ceil(hosts.count() / PART_KEYS) or 1
    keyed = hosts.select(*_hashes(F.col("host"), parts), F.coalesce("listed", F.lit(False)).alias("listed"))

    def build(group: pa.Table) -> pa.Table:
        keys = np.column_stack([group[c].to_numpy().view(np.uint64) for c in ("a", "b")])
        levels = Cascade.build(keys, group["listed"].to_numpy()).levels
        packed = [{"hashes": n, "size": len(bits), "bits": np.packbits(bits).tobytes()} for n, bits in levels]
        level = pa.struct([("hashes", pa.int32()), ("size", pa.int64()), ("bits", pa.binary())])
        return pa.table({"part": group["part"][:1], "levels": pa.array([packed], pa.list_(level))})

    schema = "part int, levels array<struct<hashes:int,size:long,bits:binary>>"
    return materialize(keyed.groupBy("part").applyInArrow(build, schema), work_path(hosts.sparkSession, "cascade"))


def _hashes(key: Column, parts: int) -> list[Column]:
    a, b = F.xxhash64(key), F.xxhash64(key, F.lit(1))
    return [F.pmod(b, F.lit(parts)).cast("int").alias("part"), a.alias("a"), b.alias("b")]


def with_listed(rows: DataFrame, key: str, cascades: DataFrame, into: str = "listed") -> DataFrame:
    """``rows`` with whether the list holds ``key``, exact for keys that the cascades were built over."""
    sizes = cascades.select("part", F.aggregate("levels", F.lit(0.0), lambda n, x: n + x["size"] / 8)).collect()
    blocks = math.ceil(sum(n for _, n in sizes) / BLOCK_BYTES) or 1
    out = rows.withColumn(into, F.lit(False))
    for block in range(blocks):
        own = cascades.where(F.pmod("part", F.lit(blocks)) == block).collect()
        filters = {
            r.part: Cascade([(x.hashes, np.unpackbits(np.frombuffer(x.bits, np.uint8), count=x.size).astype(bool)) for x in r.levels])
            for r in own
        }
        holds = _lookup(rows.sparkSession.sparkContext.broadcast(filters))
        out = out.withColumn(into, F.col(into) | holds(*_hashes(F.col(f"`{key}`"), max(len(sizes), 1))))
        if blocks > 1:  # so that a task holds one block of filters at a time
            out = materialize(out, work_path(rows.sparkSession, "cascade"))
    return out


def _lookup(filters: Broadcast) -> Callable[..., Column]:
    @F.arrow_udf("boolean")
    def holds(part: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        parts, own = part.to_numpy(), filters.value
        keys = np.column_stack([a.to_numpy().view(np.uint64), b.to_numpy().view(np.uint64)])
        found = np.zeros(len(keys), bool)
        for n in own.keys() & {*parts.tolist()}:
            found[parts == n] = own[n].holds(keys[parts == n])
        return pa.array(found)

    return holds


def url_host(url: Column) -> Column:
    """Host in lower-case ASCII; empty for null and for texts without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct, or null."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        own = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        fits = F.when(own, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(fits)
    return fits


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = RULES, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (replaced if there).

    The longest fitting rule decides; without one, hosts in ``listed`` (column
    ``host``) are blocked and all others allowed. Urls without a host are allowed.
    """
    parsed = pages.withColumns({"host": url_host(F.col(f"`{url}`")), "path": url_path(F.col(f"`{url}`"))})
    marked = listed.select("host").distinct().withColumn("listed", F.lit(True))
    cascades = build_cascades(parsed.select("host").distinct().join(marked, "host", "left"))
    found = with_listed(parsed, "host", cascades, "_listed").withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(F.col("_rule.verdict"), F.when(F.col("_listed"), "block").otherwise("allow"))
    return found.withColumns({"rule": F.col("_rule.rule"), "verdict": verdict}).drop("_listed", "_rule")


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on every page's url; hosts named after advertising, betting, pills or spam are listed."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    name = rf"(^|[.-])({'|'.join(LISTED_NAMES)})([.-]|$)"
    listed = pages.select(url_host(F.col("url")).alias("host")).where(F.col("host").rlike(name))
    return judge_urls(pages, listed).select("page_id", "host", "path", "rule", "verdict")
