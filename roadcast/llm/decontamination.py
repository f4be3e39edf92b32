"""Find benchmark passages in training documents.

Every run of ``WINDOW`` words of a benchmark item counts as a passage. Their hashes
go to all executors; documents are hashed word by word with running sums, so that a
window costs the same at any length, and each hash that is known is verified by the
words themselves.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.perfect_hash import mix
from roadcast.llm.tables import read_table
from roadcast.llm.text_groups import groups
from roadcast.session import materialize, work_path

WINDOW = 10
#: Benchmark text that is broadcast at once; more is taken in several passes.
BLOCK_BYTES = 16_000_000
#: Characters of documents that are hashed at once.
GROUP = 1_000_000

#: Bytes of words: digits, letters and everything beyond ASCII.
IN_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8) + np.array([32 * (65 <= b <= 90) for b in range(256)], np.uint8)
BASE = 0x9E3779B97F4A7C15
SPAN = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("from", pa.int64()), ("to", pa.int64())])
FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(SPAN)), ("items", pa.list_(pa.string()))])
FOUND_TYPE = (
    "struct<n_words:long,n_hit:long,"
    "spans:array<struct<first:long,last:long,from:long,to:long>>,items:array<string>>"
)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Words:
    """Lower-cased words of some texts, with their hashes."""

    def __init__(self, texts: list[str]):
        parts = [t.encode() for t in texts]
        self.begins = np.cumsum([0, *(len(p) + 1 for p in parts)])
        data = LOWER[np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)]
        self.data = data.tobytes()
        edges = np.flatnonzero(np.diff(IN_WORD[data], prepend=False))
        self.start, self.end = edges[::2], edges[1::2]
        self.text = np.searchsorted(self.begins, self.start, "right") - 1
        self.up, self.down = _powers(BASE, len(data)), _powers(pow(BASE, -1, 2**64), len(data))
        self.hash = mix(self._between(data, self.start, self.end), 1)

    def _between(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Polynomial hashes of ranges of values, all modulo 2**64."""
        sums = np.concatenate([[np.uint64(0)], np.cumsum((values.astype(np.uint64) + np.uint64(1)) * self.up[: len(values)])])
        return (sums[end] - sums[start]) * self.down[start]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of the windows that lie within one text."""
        first = np.arange(max(0, len(self.hash) - length + 1))
        first = first[self.text[first] == self.text[first + length - 1]]
        return first, self._between(self.hash, first, first + length)

    def words(self, first: int, length: int) -> bytes:
        return b" ".join(self.data[a:b] for a, b in zip(self.start[first : first + length], self.end[first : first + length]))


class Passages:
    """Windows of benchmark items by length, hash and words."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.items: defaultdict[bytes, set[str | None]] = defaultdict(set)
        hashes = defaultdict(list)
        for group in range(0, len(items), 1000):
            some = items[group : group + 1000]
            words = Words([text for _, text in some])
            counts = np.bincount(words.text, minlength=len(some))
            for length in {*np.minimum(counts, window).tolist()} - {0}:
                first, found = words.windows(length)
                own = np.minimum(counts, window)[words.text[first]] == length
                for at in first[own].tolist():
                    self.items[words.words(at, length)].add(some[words.text[at]][0])
                hashes[length].append(found[own])
        self.hashes = {length: np.unique(np.concatenate(h)) for length, h in hashes.items()}
        self.maybe = {length: np.zeros(1 << 22, bool) for length in hashes}
        for length, known in self.hashes.items():
            self.maybe[length][known >> np.uint64(42)] = True

    def find(self, texts: list[str], before: list[dict | None]) -> list[dict]:
        """What ``FOUND`` holds for each text, joined with what other passages gave before."""
        words = Words(texts)
        counts = np.bincount(words.text, minlength=len(texts))
        begin = np.concatenate([[0], np.cumsum(counts)])
        items = [{*(old["items"] if old else ())} for old in before]
        hits = [(b + x["first"], b + x["last"] + 1) for b, old in zip(begin.tolist(), before) if old for x in old["spans"]]
        for length, known in self.hashes.items():
            first, hashes = words.windows(length)
            near = self.maybe[length][hashes >> np.uint64(42)]
            first, hashes = first[near], hashes[near]
            for at in first[np.isin(hashes, known)].tolist():
                if (own := self.items.get(words.words(at, length))) is not None:
                    hits.append((at, at + length))
                    items[words.text[at]] |= own
        change = np.zeros(len(words.hash) + 1, np.int64)
        if hits:
            np.add.at(change, [a for a, _ in hits], 1)
            np.add.at(change, [b for _, b in hits], -1)
        hit = np.cumsum(change)[:-1] > 0
        found = [
            {"n_words": int(n), "n_hit": 0, "spans": [], "items": sorted(i for i in own if i is not None)}
            for n, own in zip(counts, items)
        ]
        new_text = np.diff(words.text, prepend=-1) > 0
        starts = np.flatnonzero(hit & (new_text | ~np.concatenate([[False], hit[:-1]])))
        ends = np.flatnonzero(hit & np.concatenate([new_text[1:] | ~hit[1:], [True]])) if len(hit) else starts
        for a, b in zip(starts.tolist(), ends.tolist()):
            text = int(words.text[a])
            base, offset = int(begin[text]), int(words.begins[text])
            found[text]["n_hit"] += b + 1 - a
            found[text]["spans"].append({
                "first": a - base, "last": b - base,
                "from": int(words.start[a]) - offset, "to": int(words.end[b]) - offset,
            })
        return found


def _scan(text: Column, before: Column, passages: Broadcast) -> Column:
    @F.arrow_udf(FOUND_TYPE)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, old in batches:
            found: list[dict] = []
            for texts in groups(batch, GROUP):
                found += passages.value.find(texts, old[len(found) : len(found) + len(texts)].to_pylist())
            yield pa.array(found, FOUND)

    return scan(text, before)


def find_passages(
    docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", window: int = WINDOW,
    into: str = "passages",
) -> DataFrame:
    """``docs`` with a struct column ``into``: words, hit words, their spans and the items they come from.

    Spans count words (``first`` to ``last``) and UTF-8 bytes (``from``, ``to``
    exclusive). ``items`` has the columns ``item`` and ``text``. An item shorter than
    the window is one passage; null and wordless texts have none. Items without an id
    count for spans but aren't named. A column called ``into`` is replaced.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES) or 1
    own = items.where(F.col("text").isNotNull()).select(F.col(item).cast("string"), "text").distinct()
    found, before = docs, F.lit(None).cast(FOUND_TYPE)
    for block in range(blocks):
        rows = own.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        passages = docs.sparkSession.sparkContext.broadcast(Passages([tuple(r) for r in rows], window))
        found = found.withColumn(into, _scan(F.col(f"`{text}`"), before, passages))
        before = F.col(f"`{into}`")
        if blocks > 1:  # so that a task holds one block of passages at a time
            found = materialize(found, work_path(docs.sparkSession, "passages"))
    return found


def without_passages(text: Column, passages: Column) -> Column:
    """The text with the spans of ``find_passages`` cut out."""
    data = F.encode(text, "utf-8")
    starts = F.concat(F.array(F.lit(0)), F.transform(passages["spans"], lambda s: s["to"].cast("int")))
    ends = F.concat(F.transform(passages["spans"], lambda s: s["from"].cast("int")), F.array(F.octet_length(text)))

    def between(start: Column, end: Column) -> Column:
        return F.decode(F.substring(data, start + 1, end - start), "utf-8")

    return F.when(text.isNotNull(), F.array_join(F.zip_with(starts, ends, between), ""))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and in how many of their words."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, tables, "benchmark")).select("doc_id", "passages.*")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
