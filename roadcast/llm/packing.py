"""Token sequences of one length, packed from whole documents and pieces of them.

Documents longer than a sequence fill whole ones; what remains of each is packed by
minimum bin slack: of all multisets of remaining lengths, the one whose sum comes
closest to a full sequence is taken, as often as there are pieces for it. Only where
no multiset fits exactly is another piece cut. Tokens are encoded and packed in one
pass, without a shuffle: a task packs its documents in blocks that fit in memory.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.byte_bpe import SPLIT, load_ranks
from roadcast.llm.tables import read_table
from roadcast.llm.text_groups import groups

END = 0
#: Tokens that a task packs together (four bytes each).
BLOCK_TOKENS = 8_000_000
PIECES = "key long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, among them the longest one, whose sum is closest to ``capacity``.

    Gives how often each length is used, at most as often as ``counts`` has it. Bit ``s``
    of a set says that sum ``s`` can be made of the lengths seen so far; the sets
    before each length lead back from the best sum to the lengths that make it.
    """
    lengths = sorted((n for n in counts if counts[n]), reverse=True)
    within, sums, seen = (1 << capacity + 1) - 1, 1 << lengths[0], []
    for length in lengths:
        seen.append((length, sums))
        left, step = min(counts[length] - (length == lengths[0]), capacity // length), 1
        while left > 0:  # 1, 2, 4, ... copies at once reach every number of copies
            step = min(step, left)
            sums |= sums << length * step & within
            left -= step
            step *= 2
        if sums >> capacity:
            break
    total, used = sums.bit_length() - 1, defaultdict(int)
    for length, before in reversed(seen):
        while not before >> total & 1:
            total -= length
            used[length] += 1
    used[lengths[0]] += 1
    return dict(used)


def pack_lengths(lengths: np.ndarray, capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (item, start in it, length); all but the last ones are full.

    Less than a sequence is left in the end. It is dealt to sequences of a power of two
    of tokens each, which need no padding.
    """
    packed, rest = [], defaultdict(list)
    for item, length in enumerate(lengths.tolist()):
        whole = length - length % capacity
        packed += [[(item, at, capacity)] for at in range(0, whole, capacity)]
        if length > whole:
            rest[length - whole].append((item, whole))
    while rest:
        used = fullest({n: len(items) for n, items in rest.items()}, capacity)
        full = sum(n * k for n, k in used.items()) == capacity
        for _ in range(min(len(rest[n]) // k for n, k in used.items()) if full else 1):
            packed.append([(*rest[n].pop(), n) for n, k in used.items() for _ in range(k)])
        rest = defaultdict(list, {n: items for n, items in rest.items() if items})
        room = capacity - sum(n for *_, n in packed[-1])
        if room and rest:  # every piece left is longer than the room
            longest = max(rest)
            item, at = rest[longest].pop()
            packed[-1].append((item, at, room))
            rest[longest - room].append((item, at + room))
            if not rest[longest]:
                del rest[longest]
        elif room:
            packed += powers_of_two(packed.pop())
    return packed


def powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """The pieces one after the other, cut into sequences of 2^k tokens, longest first."""
    total, out = sum(n for *_, n in pieces), []
    pieces = pieces[::-1]
    for size in (1 << b for b in reversed(range(total.bit_length())) if total >> b & 1):
        out.append([])
        while size:
            item, at, length = pieces.pop()
            taken = min(size, length)
            out[-1].append((item, at, taken))
            size -= taken
            if length > taken:
                pieces.append((item, at + taken, length - taken))
    return out


@lru_cache(maxsize=1)
def _encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def pack(docs: DataFrame, ranks: str, capacity: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents with their ids (32-bit little-endian, ``END`` behind each document).

    ``ranks`` is the path of a byte-level BPE rank file. A piece lies at ``offset`` of
    sequence ``sequence_id`` and holds ``length`` of its document's ``doc_tokens`` ids from
    ``start`` on. Null and empty texts have the end id only; null or repeated keys keep all
    their rows; other columns are left out. A task that runs again makes the same sequences as
    long as its rows come in the same order, so write rows that come out of a shuffle first.
    """
    rank_file = load_ranks(docs.sparkSession, ranks)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
        encoding, keys, ids, size = _encoding(rank_file.value), [], [], 0
        for batch in batches:
            keys += batch.column(0).to_pylist()
            for texts in groups(batch.column(1)):
                for value in texts:
                    ids.append(np.append(encoding.encode_to_numpy(value, disallowed_special=()), END).astype("<u4"))
                    size += len(ids[-1])
            if size >= BLOCK_TOKENS:
                yield keys, ids
                keys, ids, size = [], [], 0
        yield keys, ids

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for keys, ids in blocks(batches):
            rows, size = [], 0
            for sequence in pack_lengths(np.array([*map(len, ids)], np.int64), capacity):
                offset = 0
                for item, start, length in sequence:
                    piece = ids[item][start : start + length].tobytes()
                    rows.append((keys[item], start, length, piece, len(ids[item]), number, offset))
                    offset += length
                number, size = number + 1, size + offset
                if size > 1_000_000:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    rows = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(packed, PIECES).withColumnRenamed("key", key)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PIECES.split(", ")]
    kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def packed_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(read_table(spark, tables, "documents"), ranks).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
