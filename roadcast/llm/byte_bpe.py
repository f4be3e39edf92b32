"""Byte-level BPE: texts to token ids and ids back to bytes.

A pre-token that is itself in the vocabulary is resolved by one perfect-hash
lookup. The others are merged with a heap of byte pairs over a linked list, which
stays near-linear for pre-tokens of any length. Both columns are Arrow functions
beside the JVM's other columns, so extra columns of any name pass untouched.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, islice
from struct import pack

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.perfect_hash import PerfectHash
from roadcast.llm.tables import read_table
from roadcast.llm.text_groups import groups

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Where a match of the pattern may reach over the start of a single blank: between other white space.
BLANKS = re.compile(r"\s (?:\s|\Z)")
#: Bytes of words and their ids that a worker remembers; an entry has some 200 beside its own.
REMEMBERED, ENTRY = 100_000_000, 200


class Vocabulary:
    def __init__(self, rank_file: bytes):
        rows = [line.split() for line in rank_file.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([*map(len, self.tokens)], dtype=np.int64)
        whole = [*self.ranks]
        hashes = np.array([*map(xxhash.xxh64_intdigest, whole)], dtype=np.uint64)
        self.whole = PerfectHash.build(hashes)
        self.at = [(b"", -1)] * len(whole)
        for slot, token in zip(self.whole.index(hashes).tolist(), whole):
            self.at[slot] = (token, self.ranks[token])
        self.pieces = regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}
        self.size = 0

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token: the lowest-ranked pair merges first, the leftmost of equals."""
        rank_of, n = self.ranks.get, len(piece)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank_of(piece[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            mid = after[i]
            if mid < 0 or mid >= n or after[mid] != end:
                continue  # one of the two was merged with another neighbour meanwhile
            after[i], after[mid] = end, -1
            if end < n:
                before[end] = i
                if (r := rank_of(piece[i : after[end]])) is not None:
                    heappush(heap, (r, i, after[end]))
            if (left := before[i]) >= 0 and (r := rank_of(piece[left:end])) is not None:
                heappush(heap, (r, left, end))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words; pre-tokens in the vocabulary need no merging."""
        split = [self.pieces(w) for w in words]
        new = [p for p in dict.fromkeys(chain.from_iterable(split)) if p not in self.known]
        data, found = [p.encode() for p in new], {}
        slots = self.whole.index(np.array([*map(xxhash.xxh64_intdigest, data)], dtype=np.uint64))
        for text, piece, slot in zip(new, data, slots.tolist()):
            token, rank = self.at[slot]
            ids = [rank] if token == piece else self.merge(piece)
            found[text] = pack(f"{len(ids)}i", *ids)
        for word, own in zip(words, split):
            ids = b"".join([found.get(p) or self.known[p] for p in own])
            self.known[word] = ids
            self.size += ENTRY + len(word) + len(ids)

    def words(self, text: str) -> list[str]:
        """Parts of a text that can be split and encoded each on its own."""
        if BLANKS.search(text):
            return self.pieces(text)
        first, *rest = text.split(" ")
        return [first, *[" " + w for w in rest]]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. New words are looked up together, so pass many texts at once."""
        split = [self.words(text) for text in texts]
        new = {w for words in split for w in words if w not in self.known}
        self.learn([*new])
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]
        if self.size > REMEMBERED:  # the older half goes; what is frequent soon comes back
            for word in [*islice(self.known, len(self.known) // 2)]:
                self.size -= ENTRY + len(word) + len(self.known.pop(word))
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def _vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The rank file (under a megabyte) for every executor, which need not have it on disk."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, ranks: Broadcast) -> Column:
    """``array<int>`` of token ids of the whole text; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(ranks.value)
        for batch in batches:
            found = []
            for texts in groups(batch):
                found += vocabulary.encode(texts)
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate(found or [np.empty(0, np.int32)]))

    return ids(text)


def decode(ids: Column, ranks: Broadcast) -> Column:
    """The exact bytes that token ids stand for; null ids give null."""

    @F.arrow_udf("binary")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(ranks.value)
        for batch in batches:
            yield pa.array(
                [None if x.values is None else vocabulary.decode(x.values.to_numpy()) for x in batch],
                pa.binary(),
            )

    return text(ids)


def encode_and_decode(text: Column, ranks: Broadcast) -> Column:
    """A struct of ``ids`` and ``decoded``, the bytes they stand for, from one pass in one worker."""

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(ranks.value)
        for batch in batches:
            found = []
            for texts in groups(batch):
                found += vocabulary.encode(texts)
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, np.concatenate(found or [np.empty(0, np.int32)]))
            yield pa.StructArray.from_arrays([ids, pa.array(map(vocabulary.decode, found), pa.binary())], ["ids", "decoded"])

    return both(text)


def encode_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = load_ranks(spark, os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    both = encode_and_decode(F.col("text"), ranks).alias("both")
    encoded = read_table(spark, tables, "documents").select("doc_id", both).select("doc_id", "both.*")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
