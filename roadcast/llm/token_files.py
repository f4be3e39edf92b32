"""Token ids in plain binary files, with constant-time access by document key.

A file holds the ids of its documents one after the other as little-endian unsigned
integers, of 16 bits if the vocabulary fits and else of 32, in ascending order of
their keys. Its index has a minimal perfect
hash of the keys; at a key's number lie a fingerprint, which tells unknown keys
apart but for one in four billion, and the place of its ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.perfect_hash import PerfectHash, mix
from roadcast.llm.storage import new_file, open_file
from roadcast.llm.tables import read_table
from roadcast.llm.text_groups import groups
from roadcast.session import materialize, work_path

END = 1
FILES = "first long, tokens long, documents long, path string, index string"
#: Words whose ids a worker remembers.
REMEMBERED = 1_400_000
READ_AHEAD = 8_000_000
MARKS = (".", ",")
#: Rows without a key are filed under this one.
NO_KEY = -(1 << 63)


class WordTokenizer:
    """A tokenizer that drops white space, so words can be encoded, and remembered, one by one."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.kind = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.width = 2 if self.kind == "H" else 4
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian integers of ``width`` bytes."""
        # Case is dropped later anyway; in plain ASCII it can go first, and more words are known.
        split = [(t.lower() if t.isascii() else t).replace("\n", " ").split(" ") for t in texts]
        new = {w for words in split for w in words if w not in self.known}
        # A mark behind a letter or digit is a token of its own, so such words need no lookup of their own.
        marked = {w for w in new if w[-1:] in MARKS and w[-2:-1].isalnum()}
        plain = [w for w in (new - marked) | {w[:-1] for w in marked} | {*MARKS} if w not in self.known]
        for word, found in zip(plain, self.tokenizer.encode_batch_fast(plain, add_special_tokens=False)):
            self.known[word] = pack(f"<{len(found)}{self.kind}", *found.ids)
        for word in marked:
            self.known[word] = self.known[word[:-1]] + self.known[word[-1]]
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        if len(self.known) > REMEMBERED:
            for word in [*islice(self.known, REMEMBERED // 2)]:
                del self.known[word]
        return ids


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def index_bytes(keys: np.ndarray, counts: np.ndarray, width: int) -> bytes:
    """The index of ascending ``keys`` whose documents have ``counts`` ids of ``width`` bytes."""
    own, first, repeats = np.unique(keys, return_index=True, return_counts=True)
    hashed = PerfectHash.build(own.view(np.uint64))
    table = np.empty(len(own), [("print", "<u4"), ("row", "<u4"), ("rows", "<u4")])
    slots = hashed.index(own.view(np.uint64))
    table["print"][slots] = mix(own.view(np.uint64), 99) >> np.uint64(32)
    table["row"][slots], table["rows"][slots] = first, repeats
    starts = np.concatenate([[0], np.cumsum(counts)]).astype("<i8")
    return np.array([width, len(own), len(starts)], "<i8").tobytes() + table.tobytes() + starts.tobytes() + hashed.to_bytes()


class TokenFile:
    """Keyed access to one file of ids."""

    def __init__(self, path: str, index: str):
        with open_file(index) as file:
            data = file.read()
        self.width, n, m = np.frombuffer(data, "<i8", 3).tolist()
        self.table = np.frombuffer(data, [("print", "<u4"), ("row", "<u4"), ("rows", "<u4")], n, 24)
        self.starts = np.frombuffer(data, "<i8", m, 24 + 12 * n)
        self.hash = PerfectHash.from_bytes(data[24 + 12 * n + 8 * m :])
        self.file = open_file(path)
        self.at, self.ahead = 0, b""

    def get(self, keys: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        """Key, first position in the file and ids (32-bit) of every document with one of the keys."""
        slots = self.hash.index(keys.view(np.uint64))
        entry = self.table[np.maximum(slots, 0)]
        known = (slots >= 0) & (entry["print"] == mix(keys.view(np.uint64), 99) >> np.uint64(32))
        for key, row, rows in zip(keys[known].tolist(), entry["row"][known].tolist(), entry["rows"][known].tolist()):
            for a, b in zip(self.starts[row : row + rows].tolist(), self.starts[row + 1 : row + rows + 1].tolist()):
                ids = self._read(self.width * a, self.width * b)
                yield key, a, np.frombuffer(ids, f"<u{self.width}").astype("<u4").tobytes()

    def _read(self, start: int, end: int) -> bytes:
        if start < self.at or end > self.at + len(self.ahead):
            self.at, self.ahead = start, self.file.read_at(max(end - start, READ_AHEAD), start)
        return self.ahead[start - self.at : end - self.at]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all texts, each with ``END`` behind it, into files by ascending key; return their list.

    ``tokenizer`` is the path of its definition. Null texts are empty, null keys come
    first, and repeated keys keep all their rows.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, counts = _tokenizer(definition.value), [], []
        end = pack(f"<{encoder.kind}", END)
        first = next(batches, None)
        if first is None:
            return
        with new_file(folder, ".ids") as (path, file):
            while first is not None:
                for texts in groups(first.column(1)):
                    for ids in encoder.encode(texts):
                        file.write(ids + end)
                        counts.append(len(ids) // encoder.width + 1)
                keys.append(first.column(0).to_numpy())
                first = next(batches, None)
        all_keys = np.concatenate(keys)
        if len(all_keys):
            with new_file(folder, ".index") as (index, file):
                file.write(index_bytes(all_keys, np.array(counts), encoder.width))
            yield pa.RecordBatch.from_pylist([{
                "first": int(all_keys[0]), "tokens": sum(counts), "documents": len(counts), "path": path, "index": index,
            }])

    rows = docs.select(F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(NO_KEY)).alias("key"), F.col(f"`{text}`").alias("text"))
    dealt = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    return materialize(dealt.mapInArrow(write, FILES), f"{folder}/files")


def look_up(keys: DataFrame, files: DataFrame) -> DataFrame:
    """``key``, ``start`` (ids of all documents before it) and ``ids`` (32-bit, binary) for the keys that ``files`` have.

    ``keys`` has one long column. Each key goes to the one file that can hold it, and
    the file's index leads to its ids.
    """
    listed = files.orderBy("first").collect()  # one row for each file
    firsts = np.array([f["first"] for f in listed], np.int64)
    before = np.cumsum([0, *(f["tokens"] for f in listed)]).tolist()
    places = [(f["path"], f["index"]) for f in listed]

    @F.arrow_udf("int")
    def number(key: pa.Array) -> pa.Array:
        return pa.array(np.maximum(np.searchsorted(firsts, key.to_numpy(zero_copy_only=False), "right") - 1, 0), pa.int32())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, file = None, None
        for batch in batches if places else ():
            wanted, numbers = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for n in np.unique(numbers).tolist():
                if n != open_:
                    open_, file = n, TokenFile(*places[n])
                rows, size = [], 0
                for key, start, ids in file.get(wanted[numbers == n]):
                    rows.append((key, before[n] + start, ids))
                    size += len(ids)
                    if size > READ_AHEAD:
                        yield _rows(rows)
                        rows, size = [], 0
                if rows:
                    yield _rows(rows)

    key = F.coalesce(F.col(f"`{keys.columns[0]}`").cast("long"), F.lit(NO_KEY)).alias("key")
    wanted = keys.select(key).distinct().withColumn("file", number("key"))
    dealt = wanted.repartition(len(places) or 1, "file").sortWithinPartitions("file", "key")  # keys are small, ids not
    return dealt.mapInArrow(read, "key long, start long, ids binary").withColumn("key", F.nullif("key", F.lit(NO_KEY)))


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["key", "start", "ids"])


def tokenized_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents to files, then look up every document there."""
    docs = read_table(spark, tables, "documents")
    definition = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(docs, definition, work_path(spark, "token_ids"))
    found = look_up(docs.select("doc_id"), files)
    return found.select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
