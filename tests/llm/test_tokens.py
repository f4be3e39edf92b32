"""Token ids against the tokenizer libraries, and files read back by key."""

import base64
import os
import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadcast.llm import byte_bpe, token_files
from roadcast.llm.perfect_hash import PerfectHash
from roadcast.session import work_path

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
PARTS = [" ", "  ", "\n", "\t", "a", "B", "ing", "'s", "'", "é", "é", "H̱", "ß", "Σ", "İ", "漢字", "🙂", "12", "!?", " ", "\u0085", "\x1c", "\n ", " \n", "<|endoftext|>"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    return [*made, None, "", "x" * 50_000, "so many words " * 20_000]


def test_byte_bpe_equals_the_library_and_decodes_exactly(spark, texts):
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=merges, special_tokens={})
    ranks = byte_bpe.load_ranks(spark, path)
    df = spark.createDataFrame([(t,) for t in texts], "ids string").select("ids", byte_bpe.encode(F.col("ids"), ranks).alias("found"))
    rows = df.select("*", byte_bpe.decode(F.col("found"), ranks).alias("back"),
                     byte_bpe.encode_and_decode(F.col("ids"), ranks).alias("both")).collect()
    for r in rows:
        assert r.found == library.encode_ordinary(r.ids or "")
        assert bytes(r.back) == bytes(r.both.decoded) == (r.ids or "").encode()
        assert r.both.ids == r.found


def test_query_columns(spark, texts, tmp_path):
    spark.createDataFrame([*enumerate(texts[-300:])], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    with open(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=merges, special_tokens={})
    for r in byte_bpe.encode_documents(spark, str(tmp_path)).collect():
        text = texts[-300:][r.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == sha256(text.encode()).hexdigest()


def test_token_files_give_every_document_by_key(spark, texts):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    keys = [7 * i - 500 for i in range(len(texts))]
    keys[5] = keys[6] = keys[7]
    keys[9] = None
    docs = spark.createDataFrame([*zip(keys, texts)], "key long, file string").repartition(4)
    files = token_files.write_token_files(docs, path, work_path(spark, "tokens"), "key", "file")
    asked = docs.select("key").union(spark.createDataFrame([(3,), (10**12,)], "key long"))
    got = token_files.look_up(asked, files).orderBy("start").collect()
    order = sorted(zip(keys, texts), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    assert len(got) == len(order)
    start = 0
    for r, (key, text) in zip(got, order):
        expected = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r.key, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (key, start, expected)
        start += len(expected)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = token_files.write_token_files(docs, os.path.join(FOLDER, "word_bpe_49k.json"), work_path(spark, "tokens"))
    assert token_files.look_up(docs.select("doc_id"), files).count() == 0


def test_perfect_hash_numbers_all_keys():
    keys = np.random.default_rng(1).integers(0, 2**63, 50_000).astype(np.uint64)
    again = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
    assert sorted(again.index(keys).tolist()) == [*range(len(keys))]
    with pytest.raises(ValueError):
        PerfectHash.build(keys[[0, 0]])
    assert PerfectHash.build(keys[:0]).index(keys[:3]).tolist() == [-1, -1, -1]
