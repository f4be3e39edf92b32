"""Packed sequences: every id in exactly one piece, ids as the tokenizers library gives them."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadcast.llm.packing import END, fullest, pack, pack_lengths, packed_documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_files = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def test_fullest_multiset_equals_trying_all():
    rng = random.Random(6)
    for _ in range(300):
        counts = {rng.randint(1, 40): rng.randint(1, 4) for _ in range(rng.randint(1, 5))}
        used, longest = fullest(counts, 40), max(counts)
        assert used[longest] >= 1 and all(k <= counts[n] for n, k in used.items())
        pieces = [n for n in counts for _ in range(counts[n] - (n == longest))]
        sums = {longest}
        for n in pieces:
            sums |= {s + n for s in sums if s + n <= 40}
        assert sum(n * k for n, k in used.items()) == max(sums)


@pytest.mark.parametrize("lengths", [[], [1], [1024], [1025, 3000, 1], [700] * 50, [*range(1, 2000, 7)], [600, 500, 400]])
def test_no_padding_and_no_token_lost(lengths):
    packed = pack_lengths(np.array(lengths, np.int64), 1024)
    sizes = [sum(n for *_, n in sequence) for sequence in packed]
    assert all(s == 1024 or s & (s - 1) == 0 for s in sizes) and sum(s < 1024 for s in sizes) <= 10
    pieces = sorted(piece for sequence in packed for piece in sequence)
    for item, length in enumerate(lengths):
        at = 0
        for _, start, n in (p for p in pieces if p[0] == item):
            assert start == at and n > 0
            at += n
        assert at == length


@needs_files
def test_documents_equal_the_library(spark, tmp_path):
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    rng = random.Random(7)
    parts = [" ", "  ", "\n", "the ", "a", "ing", "'s", "é", "漢字", "🙂", "12", "\u0085", "\x1c", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", "many words " * 9000, "x" * 5000]
    docs = [(i, t) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rows = packed_documents(spark, str(tmp_path)).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc_id, text in docs:
        ids, at = library.encode(text or "", add_special_tokens=False).ids + [END], 0
        for r in sorted(by_doc.pop(doc_id), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : at], "<u4").tobytes())
        assert at == len(ids)
    assert not by_doc
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == 1024 or at & (at - 1) == 0


@needs_files
def test_clashing_names_nulls_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (5, "c", 2), (5, "c", 3)], "start long, ids string, length int")
    ranks = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    rows = pack(docs.coalesce(1), ranks, key="start", text="ids").collect()
    assert sorted((r[0] is None, r[0] or 0) for r in rows if r[1] == 0) == [(False, 5), (False, 5), (True, 0)]
    assert pack(docs.limit(0), ranks, key="start", text="ids").count() == 0
