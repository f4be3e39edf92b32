"""Passages against a plain search of word lists."""

import random
import re

import pytest
from pyspark.sql import functions as F

from roadcast.llm import decontamination as dec

WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def brute(text, items, window=10):
    words, hit, found = WORDS.findall(lower(text or "")), set(), set()
    for item, passage in items:
        own = WORDS.findall(lower(passage or ""))
        size = min(window, len(own))
        for i in range(len(own) - size + 1) if own else ():
            for at in range(len(words) - size + 1):
                if words[at : at + size] == own[i : i + size]:
                    hit |= {*range(at, at + size)}
                    found.add(item)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("block", [50, 16_000_000])
def test_spans_match_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(dec, "BLOCK_BYTES", block)
    monkeypatch.setattr(dec, "GROUP", 300)
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice(["a", "B", "été", "x1", "漢字", "b-a", "É"]) for _ in range(n))
    items = [(1, some(12)), (2, some(25)), (3, "short One"), (4, None), (5, "?!"), (None, some(11)), (1, some(12)), (20, "x1")]
    docs = [(i, some(rng.randint(0, 30))) for i in range(60)]
    docs += [(100 + k, some(5) + " " + lower(t or "").upper() + "! " + some(4)) for k, (_, t) in enumerate(items)]
    docs += [(200, None), (201, ""), (201, ""), (None, items[1][1])]
    df = spark.createDataFrame(docs, "passages_id long, text string")
    got = dec.find_passages(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(docs)
    for row in got:
        assert (row.passages.n_words, row.passages.n_hit, row.passages["items"]) == brute(row.text, items), row


def test_passages_are_cut_out(spark):
    docs = spark.createDataFrame([("Été one TWO three, tail",), ("clean",), ("one two three",), (None,)], "text string")
    items = spark.createDataFrame([("x", "one two three")], "item_id string, text string")
    found = dec.find_passages(docs, items)
    left = found.select(dec.without_passages(F.col("text"), F.col("passages")).alias("t")).collect()
    assert [r.t for r in left] == ["Été , tail", "clean", "", None]
    assert dec.find_passages(docs.limit(0), items).count() == 0
    assert dec.find_passages(docs, items.limit(0)).where("passages.n_hit > 0").count() == 0
