"""Near duplicates against plain comparisons of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from roadcast.llm import simhash
from roadcast.llm.components import components


def brute_groups(prints, distance):
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if bin(a ^ b).count("1") <= distance and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


@pytest.mark.parametrize("part", [7, 50_000])
def test_all_links_are_found(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "PART", part)
    rng = random.Random(part)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):  # chains: each step flips up to five bits
        p = rng.getrandbits(64)
        for _ in range(12):
            prints.add(p)
            for _ in range(rng.randint(1, 5)):
                p ^= 1 << rng.randrange(64)
    signed = [p - (p >> 63 << 64) for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "fp long")
    found = {r.fp % 2**64: r.root for r in simhash.similar_groups(df, 4).collect()}
    expected = brute_groups(prints, 4)
    assert found.keys() == expected.keys()
    pairs = lambda g: {frozenset(p for p in g if g[p] == r) for r in set(g.values())}
    assert pairs(found) == pairs(expected)


def test_smaller_blocks_still_cover_every_link():
    for n in (10, 10**7, 10**11):
        masks = simhash.bit_groups(n, 4)
        rng = random.Random(n)
        for _ in range(300):
            x = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(x & m == 0 for m in masks)


def test_fingerprint_follows_its_definition():
    text = "The QUICK brown fox É jumps\tover the lazy dog dog dog dog dog"
    words = "the quick brown fox É jumps over the lazy dog dog dog dog dog".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.text_fingerprint(text) % 2**64 == expected
    assert simhash.text_fingerprint(" One \n two ") % 2**64 == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.text_fingerprint("\n ") == 0


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(5, long, 1), (3, long, 2), (3, long, 2), (9, "Other words here now", 3), (None, None, 4), (7, "", 5),
            (8, "other WORDS here now", 6), (None, "only without a key", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.fp for r in kept.collect())) == [2, 5, 6, 7]
    assert simhash.one_per_group(docs.limit(0)).count() == 0


def test_components_of_long_chains_hubs_and_loops(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(200)] + [(5000, 5000), (6000, 6001)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({got[i] for i in range(301)}) == 1
    assert len({got[i] for i in range(1000, 1200)}) == 1
    assert len({got[0], got[1000], got[6000]}) == 3


def test_trie_walk_joins_a_dense_group():
    bits = np.unique(np.array([sum(1 << b for b in (i % 7, i % 11 + 8, i % 5 + 20)) for i in range(385)], np.uint64))
    whole = np.array([[0, len(bits), 0, len(bits)]])
    roots = simhash.trie_roots(bits, np.zeros(len(bits), int), whole, 4)
    assert set(roots) == {0}
