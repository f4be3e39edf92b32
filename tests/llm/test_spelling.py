"""Spelling variants against a comparison of all pairs."""

import random

import pytest

from roadcast.llm.spelling import letter_runs, word_forms


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


def expected(counts):
    forms = {}
    for word, n in counts.items():
        close = sorted((-m, w) for w, m in counts.items() if near(word, w))
        clear = bool(close) and -close[0][0] >= 2 * n
        forms[word] = len(close), close[0][1] if clear else None, -close[0][0] if clear else None
    out = {}
    for word, (n_near, form, form_n) in forms.items():
        root = word
        while forms[root][1]:
            root = forms[root][1]
        out[word] = counts[word], n_near, form, form_n, root
    return out


def found(df):
    return {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in df.collect()}


@pytest.mark.parametrize("letters, shortest, longest, seed", [("ab", 5, 9, 1), ("aé÷z", 5, 6, 2), ("abcdefg", 5, 7, 3)])
def test_equals_all_pairs(spark, letters, shortest, longest, seed):
    rng = random.Random(seed)
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(shortest, longest))) for _ in range(250)}
    counts = {w: rng.choice([1, 2, 3, 4, 9, 30, 70]) for w in sorted(words)}
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x"), ("", "x"), *[("abab", "x")] * 9]
    df = spark.createDataFrame(rows, "word string, n string").repartition(5)
    assert found(word_forms(df)) == expected({w: n for w, n in counts.items() if n >= 3})


def test_very_long_words(spark):
    counts = {"a" * 3000: 3, "a" * 3001: 6, "a" * 2999 + "b": 12, "b" * 3000: 4}
    df = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string")
    assert found(word_forms(df)) == expected(counts)


def test_words_of_texts_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "Élan ÀB-c d'x", 5), (2, None, 5), (3, "", 5), (3, "no", 5)], "id long, word string, key int")
    rows = letter_runs(df, "id", "word")
    assert sorted(map(tuple, rows.collect())) == [(1, "c"), (1, "d"), (1, "x"), (1, "Àb"), (1, "Élan"), (3, "no")]
    assert word_forms(rows.limit(0)).count() == 0
