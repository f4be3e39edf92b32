"""Spelling variants: words of a vocabulary that differ by one letter, and the form each stands for.

Near words share either the first half of the searched word or its last half. Each half
is matched exactly and the search then goes on over the other half, where it allows one
error. Both searches run on FM-indexes, one over the words and one over the reversed words:
a pattern is a range of suffix ranks, and one letter more maps it to a smaller one. Words
that can share a half meet in one block, so an index never has to hold the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.session import materialize, work_path

#: Words in one index, unless a single block has more.
INDEXED = 50_000
NEAR = "word string, n_near long, form string, form_n long"


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``word`` for every run of Latin letters, A-Z in lower case; null texts have none."""
    runs = F.regexp_extract_all(F.col(f"`{text}`"), F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select(F.col(f"`{key}`").alias("key"), F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", upper, upper.lower()))


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a text in their order; the compared length doubles in each step."""
    rank, width, n = np.unique(text, return_inverse=True)[1].astype(np.int64), 1, len(text)
    while True:
        later = np.zeros(n, np.int64)
        later[: n - width] = rank[width:] + 1
        order = np.argsort(rank * (n + 1) + later, kind="stable")
        key = rank[order] * (n + 1) + later[order]
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        if rank[order[-1]] == n - 1:
            return order
        width *= 2


class FmIndex:
    """Distinct words in ascending order, each between two delimiters, searched from their ends."""

    def __init__(self, words: list[str]):
        codes = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), np.uint32)
        self.letters, text = np.unique(codes, return_inverse=True)
        order, self.n = suffix_order(text), len(text)
        self.before = text[order - 1]  # the letter before each suffix; a delimiter before the first
        self.places = np.sort(self.before * self.n + np.arange(self.n))
        self.text, self.lengths = text, np.array([*map(len, words)], np.int64)
        self.ends = np.cumsum(self.lengths + 1)  # the delimiter behind each word

    def step(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranks of ``letter`` followed by what the ranks ``low`` to ``high`` begin with."""
        return np.searchsorted(self.places, letter * self.n + low), np.searchsorted(self.places, letter * self.n + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every letter that stands before each range, as pairs of range number and letter."""
        few = high - low <= len(self.letters)
        sizes = np.where(few, high - low, 0)
        at = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        some = np.unique(np.repeat(np.arange(len(low)), sizes) * len(self.letters) + self.before[at])
        all_ = (np.flatnonzero(~few)[:, None] * len(self.letters) + np.arange(len(self.letters))).ravel()
        ranges, letter = np.divmod(np.concatenate([some, all_]), len(self.letters))
        return ranges[letter > 0], letter[letter > 0]

    def near(self, asked: np.ndarray, errors_in: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (asked word, other word) that one error in the first ``errors_in`` letters sets apart.

        All searches advance together, one letter at a time.
        """
        end, left = self.ends[asked], self.lengths[asked].copy()
        low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(self.lengths) + 1)
        first = end - left  # where each word begins
        while (at := np.flatnonzero(left > errors_in)).size:
            left[at] -= 1
            low[at], high[at] = self.step(self.text[first[at] + left[at]], low[at], high[at])

        exact = np.stack([np.arange(len(asked)), left, low, high])
        wrong, found = np.empty((4, 0), np.int64), []
        while exact.size or wrong.size:
            done = wrong[:, wrong[1] == 0]
            found.append((done[0], *self.step(np.int64(0), done[2], done[3])))
            wrong = self._advance(wrong, first)
            if exact.size:
                wrong = np.unique(np.concatenate([wrong, *self._errors(exact, first)], axis=1), axis=1)
                exact = self._advance(exact, first)
        asked_at, low, high = map(np.concatenate, zip(*found))
        hit = high > low
        # Rank 0 is the delimiter at the very end; those before the words follow in the words' order.
        pairs = np.unique(asked_at[hit] * len(self.lengths) + low[hit] - 1)
        return np.divmod(pairs, len(self.lengths))

    def _advance(self, states: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Match the next letter of the word, if it has one left."""
        word, left, low, high = states[:, states[1] > 0]
        low, high = self.step(self.text[first[word] + left - 1], low, high)
        return np.stack([word, left - 1, low, high])[:, high > low]

    def _errors(self, states: np.ndarray, first: np.ndarray) -> Iterator[np.ndarray]:
        """States after one letter dropped, added or replaced."""
        word, left, low, high = states
        yield np.stack([word, left - 1, low, high])[:, left > 0]
        ranges, own = np.unique(low * (self.n + 1) + high, return_inverse=True)  # many words share a range
        number, letter = self.letters_before(*np.divmod(ranges, self.n + 1))
        new_low, new_high = self.step(letter, *(x[number] for x in np.divmod(ranges, self.n + 1)))
        count = np.bincount(number, minlength=len(ranges))
        start = np.cumsum(count) - count
        order = np.argsort(number, kind="stable")
        sizes = count[own]
        child = order[np.repeat(start[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        state = np.repeat(np.arange(len(word)), sizes)
        alive = new_high[child] > new_low[child]
        child, state = child[alive], state[alive]
        yield np.stack([word[state], left[state], new_low[child], new_high[child]])
        other = (left[state] > 0) & (letter[child] != self.text[first[word[state]] + left[state] - 1])
        child, state = child[other], state[other]
        yield np.stack([word[state], left[state] - 1, new_low[child], new_high[child]])


def near_in_block(rows: dict[str, tuple[int, bool]], reverse: bool) -> pa.RecordBatch:
    """Number of near words and the most frequent one, for the asked words of ``rows`` that have any.

    ``rows`` has each word's count and whether it is asked for. Of two near words, the half
    before their first difference decides which of the two searches reports them.
    """
    turned = sorted((word[::-1], word, *found) for word, found in rows.items()) if reverse else [
        (word, word, *rows[word]) for word in sorted(rows)]
    keys, words, counts, is_asked = zip(*turned)
    index, asked = FmIndex([*keys]), np.flatnonzero(is_asked)
    half = index.lengths[asked] // 2
    who, other = index.near(asked, index.lengths[asked] - half if reverse else half)
    if not reverse:
        heads = {}
        head = np.array([[heads.setdefault(w[: (len(w) + d) // 2], len(heads)) for w in words] for d in (-1, 0, 1)])
        change = index.lengths[asked[who]] - index.lengths[other]
        differs = head[change + 1, other] != head[1, asked[who]]
        who, other = who[differs], other[differs]
    n = np.array(counts, np.int64)
    alphabetic = np.empty(len(words), np.int64)
    alphabetic[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((alphabetic[other], -n[other], who))
    who, other = who[order], other[order]
    first = np.flatnonzero(np.diff(who, prepend=-1))
    return pa.RecordBatch.from_arrays([
        pa.array([words[i] for i in asked[who[first]]], pa.string()), pa.array(np.diff(first, append=len(who)), pa.int64()),
        pa.array([words[i] for i in other[first]], pa.string()), pa.array(n[other[first]], pa.int64()),
    ], ["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``form`` and ``form_n`` for every word that has near words.

    ``words`` has distinct words of at least two letters and their counts ``n``. The form
    is the near word of largest count, the first in code-point order among equals.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, last, side = {}, None, None
        for batch in batches:
            for reverse, block, word, n, asked in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and (reverse != side or block != last and len(rows) >= INDEXED):
                    yield near_in_block(rows, side)
                    rows = {}
                last, side = block, reverse
                rows[word] = n, asked or word in rows and rows[word][1]
        if rows:
            yield near_in_block(rows, side)

    # A word of n letters is asked for by its half of n // 2 letters, and found by those of words one shorter or longer.
    length = F.length("word")
    halves = F.array_distinct(F.transform(F.array(length - 1, length, length + 1), lambda x: F.floor(x / 2).cast("int")))
    sides = words.select("word", "n", F.explode(halves).alias("half")).withColumn(
        "reverse", F.explode(F.array(F.lit(False), F.lit(True))))
    # The last letters decide for words read from the end, the first letters for reversed ones.
    shared = F.when(F.col("reverse"), F.expr("left(word, half)")).otherwise(F.expr("right(word, half)"))
    blocks = sides.select("reverse", F.xxhash64("half", shared).alias("block"), "word", "n",
                          (F.col("half") == F.floor(length / 2)).alias("asked"))
    dealt = blocks.repartition("reverse", "block").sortWithinPartitions("reverse", "block")
    found = dealt.mapInArrow(search, NEAR)
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"),
    ).select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the chain of forms that starts at each word ends.

    ``forms`` has ``word`` and ``form``, without cycles. Each round doubles the steps taken.
    """
    spark = forms.sparkSession
    ahead = materialize(forms.select("word", F.col("form").alias("root")), work_path(spark, "spelling", "roots"))
    while True:
        further = ahead.toDF("root", "next")
        joined = ahead.join(further, "root", "left")
        if joined.where("next is not null").isEmpty():
            return ahead
        ahead = materialize(joined.select("word", F.coalesce("next", "root").alias("root")),
                            work_path(spark, "spelling", "roots"))


def word_forms(occurrences: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every word with its number of occurrences, its near words, its form and its root.

    ``occurrences`` has one row for each ``word`` in the corpus. Words under ``min_length``
    letters or ``min_count`` occurrences, and nulls, are left out. ``form`` is the most
    frequent near word if it occurs ``ratio`` times as often or more, else null; ``root``
    follows forms to the last, and is the word itself without one.
    """
    if min_length < 2:
        raise ValueError("near words need a half of one letter or more")
    spark = occurrences.sparkSession
    counted = occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    words = materialize(counted.where(F.col("n") >= min_count), work_path(spark, "spelling", "words"))
    clear = F.col("form_n") >= ratio * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(clear, F.col("form")).alias("form"), F.when(clear, F.col("form_n")).alias("form_n"))
    found = materialize(found, work_path(spark, "spelling", "forms"))
    return found.join(roots(found.where("form is not null")), "word", "left").withColumn(
        "root", F.coalesce("root", "word"))
