"""Counts against plain Python, and the line rules."""

import random
import re

from roadcast.llm.line_quality import clean_lines, document_quality, text_measures


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    twice = {r for r in runs if runs.count(r) > 1}
    hit = {i + k for i, r in enumerate(runs) if r in twice for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len({*lines}), len(hit)


def test_counts(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["a", "b", "\n", "é#", "\t", " ", "\xa0", "<|>"]) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    texts += ["one two \x85", "one two \u2028", "one \u2029", "a b \r\n", "\x85", " \x85 "]
    texts += [None, "", "\n\n", "a b c d e a b c d e", "one two three four five", "x " * 300, "same line\n" * 50]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n_chars int")
    for r in text_measures(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(r.text), r.text
        assert r.n_chars == 1


def test_lines(spark):
    good = "A sentence that ends well enough.\nAnd another one follows here!"
    texts = {
        "नेहा घर गई। वह बाद में लौटी।": ("नेहा घर गई। वह बाद में लौटी।", True),
        "أين ذهبت أمس؟\nمتى عدت إلى البيت؟": ("أين ذهبت أمس؟\nمتى عدت إلى البيت؟", True),
        "She baked cookies for the whole class.": ("She baked cookies for the whole class.", True),
        good: (good, True), good + "\nHome | News | Sport | Shop.": (good, True), "Home\nNews\nContact us": ("", False),
        good + "\n\nWe use cookies on this site.": (good + "\n", True), "": ("", False), None: (None, False),
    }
    docs = spark.createDataFrame([(t, True) for t in texts], "text string, kept boolean")
    for r in clean_lines(docs).collect():
        assert (r.clean_text, r.kept) == texts[r.text]


def test_query_on_all_kinds_of_documents(spark, tmp_path):
    texts = [None, "", "few words.", "one two three four five six seven eight nine ten.", "again and again we say. " * 9,
             "Home\nNews\n" + "menu item " * 9, "long text with words that differ %d.\n" * 2000 % (*range(2000),)]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in document_quality(spark, str(tmp_path)).collect():
        counts = plain(texts[r.doc_id])
        assert tuple(r)[1:6] == counts
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert r.kept == (r.doc_id in (3, 6) and not r.base_failed)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
    assert text_measures(clean_lines(docs)).count() == 0
