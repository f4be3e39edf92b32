"""Personal data against a plain search. All addresses and numbers are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from roadcast.llm import personal_data as pd

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text):
    # A text without @ has no address; searching a long one for it takes minutes.
    own = [(k, name, p) for k, (name, p) in enumerate(BASE.items()) if name != "email" or "@" in (text or "")]
    found = [(m.start(), k, m.end()) for k, name, p in own for m in re.finditer(p, text or "") if valid(name, m[0])]
    return sorted(found)


def spans(row):
    return [tuple(s) for s in row]


def test_forms_match_a_plain_search(spark):
    rng = random.Random(2)
    parts = ["a", "b@c", "@", ".", "x.io", "é🙂", " ", "\n", "-", "1", "25", "255", "256", "+1 (5", ") 555-0199", "4111111111111111", "4111 1111-1111 1111", "1.2.3.4", "000", "_", "+"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(2500)]
    texts += [None, "", "a@b.com_x@y.com", "a" * 200_000, "1 " * 50_000, "1." * 50_000, "a." * 50_000 + "@b" + ".c" * 50_000, "mail a@b.org " * 300]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, row int")
    for r in pd.find_personal_data(docs).collect():
        assert spans(r.base) == plain(r.text), (r.text or "")[:200]
        assert r.row == 1


def test_contexts_reveal_other_identifiers(spark):
    texts = [f"Please call me on +1 (555) 010-{i:04d} today" for i in range(8)]
    texts += ["Please call me on 555-0199 today", "Part number was 555-7777 there", "she may call me on 5550188."]
    texts += [f"the size is 1.2.3.{i} or" for i in range(3)] + ["the size is 1234567 or"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "base long, text string")
    found = pd.find_personal_data(docs)
    got = {r.text: [r.text[s.start : s.end] for s in r.learned] for r in found.collect() if r.learned}
    assert got == {texts[8]: ["555-0199"], texts[10]: ["5550188"]}
    both = F.concat("base", "learned")
    masked = {r[0] for r in found.select(pd.masked(F.col("text"), both)).collect()}
    assert "Please call me on <phone> today" in masked and "the size is <ip> or" in masked and texts[9] in masked


def learned(spark, texts):
    """What is found by context, with the text it stands in."""
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    return {(r.text, r.text[s.start : s.end]) for r in pd.find_personal_data(docs).collect() for s in r.learned}


def test_ordinary_numbers_stay(spark):
    calls = [f"Please call me on +1 (555) 010-{i:04d} today" for i in range(30)]
    local = "Please call me on 555-0199 today"
    years = [f"{a} {b} 2023 was warm" for a in ("all", "of", "then") for b in ("summer", "autumn", "winter")]
    assert learned(spark, [*calls, local, "Please call me on 2023 today", *years]) == {(local, "555-0199")}


def test_found_numbers_reveal_further_contexts(spark):
    texts = [f"Please call me on +1 (555) 010-{i:04d} today" for i in range(8)]
    local = [f"Please call me on 555-{i:04d} today" for i in range(14)]
    office = [f"Our office tel. 555-{i:04d} rings" for i in range(5)] + ["Our office tel. 555-7777 rings"]
    night = [f"Use night line 555-{i:04d} then" for i in range(5)] + ["Use night line 555-8888 then"]
    years = [f"In the year {y} it" for y in range(2000, 2020)]
    found = learned(spark, [*texts, *local, *office, *night, *years])
    assert {t for t, _ in found} == {*local, *office, *night}


def test_numbers_with_blanks_are_found_whole(spark):
    calls = [f"Please call me on +1 (555) 010-{i:04d} today" for i in range(8)]
    local = ["(555) 010-0199", "555 0199", "020 7946 0958", "06 12 34 56 78", "(020) 7946 0958", "555-0188"]
    texts = {f"Please call me on {n} today": n for n in local}
    texts |= {f"Please call me on 555-0177 {known} today": "555-0177" for known in ("1.2.3.4", "12@b.org")}
    assert learned(spark, [*calls, *texts, "The sum of 020 7946 was"]) == set(texts.items())


def test_overlaps_and_no_documents(spark):
    docs = spark.createDataFrame([("x 1.2.3.4@b.org, é +1.22.33.44 z",), ("none",), (None,)], "text string")
    found = pd.find_personal_data(docs).select(pd.masked(F.col("text"), F.col("base"))).collect()
    assert [r[0] for r in found][1:] == ["none", None]
    assert "b.org" not in found[0][0] and "22" not in found[0][0]
    assert pd.find_personal_data(docs.limit(0)).count() == 0


def test_texts_with_very_many_finds(spark):
    known = " ".join(f"a{i}@b.org 1.2.3.{i % 300}@c.org" for i in range(10_000))
    calls = " ".join(f"call me +1 (555) 01{i:05d} or call me 555-{i:05d} x" for i in range(1_000))
    docs = spark.createDataFrame([(known,), (calls,)], "text string")
    found = pd.find_personal_data(docs)
    for r in found.select("*", pd.masked(F.col("text"), F.concat("base", "learned")).alias("masked")).collect():
        assert spans(r.base) == plain(r.text)
        assert len(r.learned) == (1_000 if r.text == calls else 0)
        out, at = [], 0
        for start, kind, end in sorted(spans(r.base) + spans(r.learned)):
            if start >= at:
                out += [r.text[at:start], f"<{pd.KINDS[kind]}>"]
            at = max(at, end)
        assert r.masked == "".join(out) + r.text[at:]
