"""Redrawn text columns: every value equally likely, null included, whatever the partitions."""

from collections import Counter

from roadcast.operators.resampling import redraw_texts


def test_values_are_drawn_evenly(spark):
    rows = [(i, "common" if i % 3 else ["rare", "Rare", "rare ", "", None][i % 5], "kept", str(i % 700)) for i in range(9000)]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string")
    found = redraw_texts(df, ["a", "c"], "id").collect()
    for i, distinct in ((1, 6), (3, 700)):
        counts, share = Counter(r[i] for r in found), 9000 / distinct
        assert {*counts} == {r[i] for r in rows}
        assert all(abs(n - share) <= 6 * share**0.5 + 5 for n in counts.values())
    assert all(r["b"] == "kept" for r in found) and len({r["id"] for r in found}) == 9000
    assert {*redraw_texts(df.repartition(7, "c"), ["a", "c"], "id").collect()} == {*found}


def test_no_rows_and_one_value(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, a string")
    assert [r["a"] for r in redraw_texts(df, ["a"], "id").collect()] == [None, None]
    assert redraw_texts(df.limit(0), ["a"], "id").count() == 0
