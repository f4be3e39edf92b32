"""Column-set operators: empty columns, alignment, unions, one-hot codes, rounding."""

import pytest

from roadcast.operators.columns import (
    align_features, append_rows, drop_empty_columns, one_hot, round_numeric, select_by_type,
)


def test_drop_empty_columns(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, None, None)], "id int, e double, t string")
    assert drop_empty_columns(df).columns == ["id", "t"]


def test_align_features(spark):
    df = spark.createDataFrame([(1.0, 2.0, 9.0)], "b double, a double, extra double")
    out = align_features(df, ["a", "b", "c"])
    assert out.columns == ["a", "b", "c"] and tuple(out.first()) == (2.0, 1.0, 0.0)
    with pytest.raises(ValueError):
        align_features(df, ["a", "c"], on_missing="error")


def test_append_rows_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, 5)], "id int, x int")
    b = spark.createDataFrame([(2, 3)], "id int, day_of_week int")
    rows = sorted(append_rows(a, b).collect(), key=lambda r: r["origin"])
    assert rows[0]["day_of_week"] is None and rows[1]["x"] is None


def test_one_hot(spark):
    df = spark.createDataFrame([(1, "Rain"), (2, "Clear"), (3, None), (4, "rain")], "id int, c string")
    out = one_hot(df, "c", "cond")
    assert out.columns == ["id", "cond_Clear", "cond_Rain", "cond_rain_2"]
    got = {r["id"]: (r["cond_Clear"], r["cond_Rain"], r["cond_rain_2"]) for r in out.collect()}
    assert got == {1: (0, 1, 0), 2: (1, 0, 0), 3: (0, 0, 0), 4: (0, 0, 1)}


def test_round_and_types(spark):
    df = spark.createDataFrame([(2.5, 0.1234567, "x")], "w double, v double, s string")
    assert select_by_type(df, "numeric") == ["w", "v"] and select_by_type(df, "text") == ["s"]
    r = round_numeric(df, 6, whole=("w",)).first()
    assert r["w"] == 2.0 and r["v"] == 0.123457
