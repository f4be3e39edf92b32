"""Worked cases for the column functions and small operators."""

import datetime

from pyspark.sql import functions as F

from roadcast.functions.scalar import (
    congestion_pressure, day_part, efficiency, is_peak, parse_date, pressure_index, speed_kmph,
)
from roadcast.operators.waypoints import dedupe_consecutive, sample_indices
from roadcast.operators.clean import keep_varying_groups


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_peak_and_day_part(spark):
    df = spark.createDataFrame([(h,) for h in [6, 7, 10, 11, 16, 17, 20, 21, None]], "h int")
    assert col_values(df, is_peak("h")) == [0, 1, 1, 0, 0, 1, 1, 0, 0]
    df2 = spark.createDataFrame([(h,) for h in [4, 5, 11, 12, 16, 17, 20, 21, None]], "h int")
    assert col_values(df2, day_part("h")) == [3, 0, 0, 1, 1, 2, 2, 3, 3]


def test_measures(spark):
    df = spark.createDataFrame([(3.0, 55.0, 22.0, 9400.0)], "w double, hum double, t double, m double")
    assert abs(col_values(df, pressure_index("w", "hum", "t"))[0] - 8.0) < 1e-9
    assert abs(col_values(df, efficiency("m", "t", "m_per_min"))[0] - 427.272727) < 1e-5
    assert abs(col_values(df, efficiency("m", "t", "km_per_min"))[0] - 0.427273) < 1e-6
    assert abs(col_values(df, efficiency("m", "t", "inverse_minutes"))[0] - 0.045455) < 1e-6
    assert abs(col_values(df, speed_kmph("m", "t"))[0] - 25.636364) < 1e-6
    p = spark.createDataFrame([(20.0, 10.0, 2, 1, 12.0)], "t double, km double, s int, pk int, b double")
    assert col_values(p, congestion_pressure("t", "km", "s", "pk", "b"))[0] == 8.64


def test_dates(spark):
    df = spark.createDataFrame([("1-2-2025",), ("31-02-2025",), ("2025-11-17",), ("2026/13/40",), (None,)], "d string")
    assert col_values(df, parse_date("d", ("dmy",))) == [datetime.date(2025, 2, 1), None, None, None, None]
    assert col_values(df, parse_date("d"))[2] == datetime.date(2025, 11, 17)


def test_sample_indices(spark):
    df = spark.createDataFrame([(20,), (11,), (5,)], "n int")
    got = col_values(df, sample_indices(F.col("n"), 8, "inner"))
    assert got[0] == [0, 3, 5, 8, 10, 13, 15, 19]
    assert got[1] == [0, 1, 3, 4, 5, 6, 8, 10]
    assert got[2] == [0, 1, 2, 3, 4]
    tail = col_values(df, sample_indices(F.col("n"), 8, "tail"))
    assert tail[0] == [0, 3, 6, 9, 12, 15, 18, 19]
    assert tail[1] == [0, 2, 3, 4, 6, 8, 9, 10]


def test_dedupe_consecutive(spark):
    df = spark.sql("SELECT array(named_struct('lat', 1.0D, 'lon', 1.0D), named_struct('lat', 1.0D, 'lon', 1.0D),"
                   " named_struct('lat', 2.0D, 'lon', 2.0D), named_struct('lat', 1.0D, 'lon', 1.0D)) AS p")
    got = col_values(df, dedupe_consecutive(F.col("p")))[0]
    assert [(x["lat"], x["lon"]) for x in got] == [(1.0, 1.0), (2.0, 2.0), (1.0, 1.0)]


def test_varying_groups_fallback(spark):
    df = spark.createDataFrame([("X", 1.0, 1.0), ("X", 2.0, 1.0), ("Y", 1.0, 1.0), ("Y", 1.0, 1.0)],
                               "destination string, d double, t double")
    assert {r[0] for r in keep_varying_groups(df, "destination", ["d", "t"]).collect()} == {"X"}
    const = spark.createDataFrame([("X", 1.0, 1.0), ("Y", 1.0, 1.0)], "destination string, d double, t double")
    assert keep_varying_groups(const, "destination", ["d", "t"]).count() == 2
