"""Whole-table order operators give the same result whatever the partitioning."""

import pandas as pd
from pyspark.sql import functions as F

from roadcast.operators.ordering import fill_forward_backward, positions, quantile_bins, rank_first


def test_positions_independent_of_partitioning(spark):
    # One key holds a third of the rows, as a hot key might.
    rows = [(i, 0 if i % 3 == 0 else i % 17) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, k long")
    expected = pd.DataFrame(rows, columns=["id", "k"]).sort_values(["k", "id"]).reset_index(drop=True)
    expected["pos"] = range(len(expected))
    for parts in (1, 7, 31):
        got = positions(df.repartition(parts), ["k", "id"], pos_col="pos").toPandas()
        merged = got.merge(expected, on=["id", "k"], suffixes=("", "_exp"))
        assert len(merged) == 3000
        assert (merged["pos"] == merged["pos_exp"]).all()


def test_positions_per_group(spark):
    rows = [(i, i % 4) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, g long")
    got = positions(df, ["id"], partition_by=["g"], pos_col="p", count_col="n").toPandas()
    for g, part in got.groupby("g"):
        part = part.sort_values("id")
        assert list(part["p"]) == list(range(100))
        assert set(part["n"]) == {100}


def test_fill_forward_backward(spark):
    df = spark.createDataFrame([(1, None), (2, 2), (3, None), (4, 3), (5, None)], "t long, r int")
    got = fill_forward_backward(df, "r", ["t"]).orderBy("t").select("r").collect()
    assert [x[0] for x in got] == [2, 2, 2, 3, 3]


def test_fill_all_null_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "t long, r int")
    assert [x["r"] for x in fill_forward_backward(df, "r", ["t"]).collect()] == [None, None]


def test_quantile_bins_six_values(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(6)], "id long, v double")
    r = rank_first(df, "v", "id")
    got = r.select("id", quantile_bins(F.col("rank"), F.col("_n"), 4).alias("b")).orderBy("id").collect()
    assert [x["b"] for x in got] == [0, 0, 1, 2, 3, 3]
