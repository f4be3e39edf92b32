"""Shards of equal bytes, also with ties, repeats and heavy rows."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roadcast.llm.kd_sharding import shard_by_size, sharded_documents, text_position


@pytest.mark.parametrize("shards", [5, 8])
def test_shards_have_equal_bytes_and_gapless_slots(spark, shards):
    rows = [(i, 1 + i % 37, [float(i % 37), 5.0 if i % 3 else float(i)]) for i in range(3000)] + [(7, 20, [1.0, 5.0])] * 1000
    df = spark.createDataFrame(rows, "shard_key long, bytes long, dims array<double>").repartition(5)
    found = defaultdict(list)
    for r in shard_by_size(df, shards).collect():
        found[r.shard].append(r)
    assert sorted(found) == list(range(shards))
    sizes = [sum(r.bytes for r in f) for f in found.values()]
    assert max(sizes) - min(sizes) <= 37 * 4
    for f in found.values():
        assert sorted(r.slot for r in f) == list(range(len(f)))


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(1, [2.0]), (1, [2.0])], "bytes long, dims array<double>")
    assert len({r.shard for r in shard_by_size(df, 8).collect()}) == 2
    assert shard_by_size(df.limit(0), 8).count() == 0


def test_texts_keep_their_order_as_numbers(spark):
    texts = ["", "a", "ab", "b", "zebra", "é"]
    df = spark.createDataFrame([(t,) for t in [None, *texts]], "t string").select(text_position(F.col("t")).alias("p"))
    got = [r.p for r in df.collect()]
    assert got == sorted(got) and got[0] == got[1] == 0


def test_documents_with_odd_rows(spark, data_root):
    out = sharded_documents(spark, f"{data_root}/sf0.001")
    sizes = [r[1] for r in out.groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.3 * min(sizes)
