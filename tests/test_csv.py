"""CSV files: what is written comes back, and damaged records are kept apart."""

from datetime import datetime

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType, TimestampNTZType

from roadcast.sources.tables import read_csv_table, write_csv_table

SCHEMA = StructType([StructField("id", IntegerType()), StructField("a text", StringType()),
                     StructField("x", DoubleType()), StructField("at", TimestampNTZType())])


def test_round_trip(spark, tmp_path):
    at = datetime(2026, 2, 3, 4, 5, 6, 789012)
    rows = [(1, ' two  "quoted", words ', 0.1, at), (2, "line\nbreak\r\nand, comma", 1e-300, None), (3, None, None, at),
            (4, "n/a", -2.5, at), (5, "Zürich '", 3.0, datetime(2026, 1, 1)), (None, "#", 7.0, at)]
    write_csv_table(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{tmp_path}/csv")
    accepted, rejected = read_csv_table(spark, f"{tmp_path}/csv", SCHEMA)
    assert {tuple(r) for r in accepted.collect()} == {*rows} and rejected.count() == 0


def test_damaged_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,a text,x,at\n1,"a, b",2,2026-01-01 00:00:00\n2,short,3\n3,"x ""y""\nz",calm,\n')
    (tmp_path / "b.csv").write_text("id,a text,x,at\n4,c,NaN,\n5,d,1,,6\n6,,1,yesterday\n7,\"\",1,\n")
    accepted, rejected = read_csv_table(spark, str(tmp_path), SCHEMA)
    assert sorted(map(tuple, accepted.collect())) == [
        (1, "a, b", 2.0, datetime(2026, 1, 1)), (4, "c", None, None), (7, None, 1.0, None)]
    assert {(r["record"], r["reason"]) for r in rejected.collect()} == {
        ("2,short,3", "wrong number of fields"), ("5,d,1,,6", "wrong number of fields"),
        ('3,"x ""y""\nz",calm,', "text in a number or time"), ("6,,1,yesterday", "text in a number or time")}
