"""Numbers and JSON objects in text; the damaged texts are made up."""

from roadcast.functions.scalar import read_number
from roadcast.plans.catalog import severity_levels


def test_only_finite_decimal_numbers_are_read(spark):
    cases = {"12": 12.0, " 1.5 ": 1.5, "-.5e1": -5.0, "12d": None, "1f": None, "Infinity": None, "1e999": None, "NaN": None, "": None, "0x1": None, None: None}
    got = spark.createDataFrame([(t,) for t in cases], "t string").select("t", read_number("t").alias("n")).collect()
    assert {r.t: r.n for r in got} == cases


def test_severity_levels_are_stable_and_complete(spark):
    values = [0.0] * 500 + [1.0, 1.1, 50.0, 1000.0]
    rows = severity_levels(spark.createDataFrame([(v,) for v in values], "x double"), "x").orderBy("level").collect()
    assert len(rows) == 4
    for r in rows:
        own = [v for v in values if r.min_value <= v <= r.max_value]
        assert len(own) == r.n_values and abs(sum(own) / len(own) - r.centre) < 1e-9
