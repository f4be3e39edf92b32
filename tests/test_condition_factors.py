"""Condition factors of a few trips made up for the tests."""

from roadcast.plans.catalog import calibrate_condition_factors
from roadcast.sources.tables import SCHEMAS


def test_trips_without_a_day_count_as_weekday(spark, tmp_path):
    days = [(1, 10.0), (None, 30.0), (6, 40.0), (7, 20.0)]
    tables = {
        "trips": [dict(trip_id=i, route_id=1, conditions=0, hour_of_day=12, day_of_week=day, traffic_duration_min=minutes)
                  for i, (day, minutes) in enumerate(days)],
        "route_catalog": [dict(route_id=1, variant="fast", base_duration_min=10.0)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = calibrate_condition_factors(spark, str(tmp_path))
    weekend = {r.level: (r.n_trips, r.multiplier) for r in found.where("factor = 'weekend'").collect()}
    assert weekend == {0: (2, 1.0), 1: (2, 1.5)}
