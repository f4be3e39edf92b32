"""The augmented table: order of its steps and ranges of its values."""

import pandas as pd

from roadcast.plans import augmentation as aug
from roadcast.plans import observations as obs

FACTOR = {1: 1.35, 2: 1.25, 3: 1.20, 4: 1.25, 5: 1.15, 6: 0.85, 7: 0.75}


def test_texts_are_ranked_by_code_point(spark):
    rows = spark.createDataFrame([(1, "b"), (2, None), (3, "Z"), (4, "b")], "obs_id long, conditions string")
    out = {r["obs_id"]: r["conditions"] for r in aug.ranked_text(rows, "conditions").collect()}
    assert out == {3: 0, 1: 1, 4: 1, 2: 2}


def test_augmented_table(spark, data_root):
    base = f"{data_root}/odd"
    out = aug.build_augmented_table(spark, base).toPandas().sort_values(["obs_id", "copy"]).reset_index(drop=True)
    prepared = obs.prepare_observations(spark, base).toPandas().set_index("obs_id")
    assert len(out) == 4 * len(prepared) and not out.duplicated(["obs_id", "copy"]).any()
    assert not out.drop(columns=["source", "destination"]).isna().any().any()
    for c in ("traffic_distance_m", "temp", "humidity", "windspeed", "conditions"):
        assert out[c].between(0, 1).all()
    assert (out["is_weekend"] == out["day_of_week"].isin([6, 7])).all()
    first = out[out["copy"] == 0].set_index("obs_id").join(prepared[["traffic_duration_min", "weekday"]], rsuffix="_raw")
    dated = first[first["weekday"].notna()]
    assert (dated["day_of_week"] == dated["weekday"] + 1).all()
    raw = first["traffic_duration_min_raw"]
    scaled = (raw - raw.min()) / (raw.max() - raw.min())
    plain = (scaled * first["day_of_week"].map(FACTOR) + 0.05 * first["humidity"] + 0.02 * first["windspeed"]
             + 0.01 * first["temp"])
    assert ((first["traffic_duration_min"] / plain).dropna().between(0.949, 1.051) | (plain < 0.001)).all()
    assert ((out["traffic_efficiency"] * (out["traffic_duration_min"] + 1e-6) - 1).abs() < 1e-3).all()
    again = aug.build_augmented_table(spark, base).toPandas().sort_values(["obs_id", "copy"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(out, again)
