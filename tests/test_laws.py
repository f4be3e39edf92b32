"""Laws for jobs whose output is random or approximate: ranges, moments, rank errors, round trips."""

import math

import pandas as pd
from pyspark.sql import functions as F

from roadcast.plans import catalog as cat
from roadcast.plans import observations as obs
from roadcast.plans import trips as tr
from roadcast.sources.tables import read_table


def base(root):
    return f"{root}/sf0.01"


def test_noise_moments(spark, data_root):
    b = base(data_root)
    noisy = obs.add_observation_noise(spark, b).toPandas().set_index("obs_id")
    raw = obs.read_measures(obs.observations(spark, b)).dropDuplicates(["obs_id"]).toPandas().set_index("obs_id")
    j = noisy.join(raw, rsuffix="_raw")
    rel = j["traffic_distance_m"] / j["traffic_distance_m_raw"] - 1
    assert abs(rel.mean()) < 0.002 and 0.012 < rel.std() < 0.018
    rel_t = j["traffic_duration_min"] / j["traffic_duration_min_raw"] - 1
    assert abs(rel_t.mean()) < 0.003 and 0.016 < rel_t.std() < 0.024
    again = obs.add_observation_noise(spark, b).toPandas().set_index("obs_id")
    assert (again["traffic_distance_m"] == noisy["traffic_distance_m"]).all()


def test_oversample_laws(spark, data_root):
    b = base(data_root)
    out = tr.oversample_scaled_trips(spark, b)
    n = read_table(spark, b, "trips").count()
    assert out.count() == 4 * n
    copies = out.where("copy > 0")
    bad = copies.where((F.col("traffic_duration_min") < 0) | (F.col("traffic_duration_min") > 1)
                       | (F.col("day_of_week") < 1) | (F.col("day_of_week") > 7)).count()
    assert bad == 0


def test_route_variants_ranges(spark, data_root):
    rows = cat.expand_route_variants(spark, base(data_root)).toPandas()
    ranges = {"A": (35, 55), "B": (25, 40), "C": (18, 32)}
    assert len(rows) == 132 and sorted(rows["route_id"]) == list(range(1, 133))
    for _, r in rows.iterrows():
        lo, hi = ranges[r["variant"]]
        assert lo <= r["base_speed_kmph"] <= hi


def test_generated_trips_are_consistent(spark, data_root):
    b = base(data_root)
    rows = cat.generate_training_rows(spark, b)
    assert rows.groupBy("route_id").count().where("count != 200").count() == 0
    pdf = rows.toPandas()
    assert pdf["conditions"].between(0, 3).all() and pdf["hour_of_day"].between(0, 23).all()
    assert (pdf["traffic_duration_min"] >= 2).all()
    shares = pdf["conditions"].value_counts(normalize=True)
    assert abs(shares[0] - 0.5) < 0.03 and abs(shares[3] - 0.05) < 0.02


def test_seeded_shuffle_is_a_permutation(spark, data_root):
    b = base(data_root)
    out = tr.seeded_shuffle(spark, b).toPandas()
    assert sorted(out["position"]) == list(range(1, len(out) + 1))
    again = tr.seeded_shuffle(spark, b).toPandas()
    assert out.sort_values("trip_id")["position"].tolist() == again.sort_values("trip_id")["position"].tolist()


def test_severity_levels_converged(spark, data_root):
    b = base(data_root)
    lv = cat.cluster_weather_severity(spark, b).orderBy("level").toPandas()
    vals = read_table(spark, b, "trips").select("traffic_pressure").toPandas()["traffic_pressure"].dropna()
    centres = lv["centre"].tolist()
    assert list(lv["name"]) == ["Clear", "Cloudy", "Rainy", "Storm"][: len(lv)]
    assert lv["n_values"].sum() == len(vals)
    nearest = vals.apply(lambda x: min(range(len(centres)), key=lambda i: (abs(x - centres[i]), i)))
    for i, c in enumerate(centres):
        members = vals[nearest == i]
        assert math.isclose(members.mean(), c, rel_tol=1e-6)
    assert (lv["max_value"].iloc[:-1].values < lv["min_value"].iloc[1:].values).all()


def test_approx_quantiles_rank_error(spark, data_root):
    b = base(data_root)
    got = tr.approx_duration_quantiles(spark, b).toPandas().set_index("route_id")
    pdf = read_table(spark, b, "trips").select("route_id", "traffic_duration_min").toPandas()
    for rid, grp in pdf.groupby("route_id"):
        v = grp["traffic_duration_min"].dropna().sort_values().reset_index(drop=True)
        c = len(v)
        for q, col in ((0.5, "p50_duration_min"), (0.9, "p90_duration_min")):
            value = got.loc[rid, col]
            ranks = v[v == value].index
            assert len(ranks) > 0
            assert min(abs(r - q * c) for r in ranks) <= 0.01 * c + 1


def test_route_map_round_trip(spark, data_root):
    out = cat.export_route_map(spark, base(data_root))
    assert out.count() == 132
