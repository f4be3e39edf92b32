"""Clusters against a full search in plain numpy."""

import hashlib

import numpy as np
import pytest

from roadcast.llm.centroids import LARGEST, Centroids, cluster, clustered_embeddings, distances, whole_vectors


def full_search(keys, x, k, rounds, seed):
    order = sorted(range(len(keys)), key=lambda i: (hashlib.sha256(f"{seed}:{keys[i]}".encode()).hexdigest(), x[i].tolist()))
    centroids = x[order[:k]].copy()
    for turn in range(rounds + 1):
        apart = ((x[:, None] - centroids) ** 2).sum(axis=2)
        best = apart.argmin(axis=1)
        if turn < rounds:
            for c in set(best.tolist()):
                centroids[c] = x[best == c].sum(axis=0) // (best == c).sum()
    return best, apart.min(axis=1), centroids


@pytest.mark.parametrize("spread, copies", [(3, 0), (400, 300)])
def test_equals_a_full_search(spark, spread, copies):
    rng = np.random.default_rng(spread)
    x = rng.integers(-spread, spread + 1, (700, 6))
    x[:copies] = x[0]  # one vector may hold a large part of all rows
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    df = spark.createDataFrame(rows, "key long, vector array<long>").repartition(7)
    found, centroids = cluster(df, k=12, rounds=4, seed=9)
    best, distance, expected = full_search([*range(700)], x, 12, 4, 9)
    assert centroids.tolist() == expected.tolist()
    assert sorted(map(tuple, found.collect())) == [*zip(range(700), best.tolist(), distance.tolist())]


def test_bounds_spare_distances_and_lose_none():
    rng = np.random.default_rng(4)
    centres = rng.integers(-500, 500, (20, 8))
    x = centres[rng.integers(0, 20, 2000)] + rng.integers(-9, 10, (2000, 8))
    best, distance = Centroids(centres, centres[:8]).nearest(x, distances(x, centres[:8]))
    apart = ((x[:, None] - centres) ** 2).sum(axis=2)
    assert (best == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_odd_vectors_and_few_rows(spark):
    rows = [(1, [0.5, -0.5]), (2, None), (3, [1.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]),
            (6, [float("inf"), 1.0]), (7, [1e30, -1e30]), (1, [0.5, -0.5]), (8, [0.3, -0.3])]
    df = spark.createDataFrame(rows, "vector long, key array<float>")
    kept = whole_vectors(df, 2, 4, "vector", "key")
    assert sorted(map(tuple, kept.collect())) == [(1, [2, -2]), (1, [2, -2]), (7, [LARGEST, -LARGEST]), (8, [1, -2])]
    found, centroids = cluster(kept)
    assert len(centroids) == 4 and found.where("distance > 1").count() == 0
    found, centroids = cluster(kept.limit(0))
    assert found.count() == 0 and len(centroids) == 0


def test_query_columns(spark, tmp_path):
    rng = np.random.default_rng(8)
    rows = [(i, v) for i, v in enumerate(rng.normal(size=(90, 64)).tolist())] + [(90, [0.0] * 63), (91, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = clustered_embeddings(spark, str(tmp_path)).orderBy("vec_id").collect()
    x = np.floor(256 * np.array([v for _, v in rows[:90]], np.float32).astype(np.float64)).astype(np.int64)
    best, distance, centroids = full_search([*range(90)], x, 40, 5, 2)
    for r, c, d in zip(got, best.tolist(), distance.tolist(), strict=True):
        digest = hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
        assert tuple(r)[1:] == (c, d, distance[best == c].sum(), distance.sum(), digest)
