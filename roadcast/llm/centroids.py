"""Exact centroid clustering of integer vectors, with Ptolemaic pivots.

For two pivots p and q, Ptolemy's inequality bounds the distance of a vector x from a
centroid c: d(x, c) * d(p, q) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)|. The vectors'
distances from the pivots are computed once and kept with them, so a round computes
exact distances only where the bounds leave a centroid in play. Bounds are rounded down;
the clusters are those of a full search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.tables import read_table
from roadcast.session import materialize, work_path

#: Components beyond this are set to it, so that a squared distance fits in 64 bits.
LARGEST = 1 << 26
#: The first centroids that serve as pivots; each forms pairs with the next and the one after.
PIVOTS = 8


def whole_vectors(df: DataFrame, dimensions: int, scale: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key`` and ``vector``: integers floor(scale * x) of vectors with ``dimensions`` finite components, others go."""
    x = F.col(f"`{vector}`").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))  # NaN is above infinity here
    scaled = F.transform(x, lambda v: F.greatest(F.least(v * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
    return df.where((F.size(x) == dimensions) & finite).select(
        F.col(f"`{key}`").alias("key"), F.transform(scaled, lambda v: F.floor(v)).alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the smallest hash of seed and key; fewer if there are fewer."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("key").cast("string")), 256)
    return np.array([r["vector"] for r in vectors.orderBy(digest, "vector").limit(k).collect()], np.int64)


def _components(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of every row from every pivot; only rounding separates them from the exact ones."""
    return np.sqrt(np.stack([((x - p) ** 2).sum(axis=1) for p in pivots], axis=1).astype(np.float64))


class Centroids:
    """Nearest centroids by bounds from ``pivots``."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids = centroids
        n, between, own = len(pivots), distances(pivots, pivots), distances(centroids, pivots)
        pairs = [(p, (p + gap) % n) for gap in (1, 2) for p in range(n)]
        pairs = [(p, q) for p, q in pairs if between[p, q] > 0]
        self.p, self.q = np.array(pairs, np.int64).reshape(-1, 2).T
        apart = between[self.p, self.q][:, None]
        self.to_p, self.to_q = own[:, self.p].T / apart, own[:, self.q].T / apart

    def nearest(self, x: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid (the smaller of equals) and squared distance, for every row."""
        bound = np.zeros((len(x), len(self.centroids)))
        for p, q, to_p, to_q in zip(self.p, self.q, self.to_p, self.to_q):
            a, b = np.outer(to_pivots[:, p], to_q), np.outer(to_pivots[:, q], to_p)
            np.maximum(bound, np.abs(a - b) - 1e-14 * (a + b), out=bound)  # far more than rounding can add
        likely, rows = bound.argmin(axis=1), np.arange(len(x))
        exact = np.full(bound.shape, np.iinfo(np.int64).max)
        exact[rows, likely] = ((x - self.centroids[likely]) ** 2).sum(axis=1)
        open_ = bound * (1 - 1e-12) <= np.sqrt(exact[rows, likely].astype(np.float64))[:, None]
        open_[rows, likely] = False
        for c, centroid in enumerate(self.centroids):
            at = np.flatnonzero(open_[:, c])
            exact[at, c] = ((x[at] - centroid) ** 2).sum(axis=1)
        best = exact.argmin(axis=1)
        return best, exact[rows, best]


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``key``, ``cluster`` and squared ``distance`` of every vector, and the final centroids.

    ``vectors`` has ``key`` and ``vector``, integers of one length. Each round assigns all
    vectors and moves every non-empty centroid to the floor of its vectors' mean; then they
    are assigned once more. Repeated keys keep all their rows; an empty table has no clusters.
    """
    spark = vectors.sparkSession
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return vectors.select("key", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), centroids
    pivots, width = centroids[:PIVOTS], centroids.shape[1]

    @F.arrow_udf("array<double>")
    def from_pivots(vector: pa.Array) -> pa.Array:
        found = distances(_components(vector, width), pivots)
        return pa.ListArray.from_arrays(np.arange(0, found.size + 1, len(pivots), dtype=np.int32), found.ravel())

    kept = materialize(vectors.select("key", "vector", from_pivots("vector").alias("to_pivots")),
                       work_path(spark, "vectors"))

    def assigned(batches: Iterator[pa.RecordBatch], search: Centroids) -> Iterator[tuple]:
        for batch in batches:
            if len(batch):
                x = _components(batch.column("vector"), width)
                yield batch.column("key"), x, *search.nearest(x, _components(batch.column("to_pivots"), len(pivots)))

    def sums(search: Centroids):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros((len(search.centroids), width), np.int64), np.zeros(len(search.centroids), np.int64)
            for _, x, cluster_, _ in assigned(batches, search):
                own = np.bincount(cluster_, minlength=len(count))
                first = np.flatnonzero(own)
                total[first] += np.add.reduceat(x[cluster_.argsort(kind="stable")], (own.cumsum() - own)[first])
                count += own
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_pydict({
                "cluster": pa.array(used, pa.int32()), "count": count[used], "total": pa.array([*total[used]], pa.list_(pa.int64()))})
        return add

    def places(search: Centroids):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys, _, cluster_, distance in assigned(batches, search):
                yield pa.RecordBatch.from_arrays([keys, pa.array(cluster_, pa.int32()), pa.array(distance)],
                                                 ["key", "cluster", "distance"])
        return place

    for _ in range(rounds):
        partial = kept.mapInArrow(sums(Centroids(centroids, pivots)), "cluster int, count long, total array<long>")
        moved = partial.groupBy("cluster").agg(
            F.sum("count").alias("count"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(width)]).alias("total"))
        centroids = centroids.copy()
        for row in moved.collect():  # one row for each centroid
            centroids[row["cluster"]] = np.array(row["total"], np.int64) // row["count"]
    found = kept.mapInArrow(places(Centroids(centroids, pivots)), "key long, cluster int, distance long")
    return materialize(found, work_path(spark, "clusters")), centroids


def clustered_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every embedding of 64 components, with the clusters' inertia and digests of their centroids."""
    vectors = whole_vectors(read_table(spark, tables, "embeddings"), dimensions=64, scale=256)
    found, centroids = cluster(vectors)
    digests = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())],
                                    "cluster int, components string")
    inertia = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.try_sum("cluster_inertia").alias("inertia"))
    clusters = inertia.crossJoin(total).join(digests, "cluster").select(
        "cluster", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))
    return found.withColumnRenamed("key", "vec_id").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
