"""Clusters with bounds against plain k-means on small tables."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from tickwise.llm import clustering


def plain_clusters(vectors: dict[int, list[int]], clusters: int, rounds: int):
    drawn = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in drawn[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for v in vectors.values():
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return {i: nearest(v) for i, v in vectors.items()}, centroids


def test_registered_columns_equal_plain_clustering(spark, tmp_path):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.6, (6, 64))
    values = [(centres[i % 6] + rng.normal(0, 0.3, 64)).tolist() for i in range(900)]
    values[20:60] = [values[7]] * 40  # copies tie
    table = [(i, "clash", v) for i, v in enumerate(values)]
    table += [(900, "x", None), (901, "x", values[0][:63]), (902, "x", [None, *values[0][1:]]), (903, "x", [math.nan, *values[0][1:]]), (904, "x", [math.inf] * 64), (905, "x", []), (None, "x", values[0])]
    spark.createDataFrame(table, "vec_id long, cluster string, embedding array<double>").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = clustering.embedding_clusters(spark, str(tmp_path))
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]

    near, centroids = plain_clusters({i: [math.floor(1024 * x) for x in v] for i, v in enumerate(values)}, 8, 10)
    own = {j: sum(d for d, c in near.values() if c == j) for j in range(8)}
    name = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert {tuple(r) for r in found.collect()} == {(i, j, d, own[j], sum(own.values()), name[j]) for i, (d, j) in near.items()}


def test_few_equal_or_no_vectors(spark):
    schema = "vec_id long, v array<int>"
    assert clustering.cluster_vectors(spark.createDataFrame([], schema))[0].count() == 0
    found, centroids = clustering.cluster_vectors(spark.createDataFrame([(1, [3, -4])], schema))
    assert [tuple(r) for r in found.collect()] == [(1, 0, 0)] and centroids.tolist() == [[3, -4]]
    same = spark.range(50).select(F.col("id").alias("vec_id"), F.array(F.lit(1), F.lit(2)).alias("v"))
    assert {tuple(r)[1:] for r in clustering.cluster_vectors(same)[0].collect()} == {(0, 0)}


def test_no_point_of_a_sphere_gains_more_than_the_bound():
    rng = np.random.default_rng(6)
    saved = 0
    for _ in range(300):
        centre, old, new = rng.normal(0, 1, (3, 3)) * [[4], [1], [1]]
        radius = rng.uniform(0, 3)
        points = rng.normal(0, 1, (500, 3))
        points = centre + radius * points / np.sqrt((points**2).sum(1, keepdims=True))
        gain = np.sqrt(((points - old) ** 2).sum(1)) - np.sqrt(((points - new) ** 2).sum(1))
        bound = clustering.nearer_by(centre, radius, old, new)
        assert gain.max() <= bound + 1e-9
        saved += bound < 0.9 * np.sqrt(((new - old) ** 2).sum())
    assert saved > 100


def test_bounds_spare_most_vectors_a_scan():
    rng = np.random.default_rng(7)
    vectors = (rng.normal(0, 1, (8, 64))[np.arange(4000) % 8] * 900 + rng.normal(0, 200, (4000, 64))).astype(np.int64)
    old, state = None, (np.zeros(4000, np.uint8), np.zeros(4000), np.zeros(4000))
    centroids, scanned = vectors[:8], []
    for _ in range(6):
        scanned.append(clustering.reassign(vectors, *state, old, centroids))
        assert (state[0] == clustering.squared_distances(vectors, centroids).argmin(1)).all()
        old, centroids = centroids, np.array([vectors[state[0] == j].sum(0) // (state[0] == j).sum() for j in range(8)])
    assert scanned[0] == 4000 and max(scanned[1:]) < 400
