"""Exact k-means on whole-number vectors that skips most distances by geometric bounds.

Vectors travel in blocks. Each vector keeps its cluster, an upper bound of the
distance to its centroid and a lower bound of the distance to all others. When
centroids move, the lower bound need not shrink by a full move: in the plane of a
cluster's old centre and another centroid's old and new place, the vectors of the
cluster lie within a circle, and the angle under which the move's midpoint sees
that circle limits how much nearer the other centroid can have come to any of
them. Only vectors whose bounds then overlap are compared with every centroid, in
exact integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyspark
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLUSTERS, ROUNDS, DIMENSIONS, SCALE = 8, 10, 64, 1024
#: Vectors of one block.
BLOCK = 4096
#: Largest whole number of a component; squared distances then fit 64 bits.
LARGEST = 1 << 27
#: Distances closer than this count as equal until compared exactly; rounding errors stay far below it.
SLACK = 1e-3

_STATE = "ids binary, vectors binary, cluster binary, upper binary, lower binary, changes array<long>"


def _pack(clusters: int, dims: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of vectors that belong to no cluster yet."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, len(whole), BLOCK):
                batch = whole.slice(i, BLOCK)
                n = len(batch)
                vectors = batch.column("v").flatten().to_numpy(zero_copy_only=False)
                state = [batch.column("vec_id").to_numpy(zero_copy_only=False).astype(np.int64), vectors, np.full(n, clusters, np.uint8), np.full(n, np.inf), np.zeros(n)]
                yield _row(*state, np.zeros((clusters, dims + 1), np.int64))

    return pack


def _row(*arrays: np.ndarray) -> pa.RecordBatch:
    *packed, changes = arrays
    columns = [pa.array([a.tobytes()], pa.binary()) for a in packed] + [pa.array([changes.ravel()], pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays(columns, ["ids", "vectors", "cluster", "upper", "lower", "changes"])


def _blocks(batch: pa.RecordBatch, dims: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, vectors, clusters and both bounds of each block."""
    kinds = {"ids": np.int64, "vectors": np.int32, "cluster": np.uint8, "upper": np.float64, "lower": np.float64}
    for i in range(len(batch)):
        ids, vectors, *state = (np.frombuffer(batch.column(c)[i].as_buffer(), k) for c, k in kinds.items())
        yield ids, vectors.reshape(-1, dims), *(s.copy() for s in state)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors (rows) to all centroids (columns)."""
    found = np.empty((len(vectors), len(centroids)), np.int64)
    for j, centroid in enumerate(centroids):
        apart = vectors - centroid
        found[:, j] = np.einsum("ij,ij->i", apart, apart)
    return found


def nearer_by(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """At most so much nearer has a centroid that moved from ``old`` to ``new`` come to any point of a sphere.

    Seen from the middle of the move, a point at angle t to its direction gains
    less than the length of the move times cos(t).
    """
    move = new - old
    length = float(np.sqrt(move @ move))
    if not length:
        return 0.0
    away = centre - (old + new) / 2
    distance = float(np.sqrt(away @ away))
    if distance <= radius:
        return length
    cos = min(1.0, max(-1.0, float(away @ move) / (distance * length)))
    angle = np.arccos(cos) - np.arcsin(radius / distance)  # the smallest of any point in the sphere
    return length * min(1.0, max(0.0, float(np.cos(max(0.0, angle)))))


def reassign(vectors: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray, old: np.ndarray | None, new: np.ndarray) -> int:
    """Update clusters and bounds, in place, for centroids that moved from ``old`` to ``new``; returns how many vectors were scanned."""
    ambiguous = np.arange(len(vectors))
    if old is not None:
        before, after = old.astype(np.float64), new.astype(np.float64)
        moved = np.sqrt(((after - before) ** 2).sum(1))
        for i in np.unique(cluster):
            own = cluster == i
            radius = upper[own].max() + SLACK
            lower[own] -= max((nearer_by(before[i], radius, before[j], after[j]) for j in range(len(new)) if j != i), default=0.0)
            upper[own] += moved[i]
        ambiguous = np.flatnonzero(upper + SLACK >= lower)
        own = vectors[ambiguous] - new[cluster[ambiguous]]
        upper[ambiguous] = np.sqrt(np.einsum("ij,ij->i", own, own))  # often enough to settle it
        ambiguous = ambiguous[upper[ambiguous] + SLACK >= lower[ambiguous]]
    distances = squared_distances(vectors[ambiguous], new)
    row, nearest = np.arange(len(ambiguous)), distances.argmin(1)  # the first of equal ones
    cluster[ambiguous], upper[ambiguous] = nearest, np.sqrt(distances[row, nearest])
    distances[row, nearest] = np.iinfo(np.int64).max
    lower[ambiguous] = np.sqrt(distances.min(1)) if len(new) > 1 else np.inf
    return len(ambiguous)


def _assign(old: np.ndarray | None, new: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reassign blocks; ``changes`` says what each cluster's component sums and count (last) gained."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors, cluster, upper, lower in _blocks(batch, new.shape[1]):
                before = cluster.copy()
                reassign(vectors.astype(np.int64), cluster, upper, lower, old, new)
                changes = np.zeros((len(new) + 1, new.shape[1] + 1), np.int64)  # the last row is of those without a cluster
                went = np.flatnonzero(before != cluster)
                counted = np.concatenate([vectors[went], np.ones((len(went), 1), np.int64)], 1, dtype=np.int64)
                np.add.at(changes, cluster[went], counted)
                np.subtract.at(changes, before[went], counted)
                yield _row(ids, vectors, cluster, upper, lower, changes[:-1])

    return assign


def _first_centroids(vectors: DataFrame, clusters: int) -> np.ndarray:
    """The vectors with the smallest hashes of their ids; equal ids are ordered by their components."""
    drawn = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    return np.array([r.v for r in vectors.orderBy(drawn, "v").limit(clusters).collect()], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` (squared) of every vector after ``rounds`` of k-means, and the final centroids.

    ``vectors`` has ``vec_id`` and whole-number components ``v`` of one length
    (32-bit, at most ``LARGEST``). New centroids are the exact means, rounded
    down; empty clusters keep theirs; ties go to the smaller number. With fewer
    vectors than clusters, every vector starts one.

    Blocks are kept by the executors from round to round; what a lost executor
    held is computed again from ``vectors`` and the centroids so far.
    """
    centroids = _first_centroids(vectors, clusters)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    clusters, dims = centroids.shape
    blocks = vectors.mapInArrow(_pack(clusters, dims), _STATE)
    kept, old = None, None
    totals = np.zeros(clusters * (dims + 1), object)  # Python's integers have no limit
    for _ in range(rounds):
        blocks = blocks.mapInArrow(_assign(old, centroids), _STATE).persist(pyspark.StorageLevel.DISK_ONLY)
        gained = blocks.select(F.posexplode("changes")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("gained"))
        for r in gained.collect():  # one row for each component of each centroid
            totals[r.pos] += int(r.gained)
        if kept is not None:
            kept.unpersist()
        kept, old = blocks, centroids
        sums = totals.reshape(clusters, dims + 1)
        centroids = np.array([[x // s[-1] for x in s[:-1]] if s[-1] else c for s, c in zip(sums, old, strict=True)], np.int64)
    last = _assign(old, centroids)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in last(batches):
            for ids, whole, cluster, *_ in _blocks(batch, dims):
                apart = whole - centroids[cluster]
                columns = [ids, cluster.astype(np.int32), np.einsum("ij,ij->i", apart, apart)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["vec_id", "cluster", "distance"])

    found = blocks.mapInArrow(finish, "vec_id long, cluster int, distance long").checkpoint()
    blocks.unpersist()
    return found, centroids


def whole_vectors(table: DataFrame, column: str, dims: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and components times ``scale``, rounded down, as ``v``.

    Vectors without an id, of another length or with a null or non-finite component are left out.
    A component too large for exact squared distances fails the job.
    """
    x = F.col(column)
    usable = F.col("vec_id").isNotNull() & (F.size(x) == dims) & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    too_large = F.raise_error(F.lit(f"a vector component is larger than {LARGEST // scale}"))

    def whole(c):
        scaled = F.floor(c.cast("double") * scale)
        return F.when(F.abs(c) <= LARGEST // scale, scaled).otherwise(too_large).cast("int")

    return table.where(F.coalesce(usable, F.lit(False))).select("vec_id", F.transform(x, whole).alias("v"))


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster of every embedding: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    found, centroids = cluster_vectors(whole_vectors(table, next(c for c, t in table.dtypes if t.startswith("array"))))
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(i, inertia.get(i, 0), sum(inertia.values()), ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())]
    named = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, components string")
    placed = found.join(F.broadcast(named), "cluster")
    return placed.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))
