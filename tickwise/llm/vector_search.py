"""Exact top-k inner-product search by reading sorted lists from their ends.

Each block of vectors keeps one sorted list for each component. A query reads
all lists in step, from the top where its own component is positive and from
the bottom where it is negative, and keeps a lower and an upper bound of every
score. It stops as soon as no vector that the reading has not singled out can
reach the k-th best lower bound; only the vectors left get final scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows of one block; a task holds one block of vectors and one of queries.
VECTORS, QUERIES = 1 << 14, 1 << 12
#: Queries that share one pass over the lists, and the shares of the lists read at each step.
TOGETHER, DEPTHS = 128, (1 / 8, 1 / 4, 1 / 2, 1.0)


def top_scores(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
    """Columns query id, vector id and score of each query's k best vectors other than itself, ties to smaller ids.

    Components are whole numbers, so bounds and scores are exact.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    n, dims = vectors.shape
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(dims, 1) * 4
    kind = np.float32 if largest < 2**24 else np.float64
    lists = np.sort(vectors, axis=0)
    rank = np.argsort(np.argsort(vectors, axis=0, kind="stable"), axis=0, kind="stable")
    steps = []
    for share in DEPTHS:
        depth = max(1, int(np.ceil(share * n)))
        top, bottom = rank >= n - depth, rank < depth
        high, low = lists[n - depth], lists[depth - 1]  # what unread components cannot pass
        bounds = [(np.concatenate([(vectors - a) * top, (vectors - b) * bottom], 1).astype(kind).T, np.concatenate([a, b])) for a, b in ((high, low), (lists[0], lists[-1]))]
        steps.append(bounds)
    found = []
    for i in range(0, len(queries), TOGETHER):
        own, q = query_ids[i : i + TOGETHER], queries[i : i + TOGETHER]
        signed = np.concatenate([np.maximum(q, 0), np.minimum(q, 0)], 1)
        at = np.minimum(np.searchsorted(ids, own), n - 1)
        left = np.arange(len(q))
        for last, ((read, edge), (read_low, edge_low)) in zip([*[False] * (len(steps) - 1), True], steps, strict=True):
            s = signed[left]
            outsider = s @ edge  # the most that a vector not read at all can score
            upper = s.astype(kind) @ read + outsider[:, None].astype(kind)
            lower = s.astype(kind) @ read_low + (s @ edge_low)[:, None].astype(kind)
            itself = np.flatnonzero(ids[at[left]] == own[left])
            upper[itself, at[left][itself]] = lower[itself, at[left][itself]] = -np.inf
            best = np.partition(lower, n - k, axis=1)[:, n - k] if n > k else np.full(len(left), -np.inf)
            ready = (outsider < best) | last
            row, column = np.nonzero((upper[ready] >= best[ready, None]) & np.isfinite(upper[ready]))
            row = left[ready][row]
            for a in range(0, len(row), 1 << 16):
                r, c = row[a : a + (1 << 16)], column[a : a + (1 << 16)]
                found.append((own[r], ids[c], np.einsum("ij,ij->i", q[r], vectors[c])))
            left = left[~ready]
            if not len(left):
                break
    columns = [np.concatenate(c) if found else np.zeros(0) for c in (zip(*found) if found else ([], [], []))]
    order = np.lexsort((columns[1], -columns[2], columns[0]))
    columns = [c[order] for c in columns]
    new = np.flatnonzero(np.diff(columns[0], prepend=columns[0][:1] - 1)) if len(order) else np.zeros(0, int)
    place = np.arange(len(order)) - np.repeat(new, np.diff(np.append(new, len(order))))
    return [c[place < k].astype(np.int64) for c in columns]


def _each(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the k best other vectors for every row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and whole-number components ``v``; only vectors
    of equal length are compared. Every query block meets every vector block
    once, and each pair sends on at most k rows for each query.
    """
    total, asked = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, query_blocks = -(-total // VECTORS) or 1, -(-asked // QUERIES) or 1
    spread = F.xxhash64("vec_id")
    rows = vectors.select("vec_id", "v", F.lit(False).alias("asks"), F.pmod(spread, F.lit(blocks)).cast("int").alias("b"), _each(query_blocks).alias("q"))
    asks = vectors.where(is_query).select("vec_id", "v", F.lit(True).alias("asks"), _each(blocks).alias("b"), F.pmod(spread, F.lit(query_blocks)).cast("int").alias("q"))

    def search(table: pa.Table) -> pa.Table:
        ids = table.column("vec_id").to_numpy()
        v = table.column("v").combine_chunks()
        v = v.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1).astype(np.float64)
        asks = table.column("asks").to_numpy()
        columns = top_scores(ids[~asks], v[~asks], ids[asks], v[asks], k) if asks.any() and not asks.all() and v.shape[1] else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    found = rows.unionByName(asks).groupBy(F.size("v").alias("dims"), "b", "q").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches, by inner product of components times 256 and rounded down, for every fiftieth vector."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    name = next(c for c, t in rows.dtypes if t.startswith("array"))
    usable = F.col(name).isNotNull() & F.forall(name, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.where(usable).select("vec_id", F.transform(name, lambda x: F.floor(x.cast("double") * 256)).alias("v"))
    return nearest_by_inner_product(whole, F.col("vec_id") % 50 == 0)
