"""Connected components of a graph that is too large for one machine, and helpers to use them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Edges that a task joins into trees at once, about.
TREE_EDGES = 1 << 20


def _trees(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace ``most`` edges of a task at a time by one for each node, to the smallest node they connect it with."""

    def joined(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ends = [np.concatenate([batch.column(c).to_numpy() for batch in held]) for c in ("a", "b")]
        names, number = np.unique(np.concatenate(ends), return_inverse=True)
        label = np.arange(len(names))
        merge_labels(label, *np.split(number, 2))
        return pa.RecordBatch.from_arrays([pa.array(names), pa.array(names[label])], ["a", "b"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= most:
                yield joined(held)
                held = []
        if held:
            yield joined(held)

    return join


def connected_components(edges: DataFrame, tree_edges: int = TREE_EDGES) -> DataFrame:
    """``node, root`` for every node of the undirected edges ``a, b`` (long); the root is the component's smallest node.

    Each task first reduces its own edges to trees of depth one, so chains that lie
    in one task cost no rounds. Then two steps alternate until nothing changes: each
    node hooks its larger neighbours, then its smaller ones, to the smallest node it
    knows. The number of rounds grows with the logarithm of the graph. A loop
    ``a = b`` adds its node.
    """

    def edge(a: str, b: str) -> Column:
        return F.struct(F.col(a).alias("a"), F.col(b).alias("b"))

    pairs = edges.select("a", "b").mapInArrow(_trees(tree_edges), "a long, b long").distinct().checkpoint()  # every node is an ``a``
    seen = None
    while (now := pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()) != seen:
        seen = now
        both = pairs.select(F.inline(F.array(edge("a", "b"), edge("b", "a"), edge("a", "a"))))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        hooked = both.where("b >= a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = hooked.groupBy("a").agg(F.min("b").alias("m"))
        pairs = hooked.join(least, "a").select(F.inline(F.array(edge("b", "m"), edge("a", "m")))).distinct().checkpoint()
    return pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all nodes that the edges ``a, b`` connect one label, the smallest of theirs, in place.

    ``label`` starts as every node's own number and can take more edges later.
    """
    while True:
        a, b = label[a], label[b]
        apart = a != b
        if not apart.any():
            return
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        np.minimum.at(label, a, b)
        while not np.array_equal(shorter := label[label], label):
            label[:] = shorter


def with_values(rows: DataFrame, values: DataFrame, key: str, common: int = 1000) -> DataFrame:
    """Inner join of stored ``rows`` with ``values``, which has one row for each ``key``, whatever share a key holds.

    At most ``common`` keys can each hold more than one in ``common`` rows; their
    values are broadcast. Only the rows of the other keys are shuffled.
    """
    often = rows.groupBy(key).count().where(F.col("count") * common > rows.count()).select(key).checkpoint()
    held = F.broadcast(values.join(F.broadcast(often), key))
    return rows.join(held, key).unionByName(rows.join(F.broadcast(often), key, "left_anti").join(values, key))
