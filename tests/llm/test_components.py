"""Connected components against plain union of the same edges."""

from __future__ import annotations

import random

import pytest

from tickwise.llm.components import connected_components


def plain_roots(edges: list[tuple[int, int]]) -> dict[int, int]:
    root = {x: x for edge in edges for x in edge}
    for a, b in edges:
        low, high = sorted((root[a], root[b]))
        root = {x: low if r == high else r for x, r in root.items()}
    return root


@pytest.mark.parametrize("tree_edges", [1 << 20, 1])
def test_equals_plain_union(spark, tree_edges):
    random.seed(3)
    chain = [(k, k + 1) for k in range(100, 190)]
    star = [(-5, k) for k in range(300, 330)]
    loops, repeated = [(7, 7), (8, 8), (8, 9)], [(2**62, -(2**62))] * 3
    edges = chain + star + loops + repeated + [(random.randrange(400, 480), random.randrange(400, 480)) for _ in range(50)]
    random.shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(5), tree_edges).collect()
    assert {r.node: r.root for r in found} == plain_roots(edges) and len(found) == len(plain_roots(edges))


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
