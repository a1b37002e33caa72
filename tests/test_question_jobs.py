"""Question groups and near copies: brute-force checks on small graphs and sets, and reference SQL."""

from __future__ import annotations

import math
import random

import pytest

from compare import diff
from pairlab.operators.components import connected_components


def groups_of(links):
    """Smallest node and size of each node's group, by merging sets."""
    group = {}
    for a, b in links:
        merged = group.get(a, {a}) | group.get(b, {b})
        for node in merged:
            group[node] = merged
    return {node: (min(g), len(g)) for node, g in group.items()}


CHANCE = random.Random(4)
GRAPHS = {
    "chain": [(i + 1, i) for i in range(200)],
    "shuffled chain": list(zip(path := CHANCE.sample(range(1000), 300), path[1:])),
    "star around the largest": [(999, i) for i in range(300)],
    "two groups, repeats and a loop": [(1, 2), (2, 1), (2, 3), (7, 7), (9, 8)],
    "random": [(CHANCE.randrange(400), CHANCE.randrange(400)) for _ in range(220)],
    "one large group": [(CHANCE.randrange(3000), CHANCE.randrange(3000)) for _ in range(9000)],
    "none": [],
}


def test_components(spark):
    rows = [(n * 10_000 + a, n * 10_000 + b) for n, links in enumerate(GRAPHS.values()) for a, b in links]
    found = connected_components(spark.createDataFrame([*rows, (None, 5), (6, None)], "x long, y long"))
    assert {r.node: (r.component, r["size"]) for r in found.collect()} == groups_of(rows)
    assert connected_components(spark.createDataFrame([], "x long, y long")).collect() == []
