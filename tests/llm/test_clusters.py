from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from pairlab.llm import clusters, jobs

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int"


def brute(rows, k, rounds, size):
    """Centroids and assignments by plain Python integers."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    name = lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1])
    centres = [v for _, v in sorted((r for r in kept if r[0] is not None), key=name)[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        groups = [[v for _, v in kept if near(v)[1] == n] for n in range(len(centres))]
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    return sorted(((i, near(v)[1], near(v)[0]) for i, v in kept), key=str), centres


@pytest.mark.parametrize("spread", [1.0, 5000.0])
def test_clusters_equal_brute_force(spark, spread):
    chance = random.Random(3)
    value = lambda: float(np.float32(chance.gauss(0, spread)))
    rows = [(i, [value() for _ in range(4)]) for i in range(120)]
    rows += [rows[0], rows[0], (None, [0.0] * 4), (200, None), (201, []), (202, [1.0] * 3), (203, [1.0, None, 1.0, 1.0]),
             (204, [1.0, math.nan, 1.0, 1.0]), (205, [math.inf] * 4), (206, [-0.001] * 4)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    for k in (5, 16):
        found, centres = clusters.cluster_vectors(table, k=k, dimensions=4)
        want, expected = brute(rows, k, 3, 4)
        assert centres.tolist() == expected
        assert sorted((tuple(r) for r in found.collect()), key=str) == want


def test_few_vectors_and_none(spark):
    one = spark.createDataFrame([(7, [1.0] * 64, "x", 1)], SCHEMA)
    found, centres = clusters.cluster_vectors(one)
    assert [tuple(r) for r in clusters.with_inertia(found).select("vec_id", "distance", "inertia").collect()] == [(7, 0, 0)]
    found, centres = clusters.cluster_vectors(one.limit(0))
    assert found.collect() == [] and len(centres) == 0
    found, centres = clusters.cluster_vectors(spark.createDataFrame([(1, [math.nan] * 64, "", 0)], SCHEMA))
    assert found.collect() == [] and len(centres) == 0


def test_inertia_adds_up(spark, sf0001):
    rows = jobs.centroid_clusters(spark, sf0001).collect()
    assert rows and {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    for c in {r.cluster for r in rows}:
        mine = [r for r in rows if r.cluster == c]
        assert {r.cluster_inertia for r in mine} == {sum(r.distance for r in mine)} and len({r.centroid_sha256 for r in mine}) == 1
