"""Nearest neighbours against brute force."""

import numpy as np
import pytest
from conftest import table
from pyspark.sql import functions as F

from pairlab.llm import jobs, neighbours


def usable(v):
    return v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)


def brute(rows, asks, k=10):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    out = {}
    for i, q in zip(ids, x):
        if asks(i):
            d = np.sqrt(((x - q) ** 2).sum(1))
            out[int(i)] = [(int(ids[j]), d[j]) for j in np.lexsort((ids, d)) if ids[j] != i][:k]
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_recall_on_whole_tables(spark, folder, request):
    tables = request.getfixturevalue(folder)
    e = table(tables, "embeddings")
    want = brute([(i, v) for i, v in zip(e.vec_id, e.embedding) if usable(v)], lambda i: i % 100 == 0)
    got = {}
    for r in sorted(jobs.nearest_vectors(spark, tables).collect()):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    assert got.keys() == want.keys()
    hits = sum(len({i for i, _ in want[q]} & {i for i, _ in got[q]}) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))


def test_recall_with_blocks_much_smaller_than_the_table(spark, sf001):
    e = table(sf001, "embeddings")
    rows = [(i, v) for i, v in zip(e.vec_id, e.embedding) if usable(v)]
    assert len(rows) > 20 * 16
    want = brute(rows, lambda i: i % 50 == 0)
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet")
    found = neighbours.nearest(vectors, F.col("vec_id") % 50 == 0, block=16).collect()
    met = {(r["query_id"], r["vec_id"]) for r in found}
    assert len(found) == sum(map(len, want.values()))
    assert sum((q, i) in met for q, near in want.items() for i, _ in near) >= 0.9 * len(found)


def test_copies_ties_and_odd_vectors(spark):
    r = np.random.default_rng(0)
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(100, 160)] + [(i, r.normal(size=3).tolist()) for i in range(300)if not 100 <= i < 160]
    odd = [(1000, None), (1001, [0.0] * 3), (1002, [float("nan"), 1.0, 1.0]), (1003, [None, 1.0, 1.0]), (1004, []),
           (1005, [1.0]), (None, [1.0, 1.0, 1.0]), (1006, [float("inf"), 1.0, 1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    want = brute(rows, lambda i: i % 50 == 0)
    got = {}
    for x in sorted(neighbours.nearest(vectors, F.col("vec_id") % 50 == 0, recall=1.0, block=64).collect()):
        got.setdefault(x["query_id"], []).append((x["vec_id"], x["score"]))
    assert [i for i, _ in got[100]] == list(range(101, 111))
    assert {q: [i for i, _ in f] for q, f in got.items()} == {q: [i for i, _ in f] for q, f in want.items()}
    assert neighbours.nearest(vectors.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    few = neighbours.nearest(vectors.filter("vec_id in (0, 50)"), F.col("vec_id") % 50 == 0).collect()
    assert sorted((x["query_id"], x["vec_id"]) for x in few) == [(0, 50), (50, 0)]


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(cells, 3)
    path = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_ties_and_repeated_rows(spark):
    # Vectors of zeros and ones lie at few different distances, so nearly every answer is decided by its id.
    random = np.random.default_rng(4)
    rows = {i: random.integers(0, 2, 12).astype(float).tolist() for i in range(900)}
    rows = {i: v for i, v in rows.items() if any(v)}
    table = spark.createDataFrame([*rows.items(), *[(7, rows[7])] * 3, *[(8, rows[8])] * 3], "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") < 20).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    for query in (i for i in rows if i < 20):
        distance = lambda i: sum((a - b) ** 2 for a, b in zip(rows[i], rows[query]))
        assert found[query] == sorted((i for i in rows if i != query), key=lambda i: (distance(i), i))[:10]
