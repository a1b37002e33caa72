"""Approximate nearest neighbours along several shifted Hilbert curves.

Vectors are projected to a few random directions, shifted, and put in the order of a Hilbert
curve through the projected space; vectors that are near each other mostly come near each other
on at least one of several such curves.  Spark range-partitions each curve, so every vector has a
place on it.  A curve is cut into blocks of equal length; a query visits the blocks within its
window on every curve, distances to all vectors there are worked out exactly, and the nearest of
all blocks are merged.

How wide a window must be depends on the data: the more dimensions they really fill, the less
any curve keeps neighbours together.  So it is measured: for a fixed number of queries the true
neighbours are found by brute force, and the window is set to hold the wanted share of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairlab.llm.common import saved

CURVES, DIRECTIONS, BITS = 16, 6, 10


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of points with whole coordinates below ``2 ** bits``.

    Coordinates are taken apart from the highest bit on; each step turns and mirrors what is
    below, so that neighbouring subcubes join up.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            high = (x[i] >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> bit) & 1
    return key


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(list(vectors)).astype(np.float64)


def _curve_keys(sample: np.ndarray, seed: int):
    """A UDF from vectors to their places on each curve, scaled to a sample of vectors."""
    random = np.random.default_rng(seed)
    middle, size = sample.mean(0), sample.shape[1]
    width = min(DIRECTIONS, size)
    turns = [np.linalg.qr(random.normal(size=(size, width)))[0] for _ in range(CURVES)]
    spread = max(1e-30, float(np.mean([((sample - middle) @ t).std() for t in turns])))
    shifts = random.uniform(0.4, 0.6, (CURVES, width))

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def keys(vectors: pd.Series) -> pd.Series:
        x = _matrix(vectors) - middle
        places = [hilbert_keys(np.clip((x @ t / (8 * spread) + s) * (1 << BITS), 0, (1 << BITS) - 1))
                  for t, s in zip(turns, shifts)]
        return pd.Series(list(np.stack(places, axis=1)))

    return keys


def _closest(queries: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query its ``k`` nearest points: distances and ids, exact in double precision."""
    norms = (points ** 2).sum(1)
    for q in queries:
        rough = norms - 2 * points @ q
        if len(points) > k:
            # All that rounding could put among the nearest is measured exactly, however many are tied.
            margin = 1e-12 * len(q) * (np.abs(norms).max() + q @ q)
            near = np.flatnonzero(rough <= np.partition(rough, k - 1)[k - 1] + margin)
        else:
            near = np.arange(len(points))
        exact = np.sqrt(((points[near] - q) ** 2).sum(1))
        order = np.lexsort((ids[near], exact))[:k]
        yield exact[order], ids[near][order]


def _true_neighbours(points: DataFrame, queries: pd.DataFrame, k: int) -> dict[int, list[int]]:
    """The ``k`` nearest points of a few queries, by comparing them with all points."""
    given = _matrix(queries["v"])

    def scan(frames):
        for frame in frames:
            rows = [(int(q), float(d), int(i)) for q, (ds, found) in zip(queries["id"], _closest(
                given, _matrix(frame["v"]), frame["id"].to_numpy(), k + 1)) for d, i in zip(ds, found) if i != q]
            yield pd.DataFrame(rows, columns=["q", "d", "id"])

    rank = F.row_number().over(Window.partitionBy("q").orderBy("d", "id"))
    best = points.select("id", "v").mapInPandas(scan, "q long, d double, id long").withColumn("r", rank).filter(f"r <= {k}")
    out: dict[int, list[int]] = {}
    for r in best.collect():
        out.setdefault(r["q"], []).append(r["id"])
    return out


def _window(places: DataFrame, truth: dict[int, list[int]], recall: float) -> int:
    """The distance on the curves within which the share ``recall`` of true neighbours is met."""
    wanted = {*truth, *(i for found in truth.values() for i in found)}
    spark = places.sparkSession
    small = spark.createDataFrame([(i,) for i in sorted(wanted)], "id long")
    at: dict[int, dict[int, int]] = {}
    for r in places.select("id", "curve", "place").join(F.broadcast(small), "id").collect():
        at.setdefault(r["id"], {})[r["curve"]] = r["place"]
    gaps = [min(abs(at[q][c] - at[i][c]) for c in at[q]) for q, found in truth.items() for i in found]
    return int(np.quantile(gaps, recall, method="higher")) if gaps else 0


def _places(points: DataFrame) -> DataFrame:
    """Each vector's place on each curve, counted from 0 by range-partitioned order."""
    curves = points.select("id", "v", F.posexplode("keys").alias("curve", "key"))
    order = ["curve", "key", "id"]
    line = saved(curves.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("at", F.monotonically_increasing_id()), "curves")
    line = line.withColumn("part", F.shiftright("at", 33))
    parts = line.groupBy("curve", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("curve").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return line.join(parts, ["curve", "part"]).select(
        "id", "v", "curve", (F.col("at") - F.col("first") + F.col("before")).alias("place"))


def _search(k: int):
    def search(block: pd.DataFrame) -> pd.DataFrame:
        asked, points = block[block["asks"]], block[~block["asks"]]
        rows = []
        if len(asked) and len(points):
            for q, (ds, found) in zip(asked["id"], _closest(
                    _matrix(asked["v"]), _matrix(points["v"]), points["id"].to_numpy(), k)):
                rows += [(q, d, i) for d, i in zip(ds, found)]
        return pd.DataFrame(rows, columns=["q", "d", "id"])

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.97, tested: int = 64,
            block: int = 4096, key: str = "vec_id", vector: str = "embedding", seed: int = 3) -> DataFrame:
    """``query_id, rank, vec_id, score``: up to ``k`` nearest others of each query, nearest first.

    ``score`` is the Euclidean distance, ties go to the smaller id.  Vectors that are NULL, zero or
    hold NULL or non-finite components take no part, nor do those whose length is not the most
    common one, or those without an id.  Equal vectors are one point with its ``k + 1`` smallest
    ids, which is all that can be among anyone's nearest.  Repeated rows count once.  ``recall`` is the share of true
    neighbours that the windows are set to hold, measured on ``tested`` queries.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.filter(F.col(key).isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(
        F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
    length = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    names = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], names)
    good = good.filter(F.size("v") == length["n"]).withColumn("same", F.struct(
        F.xxhash64("v").alias("a"), F.xxhash64("v", F.lit(1)).alias("b")))
    turn = F.dense_rank().over(Window.partitionBy("same").orderBy("vec_id"))
    points = good.withColumn("turn", turn).filter(F.col("turn") <= k + 1).groupBy("same").agg(
        F.min("vec_id").alias("id"), F.any_value("v").alias("v"), F.sort_array(F.collect_set("vec_id")).alias("ids"))
    points = saved(points, "points")
    queries = saved(good.filter("asks").select("vec_id", "same").join(points.select("same", "id"), "same")
                    .select("vec_id", "id").distinct(), "queries")
    asked = points.join(queries.select("id").distinct(), "id", "left_semi").select("id", "v")
    sample = _matrix(points.select("v").orderBy(F.xxhash64("id")).limit(4096).toPandas()["v"])
    places = saved(_places(points.select("id", "v", _curve_keys(sample, seed)("v").alias("keys"))), "places")
    test = asked.orderBy(F.xxhash64("id"), "id").limit(tested).toPandas()
    reach = _window(places, _true_neighbours(points, test, k) if len(test) else {}, recall)
    there = places.select("id", "v", "curve", F.floor(F.col("place") / block).alias("block"), F.lit(False).alias("asks"))
    here = places.join(asked.select("id"), "id", "left_semi").select("id", "v", "curve", F.explode(F.sequence(
        F.floor(F.greatest(F.col("place") - reach, F.lit(0)) / block),
        F.floor((F.col("place") + reach) / block))).alias("block"), F.lit(True).alias("asks"))
    # A block that very many queries reach is searched in several parts, each with its share of the queries.
    busy = here.groupBy("curve", "block").agg(F.ceil(F.count(F.lit(1)) / block).alias("parts"))
    there = there.join(busy, ["curve", "block"]).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    here = here.join(busy, ["curve", "block"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    found = there.unionByName(here).drop("parts").groupBy("curve", "block", "part").applyInPandas(
        _search(k + 1), "q long, d double, id long").distinct()
    each = found.join(points.select("id", "ids"), "id").select("q", "d", F.explode("ids").alias("vec_id"))
    best = each.withColumn("r", F.row_number().over(Window.partitionBy("q").orderBy("d", "vec_id"))).filter(F.col("r") <= k + 1)
    answers = queries.select(F.col("vec_id").alias("query_id"), F.col("id").alias("q")).join(best, "q").filter("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("d", "vec_id"))
    return answers.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", F.col("d").alias("score"))
