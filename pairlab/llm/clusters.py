"""Clusters of vectors around integer centroids, with distances from lookup tables.

Components become integers, so sums, centroids and distances are exact and come out alike however
the rows are spread.  In each round every batch of vectors is assigned with one table per dimension: the
squared difference between each integer value that occurs there and each centroid.  A distance
is then a sum of looked-up numbers.  Tasks return one sum per cluster and dimension, never vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairlab.llm.common import saved

# Squared distances of up to 64 such differences still fit in a long.
LARGEST = 1 << 27
_DENSE = 4096


def scaled(vectors: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors of a list column, and their components as ``floor(scale * x)``."""
    whole = pc.fill_null(pc.equal(pc.list_value_length(vectors), dimensions), False)
    at = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
    flat = vectors.take(pa.array(at, pa.int64())).flatten()
    x = pc.fill_null(flat.cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False).reshape(-1, dimensions) * scale
    usable = (np.abs(x) <= LARGEST).all(axis=1)
    return at[usable], np.floor(x[usable]).astype(np.int64)


def assign(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, ties to the smaller number, and its squared distance."""
    distances = np.zeros((len(x), len(centroids)), np.int64)
    for column, centres in zip(x.T, centroids.T):
        least = column.min(initial=LARGEST)
        if column.max(initial=-LARGEST) - least < _DENSE:
            values, place = np.arange(least, column.max(initial=least) + 1), column - least
        else:
            values, place = np.unique(column, return_inverse=True)
        distances += np.take((values[:, None] - centres) ** 2, place, axis=0)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(x)), nearest]


def _moved(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid moved to the floor of the mean of its vectors; one without vectors stays."""
    k, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            _, x = scaled(batch.column("vector"), dimensions, scale)
            nearest, _ = assign(x, centroids)
            for cluster in np.unique(nearest):
                total[cluster] += x[nearest == cluster].sum(axis=0)
                count[cluster] += (nearest == cluster).sum()
        some = np.flatnonzero(count)
        yield pa.record_batch([
            pa.array(np.repeat(some, dimensions)), pa.array(np.tile(np.arange(dimensions), len(some))),
            pa.array(total[some].ravel()), pa.array(np.repeat(count[some], dimensions))], ["cluster", "d", "total", "n"])

    found = (vectors.select("vector").mapInArrow(sums, "cluster long, d long, total long, n long")
             .groupBy("cluster", "d").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")))
    moved = centroids.copy()
    for cluster, d, total, n in found.collect():  # one row for each component of a centroid
        moved[cluster, d] = int(total) // n
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1, scale: int = 64,
                    dimensions: int = 64, key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``key, cluster, distance`` (squared) for every usable vector, and the final centroids.

    Usable vectors have ``dimensions`` components, none NULL, infinite or beyond ``LARGEST / scale``;
    the others are left out.  The first centroids are the ``k`` vectors whose key has the smallest SHA-256 together
    with the seed (of equal keys, the smaller vector); with fewer vectors, there are fewer
    clusters.  Repeated rows count as often as they occur, and a row without a key is clustered but
    never a first centroid.  An empty table gives no rows and no centroids.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    usable = (F.size("vector") == dimensions) & F.forall("vector", lambda x: F.abs(x.cast("double") * scale) <= LARGEST)
    first = (rows.filter(usable & F.col("key").isNotNull())
             .orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256), "vector").limit(k)
             .select("vector").toArrow())
    _, centroids = scaled(first.column("vector").combine_chunks(), dimensions, scale)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(rows, centroids, scale)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, x = scaled(batch.column("vector"), dimensions, scale)
            nearest, distance = assign(x, centroids) if len(x) else (at, at)
            yield pa.record_batch([batch.column("key").take(pa.array(at, pa.int64())), pa.array(nearest, pa.int32()),
                                   pa.array(distance, pa.int64())], ["key", "cluster", "distance"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(assigned, f"key {kind}, cluster int, distance long").withColumnRenamed("key", key), centroids


def with_inertia(assigned: DataFrame) -> DataFrame:
    """``assigned`` with its distances summed over each cluster and over all vectors."""
    assigned = saved(assigned, "clusters")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return assigned.join(F.broadcast(sums), "cluster")  # one row per cluster
