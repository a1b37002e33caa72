"""Connected components of links that are spread over the cluster.

Every node ends up tied to the smallest node of its component.  Two steps take turns: first
each node ties its larger neighbours to the smallest node that it knows, then each node ties its
smaller neighbours, and itself, to the smallest of them.  Links only ever move towards smaller
nodes, so a chain halves again and again instead of shrinking by one link a turn, and the number
of links never grows.  Minima are partial aggregates, so a node with very many links sends one row
per task.  Each turn is written out, which keeps the lineage short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlab.session import job_dir


def _written(df: DataFrame) -> DataFrame:
    path = job_dir(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _tie_larger(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours, tied to the smallest of the node and all its neighbours."""
    known = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = known.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("least"))
    return links.join(least, "root").select("node", F.least("root", "least").alias("root"))


def _tie_smaller(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, tied to the smallest of these."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").filter(F.col("root") != F.col("least")).select(
        F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.unionByName(least.withColumnRenamed("least", "root")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component, size) for every node of ``links``, a table of two columns of one type.

    ``component`` is the smallest node that a chain of links leads to, in either direction, and
    ``size`` the number of nodes that have it.  Repeated links count once.  A node that is
    linked only to itself is a component of its own, and a link with a NULL end is left out.
    """
    a, b = links.columns
    links = links.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    nodes = links.select(F.explode(F.array(a, b)).alias("node")).distinct()
    tied = _written(links.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    before = None
    # Links are distinct, so their number and the xor of their hashes tell whether a turn changed any.
    while (now := tied.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()) != before:
        before, tied = now, _written(_tie_smaller(_tie_larger(tied)))
    found = nodes.join(tied, "node", "left").select("node", F.coalesce("root", "node").alias("component"))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "component").select("node", "component", "size")
