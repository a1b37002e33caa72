"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlab.llm.common import saved


def _moves(links: DataFrame, turn: int) -> DataFrame:
    """For every linked node, the one of itself and its neighbours that comes first in a random order."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    order = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("h"), F.col(c).alias("to"))
    first = both.groupBy("node").agg(F.min(order("other")).alias("first"))
    return first.select("node", F.least("first", order("node"))["to"].alias("to"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every linked node.

    ``links`` has two columns of comparable keys; links of a node to itself count for nothing.
    Each step merges every node into the first of its neighbours in a new random order, which
    leaves three quarters of the nodes at most on average, so later steps work on ever smaller graphs.
    Steps end when no link is left.  Each is written out, so lineage stays short.
    """
    a, b = links.columns
    now = saved(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).filter("a < b").distinct(), "joins")
    steps = []
    while not now.isEmpty():
        moves = saved(_moves(now, len(steps)), "moves")
        steps.append(moves)
        merged = now.join(moves.toDF("a", "x"), "a").join(moves.toDF("b", "y"), "b").filter("x <> y")
        now = saved(merged.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "joins")
    if not steps:
        return now.toDF("node", "component")
    ends = steps.pop()
    while steps:
        ends = steps.pop().join(ends.toDF("to", "end"), "to", "left").select("node", F.coalesce("end", "to").alias("to"))
    ends = saved(ends, "ends")
    return ends.join(ends.groupBy("to").agg(F.min("node").alias("component")), "to").select("node", "component")
