"""Mixing sources to target weights by systematic sampling, in DataFrame operations only.

Every source gets a target number of words.  Each of its documents is expected in the mix
``target / size of the source`` times; with the documents in a fixed order, these expectations
are summed up, one random offset per source is added, and a document is emitted once for each
whole number that the running sum crosses at it.  Ordering by document size spreads the chosen
documents evenly over short and long ones, so the words taken come near the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairlab.llm.common import free_name, saved

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source, source_size, target`` from one row per source with its ``source_size``.

    Sources in code-point order (NULL last) weigh ``weights``, repeating, and share ``share``
    times all words.  A target stops at ``most`` times its source's size, and what is above is
    shared out again by weight.  With sources ordered by size per weight, the full ones come
    first; the final share per unit of weight is the largest that any such prefix leaves over.
    One row per source passes through one task.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    full = Window.orderBy("fill", F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    given = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))
    everything = Window.partitionBy()
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    levels = (sizes.withColumn("weight", given)
              .withColumn("stop", F.col("source_size") * F.lit(float(most)))
              .withColumn("fill", F.col("stop") / F.col("weight"))
              .withColumn("left", F.sum("source_size").over(everything) * F.lit(float(share))
                          - F.coalesce(F.sum("stop").over(before), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing))))
    return levels.select("source", "source_size", F.least(
        "stop", F.greatest(F.max(F.col("left") / F.col("open")).over(everything), F.lit(0.0)) * F.col("weight")
    ).alias("target"))


def mix(docs: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size", seed: int = 42,
        weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``docs`` with a struct column ``mix`` (``source_size``, ``target``, ``copies``).

    ``size`` names the column of word counts.  NULL is a source of its own; a source without words
    has target 0 and gives nothing; repeated rows are drawn one by one; reruns give the same
    copies.  A row is drawn at most ``ceil(most)`` times.  Other columns are left as they are,
    whatever their names.

    The order inside a source comes from a range-partitioned, written table: a row's place is its
    place in its own partition plus the rows of its source in earlier ones, so a source that holds
    most rows is spread over as many tasks as its share needs.
    """
    at, part = free_name(docs, "at"), free_name(docs, "part")
    order = [F.col(source).asc_nulls_last(), F.col(size), F.xxhash64(F.col(key), F.lit(seed)), F.col(key)]
    placed = saved(docs.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn(at, F.monotonically_increasing_id()), "ordered")
    placed = placed.withColumn(part, F.shiftright(at, 33))
    spans = (placed.groupBy(F.col(source).alias("source"), F.col(part).alias("part"))
             .agg(F.min(at).alias("first"), F.count(F.lit(1)).alias("rows"), F.sum(size).alias("words")))
    targets = source_targets(spans.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    span = free_name(placed, "span")
    spans = spans.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.struct("s.source", "part", "first", "before", "t.source_size", "target").alias(span))
    own = spans[span]
    joined = placed.join(spans, placed[source].eqNullSafe(own["source"]) & (placed[part] == own["part"]))
    offset = F.pmod(F.xxhash64(own["source"], F.lit(seed + 1)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    rate = F.when(own["source_size"] > 0, own["target"] / own["source_size"]).otherwise(F.lit(0.0))
    place = placed[at] - own["first"] + own["before"]
    copies = F.floor((place + 1) * rate + offset) - F.floor(place * rate + offset)
    return joined.select(*[placed[c] for c in docs.columns], F.struct(
        own["source_size"].alias("source_size"), own["target"].alias("target"), copies.alias("copies")).alias("mix"))
