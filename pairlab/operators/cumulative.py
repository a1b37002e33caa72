"""Distributed running totals over an ordered column, per group.

A window ``partitionBy(group).orderBy(x)`` puts every row of a group into one
task, which does not survive one model holding a third of all scores.  Here
each group's values are first cut into ordered ranges at approximate
quantiles; running sums are taken inside each range (many small windows that
run in parallel) and each range then adds the total of the ranges before it.
The per-range totals have groups x ranges rows; Spark broadcasts them where
they are small enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def range_cuts(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    ranges: int,
    accuracy: int = 10000,
) -> DataFrame:
    """Per group, ``ranges - 1`` approximate quantile cut points of ``order_col``."""
    group_cols = list(group_cols)
    pcts = [i / ranges for i in range(1, ranges)] or [0.5]
    agg = F.percentile_approx(F.col(order_col).cast("double"), pcts, accuracy).alias("_cuts")
    return df.groupBy(*group_cols).agg(agg)


def assign_ranges(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    ranges: int,
    descending: bool = True,
    range_col: str = "_range",
    cuts: DataFrame | None = None,
) -> DataFrame:
    """Add ``range_col``: the ordered range of each row inside its group.

    Range 0 holds the first values in the requested order; equal values
    always share a range.  ``group_cols`` must not be empty.  ``cuts`` takes
    the place of the cut points of ``df`` itself.
    """
    group_cols = list(group_cols)
    cuts = range_cuts(df, group_cols, order_col, ranges) if cuts is None else cuts
    x = F.col(order_col).cast("double")
    if descending:
        pos = F.size(F.filter(F.col("_cuts"), lambda c: c > x))
    else:
        pos = F.size(F.filter(F.col("_cuts"), lambda c: c < x))
    joined = df.join(cuts, group_cols)
    return joined.withColumn(range_col, pos.cast("int")).drop("_cuts")


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    descending: bool = True,
    ranges: int = 200,
    following: bool = False,
) -> DataFrame:
    """Add ``cum_<v>`` (inclusive running sum in order) and ``total_<v>`` per group.

    With ``following``, also ``next_<v>``: the value of the next row of the group, NULL at its last.

    ``df`` must hold at most one row per (group, ``order_col``) - typically
    an aggregate such as counts per distinct score - and no NULL order
    values.
    """
    value_cols = list(value_cols)
    columns = list(df.columns)
    group_cols = list(group_cols)
    if not group_cols:
        df = df.withColumn("_all", F.lit(0))
        group_cols = ["_all"]
    ranged = assign_ranges(df, group_cols, order_col, ranges, descending)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    local_w = (Window.partitionBy(*group_cols, "_range").orderBy(order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    next_w = Window.partitionBy(*group_cols, "_range").orderBy(order)
    local = ranged.select(
        "*", *[F.sum(v).over(local_w).alias(f"_local_{v}") for v in value_cols],
        *[F.lead(v).over(next_w).alias(f"_next_{v}") for v in value_cols if following]
    )
    first = F.max_by if descending else F.min_by
    range_tot = ranged.groupBy(*group_cols, "_range").agg(
        *[F.sum(v).alias(f"_rt_{v}") for v in value_cols],
        *[first(v, order_col).alias(f"_first_{v}") for v in value_cols if following]
    )
    before_w = (Window.partitionBy(*group_cols).orderBy("_range")
                .rowsBetween(Window.unboundedPreceding, -1))
    all_w = Window.partitionBy(*group_cols)
    offsets = range_tot.select(
        *group_cols, "_range",
        *[F.coalesce(F.sum(f"_rt_{v}").over(before_w), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
        *[F.sum(f"_rt_{v}").over(all_w).alias(f"total_{v}") for v in value_cols],
        # Behind the last row of a range stands the first row of the next range that has any.
        *[F.lead(f"_first_{v}").over(Window.partitionBy(*group_cols).orderBy("_range")).alias(f"_then_{v}")
          for v in value_cols if following],
    )
    keys = [*group_cols, "_range"]
    out = local.join(offsets, keys)
    return out.select(
        *columns,
        *[(F.col(f"_off_{v}") + F.col(f"_local_{v}")).alias(f"cum_{v}") for v in value_cols],
        *[F.col(f"total_{v}") for v in value_cols],
        *[F.coalesce(f"_next_{v}", f"_then_{v}").alias(f"next_{v}") for v in value_cols if following],
    )
