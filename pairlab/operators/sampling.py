"""Reproducible sampling and fold assignment.

``DataFrame.sample`` changes with partitioning even when seeded, so training
samples and folds here are *keyed*: a row is kept or assigned by a hash of
its key and a seed alone (see :func:`pairlab.functions.keyed_unit`).  The
decision is a per-row filter, so it needs no shuffle and pushes down below
any later join or aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlab.functions.labels import keyed_fold, keyed_unit


def keeps_everything(fraction) -> bool:
    return fraction is None or fraction <= 0 or fraction >= 1


def sample_fraction(df: DataFrame, fraction: float | None, seed: int = 42, key: str | None = None) -> DataFrame:
    """Bernoulli sample without replacement.

    A fraction of ``None``, 0 or at least 1 keeps every row.  With ``key``
    the sample is keyed and independent of partitioning and row order; a
    larger fraction keeps a superset.  Without a key Spark's seeded
    ``sample`` is used.
    """
    if keeps_everything(fraction):
        return df
    if key is None:
        return df.sample(withReplacement=False, fraction=float(fraction), seed=seed)
    return df.filter(keyed_unit(F.col(key), seed) < F.lit(float(fraction)))


def sample_capped(df: DataFrame, n: int = 10000, seed: int = 42, key: str | None = None) -> DataFrame:
    """Sample at ``min(1, n / count)``: ``n`` is an expected size, not a limit.

    Needs one count of ``df``; an empty input gives an empty result.
    """
    c = df.count()
    if c == 0:
        return df.limit(0)
    fraction = min(1.0, n / c)
    if fraction >= 1.0:
        return df
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.filter(keyed_unit(F.col(key), seed) < F.lit(fraction))


def assign_folds(df: DataFrame, key: str, k: int = 5, seed: int = 42, fold_col: str = "fold") -> DataFrame:
    """Add ``fold_col`` in ``0..k-1``, a function of the key and seed only."""
    return df.withColumn(fold_col, keyed_fold(F.col(key), k, seed))


def preview(df: DataFrame, columns, n: int = 5, order_by=None) -> DataFrame:
    """The first ``n`` rows of ``columns`` in ``order_by`` order (a distributed top-n)."""
    out = df.select(*columns)
    if order_by is not None:
        out = out.orderBy(*([order_by] if isinstance(order_by, str) else order_by))
    return out.limit(n)
