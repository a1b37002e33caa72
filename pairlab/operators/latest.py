"""Keep the latest row per key: the merge behind upserts and current scores.

``max_by`` is a declarative aggregate, so Spark plans it as a partial
aggregation before the shuffle: a key that is delivered a million times is
collapsed to one row per map task before anything moves over the network.
A ``row_number`` window would instead ship every copy of a hot key to one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` is compared lexicographically (for example
    ``["scored_at", "score_id"]`` breaks ties on ``score_id``).  ``columns``
    limits which columns are carried through the aggregation; by default all
    of them, in their original order.
    """
    keys = list(keys)
    wanted = list(columns) if columns is not None else list(df.columns)
    carried = [c for c in wanted if c not in keys]
    if not carried:
        return df.select(*keys).distinct()
    ordering = F.struct(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in carried])
    merged = df.groupBy(*keys).agg(F.max_by(row, ordering).alias("_latest"))
    out = merged.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in carried])
    return out.select(*wanted, *[k for k in keys if k not in wanted])


def merge_latest(
    current: DataFrame | None,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Merge ``updates`` into ``current``: per key the greatest ``order`` wins.

    The result does not depend on how updates are split into batches or in
    which order batches arrive, and re-applying a batch changes nothing.
    """
    combined = updates if current is None else current.unionByName(updates)
    return latest_by_key(combined, keys, order, columns=updates.columns)


def current_pairs(question_pairs: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The latest delivery of each question pair (greatest ``ingested_at``)."""
    cols = None
    if columns is not None:
        cols = list(dict.fromkeys(["pair_id", *columns]))
    return latest_by_key(question_pairs, ["pair_id"], ["ingested_at"], columns=cols)


def current_scores(
    pair_scores: DataFrame,
    task: str | None = None,
    require: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The current score of each (pair_id, model).

    The greatest ``scored_at`` wins, ties broken by the greater
    ``score_id``.  ``task`` keeps one task's rows; ``require`` names a column
    (``"probability"`` or ``"prediction"``) that must be non-NULL for a row
    to count as a usable score.
    """
    df = pair_scores
    if task is not None:
        df = df.filter(F.col("task") == task)
    if require is not None:
        df = df.filter(F.col(require).isNotNull())
    cols = None
    if columns is not None:
        cols = list(dict.fromkeys(["pair_id", "model", *columns]))
    return latest_by_key(df, ["pair_id", "model"], ["scored_at", "score_id"], columns=cols)
