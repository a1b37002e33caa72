"""The whole evaluation of a prediction table in one call.

:func:`evaluate` returns named DataFrames: with labels, metrics, the
confusion matrix, curves and the score histogram; without labels, only the
prediction distribution, score histogram and a given forest's importances.
:func:`long_report` stacks any such set into one long table ``(report, model,
split, item, value)`` so a report can be stored or compared as a single
DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pairlab.operators import curves as cv
from pairlab.operators import metrics as mt
from pairlab.operators.importances import top_importances


def evaluate(df: DataFrame, group_cols: Sequence[str] = (), kind: str = "binary", label: str = "label",
             prediction: str = "prediction", score: str | None = "score", forest=None,
             features: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Named evaluation tables of ``df`` per group.

    ``kind`` is ``"binary"`` (class 1 positive, with ranking curves on
    ``score``) or ``"multiclass"``.  Without a ``label`` column only the
    unlabelled summaries are returned, with the 15 greatest importances of
    ``forest`` if one is given; ``features`` names its inputs in order.
    """
    group_cols = list(group_cols)
    out: dict[str, DataFrame] = {
        "prediction_distribution": mt.prediction_distribution(df, group_cols, prediction)}
    has_score = score is not None and score in df.columns
    if has_score:
        out["score_histogram"] = mt.score_histogram(df, group_cols, score)
    if label not in df.columns:
        if forest is not None:
            out["importances"] = df.sparkSession.createDataFrame(
                top_importances(forest, list(features)), "rank int, feature string, importance double")
        return out
    labelled = df.filter(F.col(label).isNotNull())
    out["weighted_metrics"] = mt.weighted_metrics(labelled, group_cols, label, prediction)
    out["confusion_matrix"] = mt.confusion_matrix(labelled, group_cols, label, prediction)
    if kind == "binary":
        out["binary_counts"] = mt.binary_counts(labelled, group_cols, label, prediction)
        out["binary_metrics"] = mt.binary_metrics(labelled, group_cols, label, prediction)
        out["regression_metrics"] = mt.regression_metrics(labelled, group_cols, label, prediction)
        if has_score:
            out["summary"] = mt.nine_metrics(labelled, group_cols, label, prediction, score).drop("metric_order")
            cum = cv.cumulative_counts(labelled, group_cols, label, score)
            out["roc_auc"] = cv.roc_auc(labelled, group_cols, label, score, cum=cum)
            out["roc_curve"] = cv.roc_curve(labelled, group_cols, label, score, cum=cum)
            out["pr_curve"] = cv.pr_curve(labelled, group_cols, label, score, cum=cum)
    else:
        out["class_report"] = mt.class_report(labelled, group_cols, label, prediction)
    return out


def long_report(tables: Mapping[str, DataFrame], group_cols: Sequence[str] = ("model", "split")) -> DataFrame:
    """Stack named tables into ``(report, model, split, item, value)``.

    Numeric columns become values; other non-group columns, and numeric
    key-like columns (label, prediction, bin, threshold), name the item.
    """
    keyish = {"feature", "label", "prediction", "bin", "threshold", "class_name", "metric", "cls"}
    parts = []
    for name, df in tables.items():
        groups = [F.col(g).cast("string").alias(g) if g in df.columns else F.lit(None).cast("string").alias(g)
                  for g in group_cols]
        keys = [c for c in df.columns if c not in group_cols and
                (c in keyish or not isinstance(df.schema[c].dataType, NumericType))]
        measures = [c for c in df.columns if c not in group_cols and c not in keys]
        key_text = F.concat_ws(",", *[F.concat(F.lit(f"{k}="), F.coalesce(F.col(k).cast("string"), F.lit("NULL")))
                                      for k in keys]) if keys else F.lit("")
        rows = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                                   for m in measures]))
        part = df.select(F.lit(name).alias("report"), *groups, key_text.alias("_key"), rows.alias("_m"))
        parts.append(part.select("report", *group_cols,
                                 F.when(F.col("_key") == "", F.col("_m.measure"))
                                 .otherwise(F.concat(F.col("_key"), F.lit(":"), F.col("_m.measure"))).alias("item"),
                                 F.col("_m.value").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
