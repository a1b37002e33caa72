"""Evaluation metrics of prediction tables, per group, as DataFrames.

Every metric is derived from one grouped aggregate - outcome counts or the
(label, prediction) confusion counts - so a whole report costs a single pass
over the predictions with partial aggregation before the shuffle, however
many models or splits are evaluated together (``group_cols``).

Conventions: class 1 is the positive class of binary metrics; a ratio whose
denominator is 0 is 0 (precision, recall, F1) or NULL (R² of a constant
label, AUC with one class).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlab.functions.labels import NLI_CLASSES, decode_nli_label


def _safe_div(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def _f1(p, r):
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2.0 * p * r / (p + r))


def row_count(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))


def filter_outcome(df: DataFrame, label: float, prediction: float, label_col: str = "label",
                   prediction_col: str = "prediction") -> DataFrame:
    """Rows with the given label and prediction, such as false positives (0, 1)."""
    return df.filter((F.col(label_col) == label) & (F.col(prediction_col) == prediction))


def binary_counts(df: DataFrame, group_cols: Sequence[str] = (), label: str = "label",
                  prediction: str = "prediction") -> DataFrame:
    """tp, tn, fp, fn and n per group, class 1 positive."""
    lab, pred = F.col(label), F.col(prediction)
    agg = df.groupBy(*group_cols).agg(
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
    )
    return agg.withColumn("n", F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn"))


def binary_metrics(df: DataFrame, group_cols: Sequence[str] = (), label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """accuracy and positive-class precision, recall and F1 per group."""
    c = binary_counts(df, group_cols, label, prediction)
    tp, tn, fp, fn, n = (F.col(x) for x in ("tp", "tn", "fp", "fn", "n"))
    precision = _safe_div(tp, tp + fp)
    recall = _safe_div(tp, tp + fn)
    out = c.select(*group_cols, _safe_div(tp + tn, n).alias("accuracy"),
                   precision.alias("precision"), recall.alias("recall"))
    return out.withColumn("f1", _f1(F.col("precision"), F.col("recall")))


def confusion_counts(df: DataFrame, group_cols: Sequence[str] = (), label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Observed (group, label, prediction, n) cells only."""
    return df.groupBy(*group_cols, F.col(label).alias("label"),
                      F.col(prediction).alias("prediction")).agg(F.count(F.lit(1)).alias("n"))


def per_class_stats(conf: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """(group, class, support, predicted, tp) from confusion counts, without a join.

    Each cell contributes to its label's support and to its prediction's
    predicted count; one grouped sum then gives every class seen on either
    side.
    """
    group_cols = list(group_cols)
    as_label = F.struct(F.col("label").alias("cls"), F.col("n").alias("support"),
                        F.lit(0).cast("bigint").alias("predicted"),
                        F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0).alias("tp"))
    as_pred = F.struct(F.col("prediction").alias("cls"), F.lit(0).cast("bigint").alias("support"),
                       F.col("n").alias("predicted"), F.lit(0).cast("bigint").alias("tp"))
    exploded = conf.select(*group_cols, F.explode(F.array(as_label, as_pred)).alias("_c")).select(
        *group_cols, "_c.*")
    stats = exploded.groupBy(*group_cols, "cls").agg(
        F.sum("support").alias("support"), F.sum("predicted").alias("predicted"), F.sum("tp").alias("tp"))
    precision = _safe_div(F.col("tp"), F.col("predicted"))
    recall = _safe_div(F.col("tp"), F.col("support"))
    return stats.select("*", precision.alias("precision"), recall.alias("recall")) \
        .withColumn("f1", _f1(F.col("precision"), F.col("recall")))


def weighted_metrics(df: DataFrame, group_cols: Sequence[str] = (), label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """accuracy and support-weighted precision, recall, F1 per group.

    Weighted recall equals accuracy by construction.
    """
    group_cols = list(group_cols)
    stats = per_class_stats(confusion_counts(df, group_cols, label, prediction), group_cols)
    n = F.sum("support")
    return stats.groupBy(*group_cols).agg(
        _safe_div(F.sum("tp"), n).alias("accuracy"),
        _safe_div(F.sum(F.col("support") * F.col("precision")), n).alias("weighted_precision"),
        _safe_div(F.sum(F.col("support") * F.col("recall")), n).alias("weighted_recall"),
        _safe_div(F.sum(F.col("support") * F.col("f1")), n).alias("weighted_f1"),
    )


def regression_metrics(df: DataFrame, group_cols: Sequence[str] = (), label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """mse, rmse, mae and r2 of the hard prediction against the label.

    Rows without a prediction count for none of them.  r2 is ``1 - SSE / SST``
    and NULL when the label is constant in the group.
    """
    known = F.when(F.col(prediction).isNotNull(), F.col(label))
    err = F.col(label) - F.col(prediction)
    agg = df.groupBy(*group_cols).agg(
        F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"), (F.var_pop(known) * F.count(known)).alias("_sst"))
    r2 = F.when(F.col("_sst") == 0, F.lit(None).cast("double")).otherwise(1.0 - F.col("_sse") / F.col("_sst"))
    return agg.select(*group_cols, "mse", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"))


def confusion_matrix(df: DataFrame, group_cols: Sequence[str] = (), label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Every (label, prediction) pair of the classes seen in the group, zero cells included.

    The class grid is built by exploding each group's (small) class set, then
    the observed counts are joined on.
    """
    group_cols = list(group_cols)
    conf = confusion_counts(df, group_cols, label, prediction)
    classes = conf.groupBy(*group_cols).agg(
        F.array_sort(F.array_union(F.collect_set("label"), F.collect_set("prediction"))).alias("_cls"))
    grid = classes.select(*group_cols, F.explode("_cls").alias("label"), "_cls") \
        .select(*group_cols, "label", F.explode("_cls").alias("prediction"))
    out = grid.join(conf, [*group_cols, "label", "prediction"], "left")
    return out.select(*group_cols, "label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def class_report(df: DataFrame, group_cols: Sequence[str] = (), label: str = "label",
                 prediction: str = "prediction", class_names=NLI_CLASSES) -> DataFrame:
    """Per-class precision, recall, f1, support, then accuracy, macro and weighted rows."""
    group_cols = list(group_cols)
    stats = per_class_stats(confusion_counts(df, group_cols, label, prediction), group_cols)
    name = decode_nli_label(F.col("cls"), class_names) if class_names else F.col("cls").cast("string")
    per_class = stats.select(*group_cols, name.alias("class_name"), "precision", "recall", "f1",
                             F.col("support").cast("bigint").alias("support"))
    tot = stats.groupBy(*group_cols).agg(
        F.sum("support").alias("_n"), F.sum("tp").alias("_tp"), F.count(F.lit(1)).alias("_k"),
        F.avg("precision").alias("_mp"), F.avg("recall").alias("_mr"), F.avg("f1").alias("_mf"),
        F.sum(F.col("support") * F.col("precision")).alias("_wp"),
        F.sum(F.col("support") * F.col("recall")).alias("_wr"),
        F.sum(F.col("support") * F.col("f1")).alias("_wf"))
    acc = _safe_div(F.col("_tp"), F.col("_n"))
    n = F.col("_n").cast("bigint")
    summary = tot.select(*group_cols, F.explode(F.array(
        F.struct(F.lit("accuracy").alias("class_name"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), n.alias("support")),
        F.struct(F.lit("macro avg").alias("class_name"), F.col("_mp").alias("precision"),
                 F.col("_mr").alias("recall"), F.col("_mf").alias("f1"), n.alias("support")),
        F.struct(F.lit("weighted avg").alias("class_name"), _safe_div(F.col("_wp"), F.col("_n")).alias("precision"),
                 _safe_div(F.col("_wr"), F.col("_n")).alias("recall"),
                 _safe_div(F.col("_wf"), F.col("_n")).alias("f1"), n.alias("support")),
    )).alias("_r")).select(*group_cols, "_r.*")
    return per_class.unionByName(summary)


def select_model(df: DataFrame, model_col: str = "model", preferred: str | None = None, label: str = "label",
                 prediction: str = "prediction") -> DataFrame:
    """(model, rows, accuracy, chosen): the most accurate candidate is chosen.

    On equal accuracy ``preferred`` wins, then the later model name.  The
    per-model table is one grouped aggregate; the winner is a single
    aggregate row read back.
    """
    acc = df.groupBy(model_col).agg(F.count(F.lit(1)).alias("rows"),
                                    F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("accuracy"))
    pref = (F.col(model_col) == preferred) if preferred is not None else F.lit(False)
    best = acc.agg(F.max_by(model_col, F.struct("accuracy", pref.alias("_p"), F.col(model_col))).alias("b")).first()
    return acc.select(F.col(model_col).alias("model"), "rows", "accuracy",
                      (F.col(model_col) == F.lit(best["b"])).alias("chosen"))


def prediction_distribution(df: DataFrame, group_cols: Sequence[str] = (),
                            prediction: str = "prediction") -> DataFrame:
    """Rows per predicted class (NULL predictions left out); needs no labels."""
    return (df.filter(F.col(prediction).isNotNull())
            .groupBy(*group_cols, F.col(prediction).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def score_histogram(df: DataFrame, group_cols: Sequence[str] = (), score: str = "score",
                    bins: int = 10) -> DataFrame:
    """Equal-width bins over each group's observed score range, empty bins kept.

    Bin ``b`` (1..bins) covers ``[lo, hi)``; the last bin also holds the
    maximum.  A constant score widens the range to ``min - 0.5 .. max + 0.5``.
    """
    group_cols = list(group_cols)
    s = F.col(score)
    scored = df.filter(s.isNotNull())
    if not group_cols:
        scored = scored.withColumn("_all", F.lit(0))
        gcols = ["_all"]
    else:
        gcols = group_cols
    rng = scored.groupBy(*gcols).agg(F.min(score).alias("_mn"), F.max(score).alias("_mx"))
    lo0 = F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn"))
    hi0 = F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx"))
    rng = rng.select(*gcols, lo0.cast("double").alias("_lo0"), hi0.cast("double").alias("_hi0"))
    width = (F.col("_hi0") - F.col("_lo0")) / bins
    b = F.least(F.floor((s - F.col("_lo0")) / width).cast("int") + 1, F.lit(bins))
    counts = (scored.join(rng, gcols)
              .groupBy(*gcols, b.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    grid = rng.select(*gcols, "_lo0", "_hi0", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*gcols, "bin"], "left")
    lo = F.col("_lo0") + (F.col("bin") - 1) * width
    hi = F.when(F.col("bin") == bins, F.col("_hi0")).otherwise(F.col("_lo0") + F.col("bin") * width)
    return out.select(*group_cols, F.col("bin").cast("int"), lo.alias("lo"), hi.alias("hi"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


# Metric names of the nine-metric summary, in report order.
SUMMARY_METRICS: tuple[str, ...] = ("MSE", "RMSE", "MAE", "R²", "AUC", "Accuracy", "Precision", "Recall", "F1")


def nine_metrics(df: DataFrame, group_cols: Sequence[str] = (), label: str = "label",
                 prediction: str = "prediction", score: str = "score", classes: int = 0) -> DataFrame:
    """One row per (group, metric) with ``value``: regression, AUC and weighted metrics.

    AUC covers the rows with a score, the other eight the rows with a prediction.  With ``classes``,
    ``score`` holds the probabilities of so many classes and AUC is that of each class, weighted.
    """
    from pairlab.operators.curves import class_auc, roc_auc

    out_cols = list(group_cols)
    group_cols = out_cols or ["_all"]
    if not out_cols:
        df = df.withColumn("_all", F.lit(0))
    reg = regression_metrics(df, group_cols, label, prediction)
    auc = (class_auc(df, group_cols, classes, label, score) if classes
           else roc_auc(df, group_cols, label, score).select(*group_cols, "auc"))
    wm = weighted_metrics(df.filter(F.col(prediction).isNotNull()), group_cols, label, prediction)
    joined = reg.join(auc, group_cols, "left").join(wm, group_cols, "left")
    pairs = [("MSE", "mse"), ("RMSE", "rmse"), ("MAE", "mae"), ("R²", "r2"), ("AUC", "auc"),
             ("Accuracy", "accuracy"), ("Precision", "weighted_precision"), ("Recall", "weighted_recall"),
             ("F1", "weighted_f1")]
    return joined.select(*out_cols, F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.lit(i).alias("metric_order"),
                 F.col(c).cast("double").alias("value"))
        for i, (name, c) in enumerate(pairs)])).alias("_m")).select(*out_cols, "_m.*")


def metrics_summary(df: DataFrame, split_col: str = "split", group_cols: Sequence[str] = (),
                    splits=("train", "test"), split_names=None, label: str = "label",
                    prediction: str = "prediction", score: str = "score",
                    metrics: Sequence[str] | None = None, classes: int = 0) -> DataFrame:
    """Nine metrics side by side, one column per split.

    ``split_names`` renames the split columns (for example
    ``{"train": "Training", "test": "Test"}``); a split without rows gives
    NULL.  ``metrics`` keeps a subset, in report order; ``classes`` is that of :func:`nine_metrics`.
    """
    group_cols = list(group_cols)
    long = nine_metrics(df, [*group_cols, split_col], label, prediction, score, classes)
    if metrics is not None:
        long = long.filter(F.col("metric").isin(list(metrics)))
    wide = long.groupBy(*group_cols, "metric", "metric_order").pivot(split_col, list(splits)).agg(F.first("value"))
    names = split_names or {}
    out = wide.select(*group_cols, "metric", "metric_order",
                      *[F.col(f"`{s}`").cast("double").alias(names.get(s, s)) for s in splits])
    return out
