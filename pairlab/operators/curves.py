"""ROC and precision-recall curves and areas under them, per group.

All curves start from counts per distinct score (a partial aggregation, so
the shuffle carries one row per (group, score) rather than one per scored
row) and use :func:`pairlab.operators.cumulative.running_totals` for the
descending cumulative counts, so no group is ever sorted inside one task.

A point at threshold ``t`` counts rows with ``score >= t`` as positive
predictions.  Areas are exact trapezoid sums over all points, which equal the
tie-aware pairwise AUC (a tied positive/negative pair counts one half).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairlab.operators.cumulative import assign_ranges, range_cuts, running_totals


def _ratio(num, den):
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num.cast("double") / den)


def score_counts(df: DataFrame, group_cols: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """Positives and negatives per (group, distinct score); NULL scores are left out."""
    return (df.filter(F.col(score).isNotNull())
            .groupBy(*group_cols, F.col(score).alias("score"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) == 0).alias("neg")))


def cumulative_counts(df: DataFrame, group_cols: Sequence[str], label: str = "label",
                      score: str = "score", ranges: int = 200, following: bool = False) -> DataFrame:
    """Per (group, distinct score): pos, neg, cum_pos, cum_neg (score >= t), P, N.

    With ``following``, also next_pos and next_neg, the counts of the next lower score.
    """
    counts = score_counts(df, group_cols, label, score)
    out = running_totals(counts, group_cols, "score", ["pos", "neg"], descending=True, ranges=ranges, following=following)
    return out.withColumnRenamed("total_pos", "P").withColumnRenamed("total_neg", "N")


def roc_curve(df: DataFrame, group_cols: Sequence[str] = (), label: str = "label",
              score: str = "score", cum: DataFrame | None = None, corners: bool = False) -> DataFrame:
    """(group..., threshold, fpr, tpr): a start point with NULL threshold, then one per score.

    ``cum`` may pass precomputed :func:`cumulative_counts` of ``df`` so that
    several curves share one pass.  With ``corners``, points between others on a straight line are
    left out: the start, the lowest score and every bend draw the same line.
    """
    group_cols = list(group_cols)
    if cum is None or corners:
        cum = cumulative_counts(df, group_cols, label, score, following=corners)
    kept = cum
    if corners:
        # The steps to and from a point are the counts of its own and of the next lower score, so
        # whether they differ in direction is decided on whole numbers.
        whole = lambda c: F.col(c).cast("decimal(19,0)")
        kept = cum.filter(F.col("next_pos").isNull() | (whole("pos") * whole("next_neg") != whole("next_pos") * whole("neg")))
    points = kept.select(*group_cols, F.col("score").alias("threshold"),
                        _ratio(F.col("cum_neg"), F.col("N")).alias("fpr"),
                        _ratio(F.col("cum_pos"), F.col("P")).alias("tpr"))
    start = (cum.select(*group_cols).distinct()
             .select(*group_cols, F.lit(None).cast("double").alias("threshold"),
                     F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")))
    return start.unionByName(points)


def pr_curve(df: DataFrame, group_cols: Sequence[str] = (), label: str = "label",
             score: str = "score", cum: DataFrame | None = None) -> DataFrame:
    """(group..., threshold, precision, recall): an end point (NULL, 1, 0), then one per score."""
    group_cols = list(group_cols)
    cum = cumulative_counts(df, group_cols, label, score) if cum is None else cum
    points = cum.select(*group_cols, F.col("score").alias("threshold"),
                        _ratio(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
                        _ratio(F.col("cum_pos"), F.col("P")).alias("recall"))
    end = (cum.select(*group_cols).distinct()
           .select(*group_cols, F.lit(None).cast("double").alias("threshold"),
                   F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")))
    return end.unionByName(points)


def roc_auc(df: DataFrame, group_cols: Sequence[str] = (), label: str = "label",
            score: str = "score", cum: DataFrame | None = None) -> DataFrame:
    """(group..., positives, negatives, auc): exact tie-aware area; NULL if a class is absent.

    Each score contributes ``neg_t * (positives above t + pos_t / 2)``, the
    trapezoid between consecutive ROC points, summed by a grouped aggregate.
    """
    group_cols = list(group_cols)
    cum = cumulative_counts(df, group_cols, label, score) if cum is None else cum
    part = F.col("neg") * (F.col("cum_pos") - F.col("pos") + F.col("pos") / 2.0)
    agg = cum.groupBy(*group_cols).agg(F.sum(part).alias("_area"),
                                       F.first("P").alias("positives"),
                                       F.first("N").alias("negatives"))
    auc = F.when((F.col("positives") == 0) | (F.col("negatives") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("_area") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*group_cols, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
                      auc.alias("auc"))


def class_auc(df: DataFrame, group_cols: Sequence[str], classes: int, label: str = "label",
              probability: str = "probability") -> DataFrame:
    """(group..., auc): each class ranked against all others by its own probability.

    ``probability`` holds one value per class, in class order.  Areas are averaged with the number of
    rows of the class as weight; NULL if all rows are of one class.
    """
    group_cols = list(group_cols)
    each = df.select(*group_cols, F.col(label).alias("_label"), F.posexplode(
        F.slice(probability, 1, classes)).alias("_class", "score")).withColumn(
            "label", (F.col("_label") == F.col("_class")).cast("double"))
    areas = roc_auc(each, [*group_cols, "_class"], "label", "score").filter("positives > 0")
    return areas.groupBy(*group_cols).agg(
        F.try_divide(F.sum(F.col("auc") * F.col("positives")), F.sum("positives")).alias("auc"))


def best_threshold(df: DataFrame, group_cols: Sequence[str] = (), label: str = "label", score: str = "score") -> DataFrame:
    """(group..., threshold, f1): the score from which on predicting class 1 gives the highest F1.

    Every distinct score is tried, from cumulative counts; ties go to the greatest score.
    """
    cum = cumulative_counts(df, list(group_cols), label, score)
    f1 = F.when(F.col("cum_pos") == 0, F.lit(0.0)).otherwise(
        2 * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg") + F.col("P")))
    best = cum.groupBy(*group_cols).agg(F.max(F.struct(f1.alias("f1"), "score")).alias("_best"))
    return best.select(*group_cols, F.col("_best.score").alias("threshold"), F.col("_best.f1").alias("f1"))


def roc_area(df: DataFrame, group_cols: Sequence[str] = (), label: str = "label",
             score: str = "score") -> DataFrame:
    """(group..., area): trapezoid area under the ROC points of :func:`roc_curve`.

    Points are ordered by fpr then tpr, which is descending score; each
    point's predecessor is known from its own counts, so the sum needs no
    ordered window.
    """
    group_cols = list(group_cols)
    cum = cumulative_counts(df, group_cols, label, score)
    fpr, tpr = F.try_divide("cum_neg", "N"), F.try_divide("cum_pos", "P")
    prev_fpr = F.try_divide(F.col("cum_neg") - F.col("neg"), F.col("N"))
    prev_tpr = F.try_divide(F.col("cum_pos") - F.col("pos"), F.col("P"))
    part = (fpr - prev_fpr) * (tpr + prev_tpr) / 2.0
    agg = cum.groupBy(*group_cols).agg(F.sum(part).alias("_area"), F.first("P").alias("P"),
                                       F.first("N").alias("N"))
    area = F.when((F.col("P") == 0) | (F.col("N") == 0), F.lit(None).cast("double")).otherwise(F.col("_area"))
    return agg.select(*group_cols, area.alias("area"))


def curve_area(curve: DataFrame, group_cols: Sequence[str], x: str, y: str) -> DataFrame:
    """Trapezoid area under any small curve table, ordered by x then y.

    Runs one ordered window per group, so it is meant for already-reduced
    curves (such as a binned ROC), not for one point per scored row.
    """
    group_cols = list(group_cols)
    w = Window.partitionBy(*group_cols).orderBy(F.col(x), F.col(y))
    seg = curve.select(*group_cols, F.col(x), F.col(y),
                       F.lag(x).over(w).alias("_px"), F.lag(y).over(w).alias("_py"))
    part = (F.col(x) - F.col("_px")) * (F.col(y) + F.col("_py")) / 2.0
    return seg.groupBy(*group_cols).agg(F.coalesce(F.sum(part), F.lit(0.0)).alias("area"))


def roc_auc_binned(df: DataFrame, group_cols: Sequence[str] = (), label: str = "label",
                   score: str = "score", bins: int = 1000) -> DataFrame:
    """(group..., auc) from scores grouped into at most ``bins`` ordered bins.

    Bins are cut at approximate quantiles of the rows' scores, so a score that
    many rows share has a bin of its own.  The ROC is then traced through bin edges
    only: at most ``bins`` + 1 points per group.
    """
    group_cols = list(group_cols) or []
    counts = score_counts(df, group_cols, label, score)
    if not group_cols:
        counts = counts.withColumn("_all", F.lit(0))
        gcols = ["_all"]
    else:
        gcols = group_cols
    rows = df.filter(F.col(score).isNotNull()).withColumn("_all", F.lit(0)).select(*gcols, F.col(score).alias("score"))
    ranged = assign_ranges(counts, gcols, "score", bins, range_col="bin", cuts=range_cuts(rows, gcols, "score", bins))
    per_bin = ranged.groupBy(*gcols, "bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    w = Window.partitionBy(*gcols).orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tot = Window.partitionBy(*gcols)
    cum = per_bin.select("*", F.sum("pos").over(w).alias("cum_pos"), F.sum("neg").over(w).alias("cum_neg"),
                         F.sum("pos").over(tot).alias("P"), F.sum("neg").over(tot).alias("N"))
    part = F.col("neg") * (F.col("cum_pos") - F.col("pos") + F.col("pos") / 2.0)
    agg = cum.groupBy(*gcols).agg(F.sum(part).alias("_area"), F.first("P").alias("P"), F.first("N").alias("N"))
    auc = F.when((F.col("P") == 0) | (F.col("N") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("_area") / (F.col("P").cast("double") * F.col("N")))
    return agg.select(*group_cols, auc.alias("auc"))
