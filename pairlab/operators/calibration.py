"""Calibration of scores: the never-decreasing curve that fits the labels best.

Each group's curve is the monotone function of score with the least sum of squared differences from the
labels.  Between neighbouring training scores it is a straight line, and beyond them it keeps the end value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calibrated(train: DataFrame, rows: DataFrame, group: str, score: str = "score", label: str = "label",
               to: str = "calibrated") -> DataFrame:
    """``rows`` with the column ``to``: the curve of their group at their score, as learned on ``train``.

    Groups without training rows get NULL.  One curve is fitted per group, so groups should be few (models, not
    users), and both inputs should be tables that are cheap to read again.  Equal scores are merged before
    anything is put in order.
    """
    points = train.groupBy(group, score).agg(F.avg(label).alias("_mean"), F.count(F.lit(1)).cast("double").alias("_weight"))
    points = points.persist()
    try:
        known = [r[0] for r in points.select(group).distinct().orderBy(group).collect()]
        curve = IsotonicRegression(featuresCol=score, labelCol="_mean", weightCol="_weight", predictionCol=to)
        parts = [curve.fit(points.filter(F.col(group) == g)).transform(rows.filter(F.col(group) == g)) for g in known]
    finally:
        points.unpersist()
    others = rows.filter(~F.col(group).isin(known)) if known else rows
    return reduce(DataFrame.unionByName, parts, others.withColumn(to, F.lit(None).cast("double")))
