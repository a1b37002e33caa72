"""Metrics and curves against hand-worked values and brute-force computations."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from pairlab.operators import curves as cv
from pairlab.operators import metrics as mt
from pairlab.operators.cumulative import running_totals
from pairlab.plans import eval_jobs as ej

# (label, score) pairs worked by hand; prediction is 1 above 0.5.
WORKED = [(1.0, 0.9), (0.0, 0.8), (1.0, 0.8), (1.0, 0.4), (0.0, 0.3), (0.0, 0.1)]


@pytest.fixture
def worked(spark):
    return spark.createDataFrame([(lab, s, 1.0 if s > 0.5 else 0.0) for lab, s in WORKED],
                                 "label double, score double, prediction double")


def test_worked_binary_metrics(worked):
    c = mt.binary_counts(worked).first()
    assert (c.tp, c.tn, c.fp, c.fn, c.n) == (2, 2, 1, 1, 6)
    m = mt.binary_metrics(worked).first()
    assert [m.accuracy, m.precision, m.recall, m.f1] == pytest.approx([2 / 3] * 4)
    r = mt.regression_metrics(worked).first()
    assert [r.mse, r.mae, r.r2] == pytest.approx([1 / 3, 1 / 3, -1 / 3])


def test_worked_curves(worked):
    assert cv.roc_auc(worked).first().auc == pytest.approx(5 / 6)
    assert cv.roc_area(worked).first().area == pytest.approx(5 / 6)
    roc = {r.threshold: (r.fpr, r.tpr) for r in cv.roc_curve(worked).collect()}
    assert roc[None] == (0.0, 0.0)
    assert roc[0.8] == pytest.approx((1 / 3, 2 / 3))
    assert roc[0.1] == pytest.approx((1.0, 1.0))
    pr = {r.threshold: (r.precision, r.recall) for r in cv.pr_curve(worked).collect()}
    assert pr[None] == (1.0, 0.0)
    assert pr[0.4] == pytest.approx((3 / 4, 1.0))
    assert pr[0.3] == pytest.approx((3 / 5, 1.0))


def _random_scores(n=400, seed=7, groups=("m1", "m2")):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        g = rnd.choice(groups)
        lab = float(rnd.random() < 0.4)
        out.append((g, lab, round(min(1.0, max(0.0, rnd.gauss(0.5 + 0.2 * lab, 0.2))), 2)))
    return out


def test_auc_equals_pairwise_brute_force(spark):
    data = _random_scores()
    df = spark.createDataFrame(data, "g string, label double, score double")
    got = {r.g: r.auc for r in cv.roc_auc(df, ["g"]).collect()}
    for g in ("m1", "m2"):
        pos = [s for gg, lab, s in data if gg == g and lab == 1]
        neg = [s for gg, lab, s in data if gg == g and lab == 0]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert got[g] == pytest.approx(wins / (len(pos) * len(neg)))
    binned = {r.g: r.auc for r in cv.roc_auc_binned(df, ["g"], bins=1000).collect()}
    for g in got:
        assert abs(binned[g] - got[g]) <= 0.01 * got[g]


def test_running_totals_across_many_ranges(spark):
    data = [("a", float(i), i % 3) for i in range(200)] + [("b", float(i), 1) for i in range(50)]
    df = spark.createDataFrame(data, "g string, x double, v long")
    out = running_totals(df, ["g"], "x", ["v"], descending=True, ranges=7).collect()
    for r in out:
        want = sum(v for g, x, v in data if g == r.g and x >= r.x)
        assert r.cum_v == want
        assert r.total_v == sum(v for g, _, v in data if g == r.g)


def test_weighted_metrics_agree_with_mllib(spark):
    rnd = random.Random(3)
    data = [(float(rnd.randrange(3)), float(rnd.randrange(3))) for _ in range(300)]
    df = spark.createDataFrame(data, "label double, prediction double")
    w = mt.weighted_metrics(df).first()
    for metric, ours in (("accuracy", w.accuracy), ("weightedPrecision", w.weighted_precision),
                         ("weightedRecall", w.weighted_recall), ("f1", w.weighted_f1)):
        ev = MulticlassClassificationEvaluator(metricName=metric)
        assert ours == pytest.approx(ev.evaluate(df))


def test_confusion_matrix_has_zero_cells(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0), (2.0, 2.0)], "label double, prediction double")
    cells = {(r.label, r.prediction): r.n for r in mt.confusion_matrix(df).collect()}
    assert cells == {(0.0, 0.0): 1, (0.0, 2.0): 1, (2.0, 0.0): 0, (2.0, 2.0): 1}


def test_histogram_constant_score_and_edges(spark):
    df = spark.createDataFrame([(0.5,), (0.5,)], "score double")
    bins = mt.score_histogram(df).orderBy("bin").collect()
    assert len(bins) == 10 and sum(b.n for b in bins) == 2
    assert bins[0].lo == pytest.approx(0.0) and bins[-1].hi == pytest.approx(1.0)
    df = spark.createDataFrame([(0.0,), (1.0,), (0.95,)], "score double")
    bins = mt.score_histogram(df).orderBy("bin").collect()
    assert bins[-1].n == 2 and bins[0].n == 1


def test_class_report_rows(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0), (2.0, 2.0), (2.0, 1.0)], "label double, prediction double")
    rep = {r.class_name: r for r in mt.class_report(df).collect()}
    assert set(rep) == {"entailment", "contradiction", "neutral", "accuracy", "macro avg", "weighted avg"}
    assert rep["entailment"].precision == pytest.approx(0.5) and rep["entailment"].recall == 1.0
    assert rep["accuracy"].f1 == pytest.approx(0.5) and rep["accuracy"].support == 4


def test_hot_group_is_split_into_ranges(spark):
    # One group holds nearly all distinct scores; its running sums must come from many ranges.
    data = [("hot", float(i), 1) for i in range(3000)] + [("cold", float(i), 1) for i in range(5)]
    df = spark.createDataFrame(data, "g string, x double, v long")
    from pairlab.operators.cumulative import assign_ranges

    ranged = assign_ranges(df, ["g"], "x", 50)
    sizes = [r["count"] for r in ranged.filter("g = 'hot'").groupBy("_range").count().collect()]
    assert len(sizes) >= 40 and max(sizes) <= 3000 / 20
    out = {r.x: r.cum_v for r in running_totals(df, ["g"], "x", ["v"], ranges=50).filter("g = 'hot'").collect()}
    assert all(out[float(i)] == 3000 - i for i in range(3000))


def test_curve_area_is_null_without_one_of_the_classes(spark):
    df = spark.createDataFrame([("a", 1, 0.5), ("a", 1, 0.7), ("b", 1, 0.9), ("b", 0, 0.1)], "g string, label int, score double")
    assert {r.g: r.area for r in cv.roc_area(df, ["g"]).collect()} == {"a": None, "b": 1.0}


def test_binned_auc_of_concentrated_scores(spark):
    # Ten scores hold nearly all rows, among many scores that occur once.
    many = spark.range(40_000).selectExpr("cast(id % 10 >= 5 as int) label", "(id % 10) / 10.0D + 0.05D score")
    few = spark.range(4000).selectExpr("cast(id % 2 as int) label", "id / 4000.0D score")
    df = many.union(few)
    exact, binned = cv.roc_auc(df).first().auc, cv.roc_auc_binned(df).first().auc
    assert abs(binned - exact) <= 0.01 * exact


def test_rows_without_a_prediction_count_for_no_error_metric(spark):
    rows = [(1.0, 1.0, 0.9), (0.0, 1.0, 0.6), (0.0, 0.0, 0.2), (1.0, None, 0.7)]
    df = spark.createDataFrame(rows, "label double, prediction double, score double")
    got = {r.metric: r.value for r in mt.nine_metrics(df).collect()}
    assert got["MSE"] == pytest.approx(1 / 3) and got["Accuracy"] == pytest.approx(2 / 3)
    assert got["R²"] == pytest.approx(1 - 1 / (2 / 3)) and got["AUC"] == 1.0


def test_report_of_unlabelled_scores_holds_distribution_histogram_and_importances(spark, sf0001):
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    rows = spark.createDataFrame([(float(i % 2), float(i % 2), float(i % 3)) for i in range(60)], "label double, a double, b double")
    inputs = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=5, maxDepth=2, seed=1).fit(inputs)
    report = ej.evaluation_report(spark, sf0001, forest, ["a", "b"]).filter("report like 'all.%'").collect()
    assert {r.report for r in report} == {"all.prediction_distribution", "all.score_histogram", "all.importances"}
    share = {r.item: r.value for r in report if r.report == "all.importances" and r.item.endswith("importance")}
    assert share["feature=a:importance"] > share["feature=b:importance"]
    predicted = sum(r.value for r in report if r.report == "all.prediction_distribution")
    assert predicted == sum(r.n for r in ej.prediction_distribution(spark, sf0001).collect())
