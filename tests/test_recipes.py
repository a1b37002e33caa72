"""The training recipes and exports: what they return, what they write, and quality on held-out rows."""

from __future__ import annotations

import os
from urllib.parse import unquote, urlparse

from pyspark.sql import functions as F

from pairlab.plans import data_jobs, model_jobs
from pairlab.sources.writers import read_csv


def folder_of(df) -> str:
    """The folder beside the result, where the job wrote its other files."""
    return os.path.dirname(os.path.dirname(unquote(urlparse(df.inputFiles()[0]).path)))


def test_three_way_recipe(spark, sf001):
    out = model_jobs.nli_three_way(spark, sf001, word_partitions=2)
    test = spark.read.parquet(os.path.join(sf001, "nli_pairs_test.parquet"))
    assert out.count() == test.count() == out.select("index").distinct().count()
    written = folder_of(out)
    assert read_csv(spark, f"{written}/predictions_csv").count() == test.count()
    picked = spark.read.parquet(f"{written}/selection").collect()
    best = max(r.accuracy for r in picked)
    assert len(picked) == 2 and [r.accuracy for r in picked if r.chosen] == [best]
    held = spark.read.parquet(f"{written}/held_out_predictions").filter("model = 'nli_forest'")
    assert best > max(r["count"] for r in held.groupBy("label").count().collect()) / held.count()
    assert spark.read.parquet(f"{written}/confusion_matrix").agg(F.sum("n")).first()[0] == held.count()


def test_duplicate_recipe(spark, sf001):
    out = model_jobs.duplicate_detection(spark, sf001)
    test = spark.read.parquet(os.path.join(sf001, "question_pairs_test.parquet"))
    assert out.columns == ["test_id", "question1", "question2", "prediction", "probability"]
    assert out.count() == test.count() == out.select("test_id").distinct().count()
    assert out.filter("prediction <> cast(probability > 0.5 as double)").count() == 0
    written = folder_of(out)
    assert read_csv(spark, f"{written}/predictions_csv").count() == test.count()
    report = {r.metric: r.value for r in spark.read.parquet(f"{written}/training_report").collect()}
    rows = model_jobs.duplicate_training_rows(spark, sf001).count()
    assert report["tp"] + report["tn"] + report["fp"] + report["fn"] == rows
    assert report["accuracy"] == (report["tp"] + report["tn"]) / rows and report["auc"] > 0.5
    curve = sorted((r.fpr, r.tpr) for r in spark.read.parquet(f"{written}/roc").collect())
    assert curve[0] == (0, 0) and curve[-1] == (1, 1) and [t for _, t in curve] == sorted(t for _, t in curve)
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(curve, curve[1:]))
    assert abs(area - report["auc"]) < 0.02


def test_features_fitted_per_fold(spark, sf001):
    out = model_jobs.tune_duplicate_per_fold(spark, sf001)
    rows = out.collect()
    assert out.columns == ["reg_param", "elastic_net_param", "fold", "held_out_rows", "auc"]
    assert {(r.reg_param, r.elastic_net_param, r.fold) for r in rows} == {
        (reg, net, fold) for reg in (0.01, 0.1) for net in (0.0, 1.0) for fold in (0, 1)} and len(rows) == 8
    assert all(0 <= r.auc <= 1 for r in rows)
    held = {r.fold: r.held_out_rows for r in rows}
    assert all(r.held_out_rows == held[r.fold] for r in rows)
    assert sum(held.values()) == model_jobs.duplicate_training_rows(spark, sf001).count()
    mean = lambda reg, net: sum(r.auc for r in rows if (r.reg_param, r.elastic_net_param) == (reg, net)) / 2
    best = {r.param: r.value for r in spark.read.parquet(f"{folder_of(out)}/best_params").collect()}
    assert mean(best["regParam"], best["elasticNetParam"]) == max(mean(r.reg_param, r.elastic_net_param) for r in rows)
    assert os.path.exists(f"{folder_of(out)}/model/metadata")


def test_unlabelled_report(spark, sf0001):
    rows = model_jobs.report_unlabelled_nli(spark, sf0001).collect()
    part = lambda name: [r for r in rows if r.section == name]
    n = spark.read.parquet(os.path.join(sf0001, "binary_nli_pairs_test.parquet")).count()
    assert {r.item for r in part("prediction")} <= {"0", "1"} and sum(r.value for r in part("prediction")) == n
    bins = sorted(part("histogram"), key=lambda r: int(r.item))
    assert len(bins) == 10 and sum(r.value for r in bins) == n
    assert all(a.hi == b.lo for a, b in zip(bins, bins[1:]))
    assert 0 < len(part("importance")) <= 15 and all(0 <= r.value <= 1 and r.lo is None for r in part("importance"))


def test_binary_recipe(spark, sf0001):
    out = model_jobs.nli_binary(spark, sf0001)
    assert out.columns == ["index", "prediction", "probability"]
    test = spark.read.parquet(os.path.join(sf0001, "binary_nli_pairs_test.parquet"))
    assert out.count() == test.count()
    assert out.filter("probability < 0 or probability > 1 or probability is null").count() == 0
    metrics = read_csv(spark, f"{folder_of(out)}/metrics_csv")
    assert metrics.columns == ["Metric", "Training", "Test"]
    assert [r.Metric for r in metrics.collect()] == ["MSE", "RMSE", "MAE", "R²", "AUC", "Accuracy", "Precision",
                                                     "Recall", "F1"]


def test_exports_are_computed_once(spark, sf0001):
    for job in (data_jobs.export_duplicate_predictions, data_jobs.export_nli_predictions, data_jobs.write_metrics_csv):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan
