"""Model invariants: held-out accuracy, probabilities, save and reload, row independence."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from pairlab.functions.labels import keyed_unit
from pairlab.plans import model_jobs as mj
from pairlab.plans import models as md
from pairlab.plans.pipelines import duplicate_features, feature_names, nli3_features
from pairlab.plans.stages import PairTextFeatures


@pytest.fixture(scope="module")
def duplicate_model(spark, sf001):
    return mj.fit_duplicate_model(spark, sf001)


def test_duplicate_grid_and_winner(spark, duplicate_model):
    grid = duplicate_model.grid.collect()
    assert len(grid) == 4 and all(0.0 <= r.mean_auc <= 1.0 for r in grid)
    best = max(grid, key=lambda r: r.mean_auc)
    assert (duplicate_model.best["regParam"], duplicate_model.best["elasticNetParam"]) == \
        (best.reg_param, best.elastic_net_param)
    assert duplicate_model.best["threshold"] == 0.5


def test_duplicate_beats_majority_on_held_out_pairs(spark, sf001, duplicate_model):
    pairs = mj.current_question_pairs(spark, sf001, ["question1", "question2", "is_duplicate"])
    held = mj.duplicate_labelled(pairs.filter(keyed_unit("pair_id", 42) >= 0.3))
    scored = duplicate_model.model.transform(held).select("label", "prediction")
    acc = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    majority = held.agg(F.avg("label")).first()[0]
    assert acc > max(majority, 1 - majority)


def test_duplicate_probabilities_and_threshold(spark, sf001, duplicate_model):
    test = spark.read.parquet(os.path.join(sf001, "question_pairs_test.parquet"))
    out = duplicate_model.model.transform(test).select("prediction", vector_to_array("probability").alias("p"))
    for r in out.collect():
        assert abs(sum(r.p) - 1.0) < 1e-9 and 0 <= r.p[1] <= 1
        assert (r.prediction == 1.0) == (r.p[1] > 0.5)


def test_saved_model_predicts_the_same_and_rows_are_independent(spark, sf001, duplicate_model):
    path = os.path.join(tempfile.mkdtemp(), "model")
    duplicate_model.model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    test = spark.read.parquet(os.path.join(sf001, "question_pairs_test.parquet")).select("test_id", "question1",
                                                                                         "question2")
    a = {r.test_id: r.p for r in duplicate_model.model.transform(test)
         .select("test_id", vector_to_array("probability").alias("p")).collect()}
    b = {r.test_id: r.p for r in loaded.transform(test).select("test_id", vector_to_array("probability").alias("p"))
         .collect()}
    assert a == b
    few = {r.test_id: r.p for r in loaded.transform(test.limit(7))
           .select("test_id", vector_to_array("probability").alias("p")).collect()}
    assert all(a[k] == v for k, v in few.items())


def test_duplicate_feature_width(spark, sf001):
    train = mj.duplicate_training_rows(spark, sf001)
    model = duplicate_features().fit(train)
    names = feature_names(model)
    assert len(names) == 4004 and names[-4:] == ["len_a", "len_b", "length_diff", "overlap"]


def test_nli3_features_are_named_and_bounded(spark, sf0001):
    train, _ = mj.nli3_rows(spark, sf0001)
    model = nli3_features().fit(train)
    names = feature_names(model)
    assert len(names) <= 1507 and names[-7:] == ["len_a", "len_b", "length_diff", "length_ratio", "overlap",
                                                 "dice", "edit_distance"]
    assert not any(n.startswith("Feature") for n in names)


def test_forest_importances_are_named(spark, sf0001):
    top = mj.top_feature_importances(spark, sf0001).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all(0 <= r.importance <= 1 for r in top)
    assert all(a.importance >= b.importance for a, b in zip(top, top[1:]))
    scalars = {"length_diff", "length_ratio", "overlap", "jaccard", "neg_a", "neg_b", "mismatch"}
    assert all(":" in r.feature or r.feature in scalars for r in top)


def test_vector_entries_skip_zeros(spark):
    """Sparse vectors are read as they are stored, however wide they are; dense ones give the same entries."""
    rows = [(1, Vectors.sparse(2_000_000_000, [3, 5, 1_999_999_999], [1.5, 0.0, 2.0])), (2, Vectors.dense([0.0, 4.0, 0.0])), (3, Vectors.sparse(4, [], []))]
    found = spark.createDataFrame(rows, ["id", "v"]).select("id", *mj.sparse_entries("v")).orderBy("id").collect()
    assert [(r.width, [tuple(e) for e in r.entries]) for r in found] == [
        (2_000_000_000, [(3, 1.5), (1_999_999_999, 2.0)]), (3, [(1, 4.0)]), (4, [])]


def test_word_vectors_take_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(md, "WORD_ROWS", 10)
    rows = spark.createDataFrame([(i, "small green boat", "large red boat") for i in range(40)], ["id", "sentence1", "sentence2"])
    words = Word2Vec(inputCol="filtered_a", outputCol="w2v_a", vectorSize=4, minCount=1, seed=1, numPartitions=1)
    stages = [PairTextFeatures(recipe="nli3", textA="sentence1", textB="sentence2"), words,
              VectorAssembler(inputCols=["w2v_a"], outputCol="features")]
    fitted, _ = md.fit_features(spark, rows, Pipeline(stages=stages), ["id"])
    assert fitted.stages[1].getNumPartitions() == 4 and words.getNumPartitions() == 1
