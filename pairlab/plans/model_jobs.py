"""The three classification recipes and their model jobs.

* Duplicate questions: keyed 30% training sample, hashed TF-IDF features,
  logistic regression tuned by 2-fold cross-validation.
* Three-way inference: keyed 25% training sample, mixed term, vocabulary and
  word-vector features; softmax regression and a random forest, the better
  on held-out rows kept.
* Binary inference: every labelled row, three text views, a random forest
  tuned by 5-fold cross-validation.

Features are always fitted on training rows only and applied unchanged to
every other split.  Reports (metrics, curves, importances) and exports are
written under the session's shared folder; each job returns its main
DataFrame.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlab.functions import labels as lb
from pairlab.operators import curves as cv
from pairlab.operators import metrics as mt
from pairlab.operators.evaluate import evaluate
from pairlab.operators.importances import top_importances
from pairlab.operators.sampling import assign_folds, keeps_everything, sample_capped, sample_fraction
from pairlab.plans import eval_jobs
from pairlab.plans import models as md
from pairlab.plans.pipelines import WORD_TASKS, duplicate_features, feature_names, nli2_features, nli3_features
from pairlab.plans.views import current_question_pairs, duplicate_labelled
from pairlab.session import job_dir
from pairlab.sources import writers as wr
from pairlab.sources.tables import load_table

DUPLICATE_GRID_NAMES = {"regParam": "reg_param", "elasticNetParam": "elastic_net_param", "threshold": "threshold"}
FOREST_GRID_NAMES = {"numTrees": "num_trees", "maxDepth": "max_depth"}


# --- training rows -------------------------------------------------------------------

def duplicate_training_rows(spark: SparkSession, tables: str, fraction: float | None = 0.3,
                            seed: int = 42) -> DataFrame:
    """Current question pairs in the keyed training sample, labelled 0 or 1."""
    pairs = current_question_pairs(spark, tables, ["question1", "question2", "is_duplicate"])
    return duplicate_labelled(sample_fraction(pairs, fraction, seed=seed, key="pair_id"))


def nli3_rows(spark: SparkSession, tables: str, fraction: float | None = 0.25,
              seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(training sample, held-out rest) of the three-way pairs, with the encoded label."""
    df = load_table(spark, tables, "nli_pairs").select("pair_id", "sentence1", "sentence2", "gold_label") \
        .withColumn("label", lb.encode_nli_label("gold_label"))
    if keeps_everything(fraction):
        return _spread(df, "pair_id"), df.limit(0)
    u = lb.keyed_unit(F.col("pair_id"), seed)
    return tuple(_spread(df.filter(part), "pair_id") for part in (u < F.lit(float(fraction)), u >= F.lit(float(fraction))))


def nli2_training_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every binary-inference row with a label."""
    df = load_table(spark, tables, "binary_nli_pairs").filter(F.col("label").isNotNull())
    return _spread(df.withColumn("label", F.col("label").cast("double")), "index")


def _spread(df: DataFrame, key: str, rows: int = 5_000) -> DataFrame:
    """``df`` in parts of about ``rows`` rows, at least one per core, in an order that only the key decides.

    Pairs are short but their features are not: a file that one task reads easily would give it far too many.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // rows)
    return df.repartition(parts, key).sortWithinPartitions(key)


# --- duplicate questions -------------------------------------------------------------

def fit_duplicate_model(spark: SparkSession, tables: str, fraction: float | None = 0.3, seed: int = 42,
                        center: bool = False, parallelism: int = 4) -> md.Tuned:
    """Fit duplicate features on the training sample and tune the logistic regression."""
    train = duplicate_training_rows(spark, tables, fraction, seed)
    lr = md.logistic_binary()
    return md.fit_tuned(spark, train, duplicate_features(center=center), lr, md.duplicate_grid(lr),
                        DUPLICATE_GRID_NAMES, key="pair_id", folds=2, seed=seed, parallelism=parallelism)


def _score_duplicates(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    return md.class_one_probability(model.transform(df).select(*keep, "prediction", "probability"))


def duplicate_detection(spark: SparkSession, tables: str) -> DataFrame:
    """Train the duplicate classifier, report training quality and predict every test pair.

    Writes the training report (AUC and outcome counts and metrics), ROC
    points of about 10,000 scored training rows, the grid results and a CSV
    of all test predictions.
    """
    out_dir = job_dir(spark, "duplicate_detection")
    tuned = fit_duplicate_model(spark, tables)
    classifier = tuned.model.stages[-1]
    scored = md.class_one_probability(classifier.transform(tuned.training).select(
        "pair_id", "label", "prediction", "probability")).withColumnRenamed("probability", "score")
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    report = _training_report(spark, scored)
    report.write.mode("errorifexists").parquet(f"{out_dir}/training_report")
    cv.roc_curve(sample_capped(scored, n=10000, key="pair_id"), []).write.mode("errorifexists").parquet(f"{out_dir}/roc")
    tuned.grid.write.mode("errorifexists").parquet(f"{out_dir}/grid")
    scored.unpersist()
    test = load_table(spark, tables, "question_pairs_test").select("test_id", "question1", "question2")
    preds = wr.stored(_score_duplicates(tuned.model, test, ["test_id", "question1", "question2"]), f"{out_dir}/predictions")
    wr.write_csv(preds, f"{out_dir}/predictions_csv")
    return preds


def _training_report(spark: SparkSession, scored: DataFrame) -> DataFrame:
    """AUC, TP, TN, FP, FN, accuracy, precision, recall and F1 as (metric, value) rows.

    Each part is a single aggregate row, read back and restacked.
    """
    row = {**mt.binary_counts(scored).first().asDict(), **mt.binary_metrics(scored).first().asDict(),
           **cv.roc_auc(scored).first().asDict()}
    names = ["auc", "tp", "tn", "fp", "fn", "accuracy", "precision", "recall", "f1"]
    return spark.createDataFrame([(n, None if row[n] is None else float(row[n])) for n in names],
                                 "metric string, value double")


def tune_duplicate_logistic(spark: SparkSession, tables: str) -> DataFrame:
    """Mean 2-fold ROC AUC of each of the four logistic-regression settings."""
    return fit_duplicate_model(spark, tables).grid


def tune_duplicate_per_fold(spark: SparkSession, tables: str) -> DataFrame:
    """ROC AUC of each logistic-regression setting on each of two folds, its features fitted on the other fold.

    Writes the best setting by mean AUC and the pipeline refitted with it on all training rows.
    """
    out_dir = job_dir(spark, "tune_duplicate_per_fold")
    train = wr.stored(duplicate_training_rows(spark, tables), f"{out_dir}/training_rows")
    lr = md.logistic_binary()
    tuned, report = md.fit_tuned_per_fold(spark, train, duplicate_features(), lr, md.duplicate_grid(lr), DUPLICATE_GRID_NAMES,
                                          key="pair_id", folds=2)
    _settings(spark, tuned.best).write.parquet(f"{out_dir}/best_params")
    tuned.model.write().save(f"{out_dir}/model")
    return wr.stored(report.select("reg_param", "elastic_net_param", "fold", "held_out_rows", "auc"), f"{out_dir}/folds")


def find_label_errors(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    """Each question pair's label beside the opinion of a model that never saw the pair, and whether to relabel it.

    Two models are fitted, features included, each on one half of the pairs, and each judges the other half.
    A label is suspect if the model is on the other side of one half, and at least as sure as it is on average
    of pairs that do carry the other label.  Without pairs in one half, the other has no probability.
    """
    out_dir = job_dir(spark, "label_errors")
    pairs = duplicate_labelled(current_question_pairs(spark, tables, ["question1", "question2", "is_duplicate"]))
    halves = wr.stored(assign_folds(pairs.drop("is_duplicate"), "pair_id", 2, seed, fold_col="fold"), f"{out_dir}/pairs")
    for fold in (0, 1):
        known, judged = halves.filter(F.col("fold") != fold), halves.filter(F.col("fold") == fold)
        if known.isEmpty():
            scored = judged.withColumn("probability", F.lit(None).cast("double"))
        else:
            features, assembled = md.fit_features(spark, known, duplicate_features(), ["label"])
            model = PipelineModel(stages=[*features.stages, md.logistic_binary().fit(assembled)])
            scored = md.class_one_probability(model.transform(judged).select("pair_id", "label", "fold", "probability"))
        scored.select("pair_id", "label", F.col("fold").cast("int"), "probability").write.mode("append").parquet(f"{out_dir}/judged")
    judged = spark.read.parquet(f"{out_dir}/judged")
    usual = {r["label"]: r["mean"] for r in judged.groupBy("label").agg(F.avg("probability").alias("mean")).collect()}
    p, never = F.col("probability"), F.lit(False)
    missed = (p > 0.5) & (p >= usual[1.0]) if usual.get(1.0) is not None else never
    wrong = (p < 0.5) & (p <= usual[0.0]) if usual.get(0.0) is not None else never
    suspect = F.coalesce(F.when(F.col("label") == 0, missed).otherwise(wrong), never)
    return judged.withColumn("suspect", suspect)


def _settings(spark: SparkSession, best: dict) -> DataFrame:
    return spark.createDataFrame([(k, float(v)) for k, v in best.items()], "param string, value double")


def best_hyperparameters(spark: SparkSession, tables: str) -> DataFrame:
    """The winning setting of the duplicate model's grid search as (param, value) rows."""
    best = fit_duplicate_model(spark, tables).best
    rows = [(p, float(best[p])) for p in ("regParam", "elasticNetParam", "threshold")]
    return spark.createDataFrame(rows, "param string, value double")


def score_question_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Fit, save and reload the duplicate model, then score every test pair with the reloaded one."""
    tuned = fit_duplicate_model(spark, tables)
    path = job_dir(spark, "duplicate_model")
    tuned.model.write().save(path)
    loaded = PipelineModel.load(path)
    test = load_table(spark, tables, "question_pairs_test").select("test_id", "question1", "question2")
    return loaded.transform(test).select("test_id", "prediction", vector_to_array("probability").alias("probability"))


def train_duplicate_logistic(spark: SparkSession, tables: str, reg: float = 0.01, l1_ratio: float = 0.0) -> DataFrame:
    """Fit one elastic-net logistic regression on the training sample's duplicate features.

    Returns (item, value) rows describing the fit: training rows, feature
    width, iterations, non-zero coefficients, intercept and training AUC.
    """
    train = duplicate_training_rows(spark, tables)
    _, assembled = md.fit_features(spark, train, duplicate_features(), ["label"])
    model = md.logistic_binary(reg, l1_ratio).fit(assembled)
    summary = model.summary
    items = [("training_rows", float(assembled.count())),
             ("features", float(model.numFeatures)), ("iterations", float(summary.totalIterations)),
             ("nonzero_coefficients", float(model.coefficients.numNonzeros())),
             ("intercept", float(model.intercept)), ("training_auc", float(summary.areaUnderROC)),
             ("training_accuracy", float(summary.accuracy))]
    return spark.createDataFrame(items, "item string, value double")


# --- three-way inference ---------------------------------------------------------------

def _fit_nli3_candidates(spark: SparkSession, tables: str, seed: int = 42, word_partitions: int = WORD_TASKS):
    train, held = nli3_rows(spark, tables, seed=seed)
    features, assembled = md.fit_features(spark, train, nli3_features(seed=seed, word_partitions=word_partitions),
                                         ["pair_id", "label"])
    softmax = md.logistic_multinomial().fit(assembled)
    forest = md.random_forest(seed=seed).fit(assembled)
    return train, held, features, {"nli_softmax": softmax, "nli_forest": forest}


def nli_three_way(spark: SparkSession, tables: str, word_partitions: int = WORD_TASKS) -> DataFrame:
    """Train softmax and forest three-way classifiers, keep the better on held-out rows, predict the test pairs.

    Writes the candidates' held-out accuracies, the chosen model's weighted
    metrics, confusion matrix and class report, and a CSV of all test
    predictions with class names.  ``word_partitions`` tasks train the word vectors.
    """
    out_dir = job_dir(spark, "nli_three_way")
    _, held, features, candidates = _fit_nli3_candidates(spark, tables, word_partitions=word_partitions)
    held_feat = features.transform(held).select("pair_id", "label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    softmax, forest = (m.transform(held_feat).select(F.lit(name).alias("model"), "pair_id", "label", "prediction")
                       for name, m in candidates.items())
    scored = wr.stored(softmax.union(forest), f"{out_dir}/held_out_predictions")
    held_feat.unpersist()
    selection = wr.stored(mt.select_model(scored, preferred="nli_forest").drop("rows"), f"{out_dir}/selection")
    winner = selection.filter("chosen").first()
    chosen = winner["model"] if winner else "nli_forest"
    best = scored.filter(F.col("model") == chosen)
    mt.weighted_metrics(best).write.mode("errorifexists").parquet(f"{out_dir}/weighted_metrics")
    mt.confusion_matrix(best).write.mode("errorifexists").parquet(f"{out_dir}/confusion_matrix")
    mt.class_report(best).write.mode("errorifexists").parquet(f"{out_dir}/class_report")
    model = PipelineModel(stages=[*features.stages, candidates[chosen]])
    test = load_table(spark, tables, "nli_pairs_test").select("index", "sentence1", "sentence2")
    preds = wr.stored(model.transform(test).select(
        "index", "sentence1", "sentence2", "prediction", lb.decode_nli_label("prediction").alias("predicted_label"),
        vector_to_array("probability").alias("probability")), f"{out_dir}/predictions")
    wr.write_predictions(preds, f"{out_dir}/predictions_csv")
    return preds


def _nli3_fit_summary(spark: SparkSession, name: str, model, held_accuracy: float, train_rows: int) -> DataFrame:
    items = [("training_rows", float(train_rows)), ("features", float(model.numFeatures)),
             ("classes", float(model.numClasses)), ("held_out_accuracy", held_accuracy)]
    if name == "nli_forest":
        items += [("trees", float(model.getNumTrees)), ("nodes", float(model.totalNumNodes))]
    else:
        items += [("iterations", float(model.summary.totalIterations))]
    return spark.createDataFrame(items, "item string, value double")


def _train_nli3(spark: SparkSession, tables: str, name: str) -> DataFrame:
    train, held = nli3_rows(spark, tables)
    features, assembled = md.fit_features(spark, train, nli3_features(), ["label"])
    est = md.random_forest() if name == "nli_forest" else md.logistic_multinomial()
    model = est.fit(assembled)
    acc = md.accuracy(model.transform(features.transform(held)).select("label", "prediction"))
    return _nli3_fit_summary(spark, name, model, acc, assembled.count())


def train_nli_softmax(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the three-class softmax regression (reg 0.01, elastic-net 0.1, 150 iterations) and describe it."""
    return _train_nli3(spark, tables, "nli_softmax")


def train_nli_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the 50-tree, depth-10 three-way random forest (seed 42) and describe it."""
    return _train_nli3(spark, tables, "nli_forest")


def nli_one_sentence_check(spark: SparkSession, tables: str) -> DataFrame:
    """How well three-way labels can be guessed from one sentence alone: held-out accuracy per kind of input.

    Pairs whose labels one sentence gives away teach a model little about inference.  The same softmax regression
    is trained on the premise, on the hypothesis and on both, and compared with always giving the most frequent
    label.  Every feature is fitted by itself, so those of one sentence are cut out of the features of both.
    As few tasks as the rows allow train the word vectors, on rows that only their keys put in place, so that a change to
    one sentence does not shift what the other gives.
    """
    out_dir = job_dir(spark, "one_sentence_check")
    train, held = nli3_rows(spark, tables, fraction=0.8)
    features, assembled = md.fit_features(spark, train, nli3_features(word_partitions=1), ["label"])
    held = wr.stored(features.transform(held).select("label", "features"), f"{out_dir}/held_out_features")
    names = feature_names(features)
    of = lambda view, length: [i for i, n in enumerate(names) if n.removeprefix("tfidf:").startswith(f"{view}:") or n == length]
    inputs = {"premise": of("sentence1", "len_a"), "hypothesis": of("sentence2", "len_b"), "both": list(range(len(names)))}
    usual = assembled.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    shares = {"majority": held.agg(F.avg((F.col("label") == usual).cast("double"))).first()[0]}
    for name, kept in inputs.items():
        cut = VectorSlicer(inputCol="features", outputCol="kept", indices=kept)
        model = md.logistic_multinomial().setFeaturesCol("kept").fit(cut.transform(assembled))
        said = model.transform(cut.transform(held))
        shares[name] = said.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    rows, least = held.count(), shares["majority"]
    return spark.createDataFrame([(name, rows, shares[name], None if least is None else shares[name] - least)
                                  for name in (*inputs, "majority")],
                                 "inputs string, held_out_rows long, accuracy double, gain double")


# --- binary inference ---------------------------------------------------------------------

def fit_nli2_model(spark: SparkSession, tables: str, seed: int = 42, parallelism: int = 4,
                   word_partitions: int = WORD_TASKS) -> md.Tuned:
    """Fit the three-view features on all labelled rows and tune the forest by 5-fold AUC."""
    train = nli2_training_rows(spark, tables)
    rf = md.random_forest(seed=seed)
    return md.fit_tuned(spark, train, nli2_features(seed=seed, word_partitions=word_partitions), rf,
                        md.forest_grid(rf), FOREST_GRID_NAMES, key="index", folds=5, seed=seed, parallelism=parallelism)


def tune_nli_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Mean 5-fold ROC AUC of each (trees, depth) setting of the binary-inference forest."""
    grid = fit_nli2_model(spark, tables).grid
    return grid.select(F.col("num_trees").cast("int"), F.col("max_depth").cast("int"), "mean_auc")


def top_feature_importances(spark: SparkSession, tables: str, k: int = 15) -> DataFrame:
    """The ``k`` most important named features of the tuned binary-inference forest."""
    tuned = fit_nli2_model(spark, tables)
    return _importances(spark, tuned, k)


def _importances(spark: SparkSession, tuned: md.Tuned, k: int) -> DataFrame:
    names = feature_names(tuned.features)
    rows = top_importances(tuned.model.stages[-1], names, k)
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def nli_binary(spark: SparkSession, tables: str, word_partitions: int = WORD_TASKS) -> DataFrame:
    """Tune the binary-inference forest, report on train and labelled test rows, predict every test pair.

    Writes the best parameters, the top 15 named importances, the nine-metric
    summary for train and labelled test rows (CSV), and the prediction
    distribution and score histogram of the test rows.  ``word_partitions``
    tasks train the word vectors.
    """
    out_dir = job_dir(spark, "nli_binary")
    tuned = fit_nli2_model(spark, tables, word_partitions=word_partitions)
    _settings(spark, tuned.best).write.mode("errorifexists").parquet(f"{out_dir}/best_params")
    _importances(spark, tuned, 15).write.mode("errorifexists").parquet(f"{out_dir}/top_features")
    train = nli2_training_rows(spark, tables).select("index", "sentence1", "sentence2", "label")
    test = load_table(spark, tables, "binary_nli_pairs_test").select(
        "index", "sentence1", "sentence2", F.col("label").cast("double").alias("label"))
    both = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    scored = md.class_one_probability(tuned.model.transform(both).select("index", "split", "label", "prediction",
                                                                            "probability"))
    scored = wr.stored(scored.withColumnRenamed("probability", "score"), f"{out_dir}/scored")
    summary = mt.metrics_summary(scored.filter(F.col("label").isNotNull()), "split",
                                 split_names={"train": "Training", "test": "Test"})
    wr.write_metrics(summary.select(F.col("metric").alias("Metric"), "Training", "Test", "metric_order"),
                     f"{out_dir}/metrics_csv")
    test_scored = scored.filter(F.col("split") == "test")
    mt.prediction_distribution(test_scored).write.mode("errorifexists").parquet(f"{out_dir}/prediction_distribution")
    mt.score_histogram(test_scored, [], "score").write.mode("errorifexists").parquet(f"{out_dir}/score_histogram")
    return test_scored.select("index", "prediction", F.col("score").alias("probability"))


def report_unlabelled_nli(spark: SparkSession, tables: str) -> DataFrame:
    """What the binary-inference forest says about unlabelled pairs: classes, score histogram, top features.

    Columns section, item, lo, hi (the bounds of a histogram bin) and value.  Labels of the scored
    table are never read.
    """
    tuned = fit_nli2_model(spark, tables)
    test = load_table(spark, tables, "binary_nli_pairs_test").select("index", "sentence1", "sentence2")
    scored = md.class_one_probability(tuned.model.transform(test).select("index", "prediction", "probability"))
    scored = wr.stored(scored.withColumnRenamed("probability", "score"), f"{job_dir(spark, 'report_unlabelled_nli')}/scored")
    tables_of = evaluate(scored, forest=tuned.model.stages[-1], features=feature_names(tuned.features))
    none = F.lit(None).cast("double")
    part = lambda name, section, item, lo, hi, value: tables_of[name].select(
        F.lit(section).alias("section"), F.col(item).cast("string").alias("item"), lo.alias("lo"), hi.alias("hi"),
        F.col(value).cast("double").alias("value"))
    classes = tables_of["prediction_distribution"].withColumn("prediction", F.col("prediction").cast("int"))
    tables_of["prediction_distribution"] = classes
    return (part("prediction_distribution", "prediction", "prediction", none, none, "n")
            .union(part("score_histogram", "histogram", "bin", F.col("lo"), F.col("hi"), "n"))
            .union(part("importances", "importance", "feature", none, none, "importance")))


def evaluation_report(spark: SparkSession, tables: str) -> DataFrame:
    """The whole evaluation of the stored predictions, with the importances of a three-way forest fitted for it.

    See :func:`pairlab.plans.eval_jobs.evaluation_report`.
    """
    train, _ = nli3_rows(spark, tables)
    features, assembled = md.fit_features(spark, train, nli3_features(), ["label"])
    return eval_jobs.evaluation_report(spark, tables, md.random_forest().fit(assembled), feature_names(features))


# --- feature matrix ----------------------------------------------------------------------------

def duplicate_feature_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """The 4,004-wide duplicate features, fitted on training pairs, of every test pair.

    Vectors are returned sparse: the non-zero (index, value) entries in
    index order, with the vector width.
    """
    features, _ = md.fit_features(spark, duplicate_training_rows(spark, tables), duplicate_features(), ["pair_id"])
    test = load_table(spark, tables, "question_pairs_test").select("test_id", "question1", "question2")
    vectors = features.transform(test).select("test_id", "features")
    return vectors.select("test_id", *sparse_entries("features"))


def sparse_entries(vector: str) -> tuple[Column, Column]:
    """``width`` and the non-zero ``entries`` (index, value) of an ML vector, without writing out its zeros."""
    v = F.unwrap_udt(vector)
    entry = lambda index, value: F.struct(index.alias("index"), value.alias("value"))
    stored = F.when(v["indices"].isNotNull(), F.zip_with(v["indices"], v["values"], entry)).otherwise(
        F.transform(v["values"], lambda value, i: entry(i, value)))
    return F.coalesce(v["size"], F.size(v["values"])).alias("width"), F.filter(stored, lambda e: e["value"] != 0).alias("entries")
