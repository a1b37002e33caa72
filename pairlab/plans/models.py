"""Training, tuning, selection and scoring of the pair classifiers.

Features are fitted once on the training rows (see :mod:`pairlab.plans.
pipelines`), the assembled training vectors are persisted, and only the
classifier is fitted per fold and grid setting.  Folds are keyed (a hash of
the row key and seed), so tuning is reproducible whatever the partitioning.
The best setting is refitted on all training rows and joined to the feature
model into one ``PipelineModel`` that can be saved and reloaded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlab.operators import forest as fo
from pairlab.operators.curves import roc_auc
from pairlab.operators.sampling import assign_folds

# Rows from which one task trains word vectors; more rows take more tasks, not longer ones.
WORD_ROWS = 25_000


@dataclass
class Tuned:
    """A tuned model: the full scoring pipeline, the grid results and the winner."""

    model: PipelineModel
    grid: DataFrame
    best: dict
    features: PipelineModel
    training: DataFrame | None = None


def logistic_binary(reg: float = 0.01, l1_ratio: float = 0.0, threshold: float = 0.5,
                    max_iter: int = 100) -> LogisticRegression:
    """Elastic-net binary logistic regression."""
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=l1_ratio,
                              threshold=threshold, maxIter=max_iter)


def logistic_multinomial(reg: float = 0.01, l1_ratio: float = 0.1, max_iter: int = 150) -> LogisticRegression:
    """Softmax regression over the classes of the label."""
    return LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", regParam=reg,
                              elasticNetParam=l1_ratio, maxIter=max_iter)


def random_forest(trees: int = 50, depth: int = 10, seed: int = 42) -> RandomForestClassifier:
    """Gini random forest, binary or multiclass."""
    return RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth,
                                  seed=seed)


@dataclass
class CrossValidation:
    """Grid results of :func:`cross_validate`: settings, mean fold AUCs and the refitted best model."""

    param_maps: list
    avgMetrics: list
    bestModel: object

    def getEstimatorParamMaps(self) -> list:
        return self.param_maps


def cross_validate(train: DataFrame, estimator, grid: list, key: str, folds: int, seed: int = 42,
                   parallelism: int = 4) -> CrossValidation:
    """Grid search on mean held-out-fold ROC AUC (class-1 probability), then a refit on all rows.

    Folds are keyed by ``key`` and ``seed``.  ``train`` should be a table
    read from storage rather than a cached DataFrame: each fit then caches
    its own compact training blocks, which iterative solvers read much
    faster.  Fits of different settings and folds run ``parallelism`` at a
    time.  Ties between settings go to the earlier setting of the grid.
    The forests of all folds grow together, and smaller ones are cut out of
    the largest.
    """
    from concurrent.futures import ThreadPoolExecutor

    with_folds = assign_folds(train, key, folds, seed, fold_col="_fold")
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability",
                                              metricName="areaUnderROC", numBins=0)

    if isinstance(estimator, RandomForestClassifier):
        return _cross_validate_forests(with_folds, estimator, grid, folds)

    def fold_auc(task):
        i, j = task
        fit_rows = with_folds.filter(F.col("_fold") != i).drop("_fold")
        held = with_folds.filter(F.col("_fold") == i).drop("_fold")
        model = estimator.copy(grid[j]).fit(fit_rows)
        return j, evaluator.evaluate(model.transform(held))

    tasks = [(i, j) for i in range(folds) for j in range(len(grid))]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(fold_auc, tasks))
    sums = [0.0] * len(grid)
    for j, auc in results:
        sums[j] += auc
    means = [v / folds for v in sums]
    best = max(range(len(grid)), key=lambda j: (means[j], -j))
    best_model = estimator.copy(grid[best]).fit(train)
    return CrossValidation(grid, means, best_model)


def _cross_validate_forests(with_folds: DataFrame, estimator: RandomForestClassifier, grid: list, folds: int) -> CrossValidation:
    """The forests of all folds and of all rows, grown together; a fold that lacks a class counts as AUC 0."""
    settings = [estimator.copy(g) for g in grid]
    sizes = [(s.getNumTrees(), s.getMaxDepth()) for s in settings]
    trees, depth = (max(s) for s in zip(*sizes))
    data = fo.ranged(with_folds, trees, estimator.getSeed(), fold="_fold")
    forests = fo.grow(data, trees, depth, estimator.getSeed(), folds)
    found = roc_auc(fo.held_out_scores(data, forests, sizes), ["fold", "setting"]).collect()
    means = [sum(r["auc"] or 0.0 for r in found if r["setting"] == j) / folds for j in range(len(grid))]
    best = max(range(len(grid)), key=lambda j: (means[j], -j))
    return CrossValidation(grid, means, fo.as_model(data, forests[-1], settings[best]))


def grid_table(spark: SparkSession, cv_model, names: dict) -> DataFrame:
    """One row per grid setting with its parameters (renamed by ``names``) and mean_auc."""
    rows = []
    for pm, metric in zip(cv_model.getEstimatorParamMaps(), cv_model.avgMetrics):
        row = {names[p.name]: v for p, v in pm.items() if p.name in names}
        row["mean_auc"] = float(metric)
        rows.append(row)
    return spark.createDataFrame(rows).select(*names.values(), "mean_auc")


def best_setting(cv_model, names) -> dict:
    """The winning setting's parameters."""
    metrics = list(cv_model.avgMetrics)
    best = cv_model.getEstimatorParamMaps()[metrics.index(max(metrics))]
    return {p.name: v for p, v in best.items() if p.name in names}


def fit_features(spark: SparkSession, train: DataFrame, features, columns) -> tuple[PipelineModel, DataFrame]:
    """Fit ``features`` on ``train`` and return the model and its training vectors as a written table.

    The first stage (the cleaning, token and pair-scalar columns) is applied
    once and its output persisted, so each later estimator stage (IDF,
    vocabularies, word vectors, scaler) reads prepared tokens instead of
    cleaning the raw text again.  The assembled vectors are written once to
    the session's shared folder, which cuts the lineage back to the raw
    tables before the model fits, and read back.  Word vectors are trained by
    one task per ``WORD_ROWS`` rows if these are more than the stage asks for.
    """
    from pyspark.ml import Pipeline

    from pairlab.session import job_dir

    stages = features.getStages()
    text_stage, rest = stages[0], stages[1:]
    prepared = text_stage.transform(train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tasks = prepared.count() // WORD_ROWS
        rest = [s.copy({s.numPartitions: tasks}) if isinstance(s, Word2Vec) and s.getNumPartitions() < tasks else s for s in rest]
        rest_model = Pipeline(stages=rest).fit(prepared)
        feature_model = PipelineModel(stages=[text_stage, *rest_model.stages])
        path = job_dir(spark, "training_features")
        rest_model.transform(prepared).select(*columns, "features").write.mode("errorifexists").parquet(path)
    finally:
        prepared.unpersist()
    return feature_model, spark.read.parquet(path)


def fit_tuned(spark: SparkSession, train: DataFrame, features, estimator, grid: list, names: dict, key: str,
              folds: int, seed: int = 42, parallelism: int = 4) -> Tuned:
    """Fit features on ``train``, cross-validate the classifier and refit the best.

    Features come from :func:`fit_features`; only the classifier is fitted
    per fold and setting.
    """
    feature_model, assembled = fit_features(spark, train, features, [key, "label"])
    cv_model = cross_validate(assembled, estimator, grid, key, folds, seed, parallelism)
    table = grid_table(spark, cv_model, names)
    best = best_setting(cv_model, names)
    full = PipelineModel(stages=[*feature_model.stages, cv_model.bestModel])
    return Tuned(full, table, best, feature_model, assembled)


def fit_tuned_per_fold(spark: SparkSession, train: DataFrame, features, estimator, grid: list, names: dict, key: str,
                       folds: int, seed: int = 42, parallelism: int = 4) -> tuple[Tuned, DataFrame]:
    """Cross-validate with features fitted anew in each fold, then refit features and the best setting on all rows.

    Nothing that is fitted ever sees the rows it is judged by.  Also returns one row per setting and
    fold with ``fold``, ``held_out_rows`` and ``auc`` (NULL if the held-out rows lack a class).
    ``grid`` of the tuned model has the mean over the folds that have one.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pairlab.session import job_dir

    with_folds = assign_folds(train, key, folds, seed, fold_col="_fold")
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability",
                                              metricName="areaUnderROC", numBins=0)
    results = []
    for fold in range(folds):
        fitted, assembled = fit_features(spark, with_folds.filter(F.col("_fold") != fold).drop("_fold"), features, ["label"])
        path = job_dir(spark, "held_out_features")
        fitted.transform(with_folds.filter(F.col("_fold") == fold)).select("label", "features").write.parquet(path)
        held = spark.read.parquet(path)
        rows, classes = held.agg(F.count(F.lit(1)), F.count_distinct("label")).first()

        def auc(setting, assembled=assembled, held=held, classes=classes):
            if classes < 2:
                return None
            return float(evaluator.evaluate(estimator.copy(setting).fit(assembled).transform(held)))

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results += [(j, fold, rows, value) for j, value in enumerate(pool.map(auc, grid))]
    known = [[value for k, _, _, value in results if k == j and value is not None] for j in range(len(grid))]
    means = [sum(v) / len(v) if v else float("nan") for v in known]
    best = max(range(len(grid)), key=lambda j: (means[j] if known[j] else -1.0, -j))
    settings = [{names[p.name]: v for p, v in setting.items() if p.name in names} for setting in grid]
    report = spark.createDataFrame([(*settings[j].values(), fold, rows, value) for j, fold, rows, value in results], ", ".join(
        [*(f"{n} double" for n in settings[0]), "fold int", "held_out_rows long", "auc double"]))
    fitted, assembled = fit_features(spark, train, features, [key, "label"])
    cv_model = CrossValidation(grid, means, estimator.copy(grid[best]).fit(assembled))
    chosen = {p.name: v for p, v in grid[best].items() if p.name in names}
    model = PipelineModel(stages=[*fitted.stages, cv_model.bestModel])
    return Tuned(model, grid_table(spark, cv_model, names), chosen, fitted, assembled), report


def duplicate_grid(lr: LogisticRegression) -> list:
    """reg {0.01, 0.1} x elastic-net {0, 1} x threshold {0.5}, reg varying slowest."""
    return (ParamGridBuilder().addGrid(lr.regParam, [0.01, 0.1]).addGrid(lr.elasticNetParam, [0.0, 1.0])
            .addGrid(lr.threshold, [0.5]).build())


def forest_grid(rf: RandomForestClassifier) -> list:
    """trees {50, 100} x depth {5, 10}."""
    return ParamGridBuilder().addGrid(rf.numTrees, [50, 100]).addGrid(rf.maxDepth, [5, 10]).build()


def class_one_probability(predictions: DataFrame, col: str = "probability") -> DataFrame:
    """Replace an ML probability vector by its class-1 entry."""
    return predictions.withColumn(col, vector_to_array(col)[1])


def accuracy(predictions: DataFrame) -> float:
    """Share of rows whose prediction equals the label (0.0 on no rows)."""
    row = predictions.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()
    return float(row["a"] or 0.0)
