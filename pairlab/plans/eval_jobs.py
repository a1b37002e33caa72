"""Evaluation jobs over stored model outputs (``pair_scores``).

The stored scores are first reduced to the current score of each (pair,
model) - a partially aggregated ``max_by`` merge - and then joined to the
current labelled pair on ``pair_id``.  Both sides are keyed by pair after
their merges, so the join never multiplies rows; adaptive execution splits
any skewed partition.  Every metric, curve and report below is then one or
two grouped aggregations over that joined frame, keyed by (model, split).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlab.functions import labels as lb
from pairlab.operators import curves as cv
from pairlab.operators import metrics as mt
from pairlab.operators.calibration import calibrated
from pairlab.operators.latest import current_scores
from pairlab.operators.sampling import sample_capped
from pairlab.plans import sql_snippets as q
from pairlab.plans.views import current_question_pairs, duplicate_labelled
from pairlab.session import job_dir
from pairlab.sources.tables import load_table

MS = ["model", "split"]


# --- inputs -------------------------------------------------------------------

def scored_duplicates(spark: SparkSession, tables: str, extra_pair_columns=(), extra_score_columns=(),
                      model: str | None = None, predicted: bool = False) -> DataFrame:
    """Current usable duplicate scores joined to the current labelled pair.

    Columns: model, split, pair_id, prediction, probability, score (the
    class-1 probability), label (0 or 1), plus any extra columns asked for.
    ``model`` keeps one model's scores (the filter reaches the scan); with ``predicted``, only
    events that have a prediction too count as scores.
    """
    stored = load_table(spark, tables, "pair_scores")
    if predicted:
        stored = stored.filter(F.col("prediction").isNotNull())
    if model is not None:
        stored = stored.filter(F.col("model") == model)
    scores = current_scores(stored, task="duplicate", require="probability",
                            columns=["split", "prediction", "probability", *extra_score_columns])
    pairs = current_question_pairs(spark, tables, ["is_duplicate", *extra_pair_columns])
    joined = scores.join(pairs, "pair_id")
    return duplicate_labelled(joined).withColumn("score", lb.class_probability("probability", 1)) \
        .drop("is_duplicate")


def scored_nli(spark: SparkSession, tables: str, scored: bool = False) -> DataFrame:
    """Current three-way predictions joined to their pair, with the encoded gold label and genre.

    With ``scored``, only events that have probabilities too count as predictions.
    """
    stored = load_table(spark, tables, "pair_scores")
    if scored:
        stored = stored.filter(F.col("probability").isNotNull())
    scores = current_scores(stored, task="nli3", require="prediction",
                            columns=["split", "prediction", "probability"])
    pairs = load_table(spark, tables, "nli_pairs").select("pair_id", "genre", "gold_label")
    return scores.join(pairs, "pair_id").withColumn("label", lb.encode_nli_label("gold_label")).drop("gold_label")


# --- stored score maintenance --------------------------------------------------

def latest_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The current score of each (pair, model); superseded re-scores dropped, NULLs kept."""
    return current_scores(load_table(spark, tables, "pair_scores"))


LATEST_SCORES_SQL = """
SELECT * FROM pair_scores
QUALIFY row_number() OVER (PARTITION BY pair_id, model ORDER BY scored_at DESC, score_id DESC) = 1
"""


def sample_capped_scores(spark: SparkSession, tables: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """Stored duplicate scoring events sampled, keyed by score_id, to about ``n`` rows."""
    df = load_table(spark, tables, "pair_scores").filter(F.col("task") == "duplicate")
    return sample_capped(df, n=n, seed=seed, key="score_id")


SAMPLE_CAPPED_SCORES_SQL = """
WITH d AS (SELECT * FROM pair_scores WHERE task = 'duplicate'),
c AS (SELECT least(1.0, 10000.0 / count(*)) AS f FROM d)
SELECT d.* FROM d, c
WHERE ('0x' || substr(md5('42:' || CAST(score_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < c.f
   OR c.f >= 1.0
"""


# --- binary metrics per (model, split) -----------------------------------------

def binary_outcome_counts(spark: SparkSession, tables: str) -> DataFrame:
    """TP, TN, FP, FN and n of each stored duplicate model per split."""
    return mt.binary_counts(scored_duplicates(spark, tables), MS)


BINARY_OUTCOME_COUNTS_SQL = f"""
WITH {q.SCORED_DUPLICATES}
SELECT model, split,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) + count(*) FILTER (WHERE label = 0 AND prediction = 0)
       + count(*) FILTER (WHERE label = 0 AND prediction = 1) + count(*) FILTER (WHERE label = 1 AND prediction = 0)
       AS n
FROM labelled GROUP BY model, split
"""


def binary_classification_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and positive-class precision, recall, F1 of each duplicate model per split."""
    return mt.binary_metrics(scored_duplicates(spark, tables), MS)


BINARY_CLASSIFICATION_METRICS_SQL = f"""
WITH {q.SCORED_DUPLICATES},
c AS (SELECT model, split,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
      FROM labelled GROUP BY model, split),
m AS (SELECT model, split, tp, tn, fp, fn,
             CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT model, split, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""


def regression_error_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """MSE, RMSE, MAE and R² of each duplicate model's hard predictions per split."""
    return mt.regression_metrics(scored_duplicates(spark, tables), MS)


REGRESSION_ERROR_METRICS_SQL = f"""
WITH {q.SCORED_DUPLICATES},
a AS (SELECT model, split, avg((label - prediction) ^ 2) AS mse, avg(abs(label - prediction)) AS mae,
             sum((label - prediction) ^ 2) AS sse, var_pop(label) FILTER (WHERE prediction IS NOT NULL) * count(prediction) AS sst
      FROM labelled GROUP BY model, split)
SELECT model, split, mse, sqrt(mse) AS rmse, mae, CASE WHEN sst = 0 THEN NULL ELSE 1 - sse / sst END AS r2 FROM a
"""


def false_positive_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs each duplicate model flags as duplicates although labelled 0, with both questions."""
    df = scored_duplicates(spark, tables, extra_pair_columns=["question1", "question2"])
    return mt.filter_outcome(df, 0.0, 1.0).select("model", "pair_id", "question1", "question2", "score")


FALSE_POSITIVE_PAIRS_SQL = f"""
WITH {q.CURRENT_PAIRS},
{q.current_scores('duplicate', 'probability')},
s AS (SELECT s.model, s.pair_id, p.question1, p.question2, s.probability[2] AS score, s.prediction,
             CASE WHEN p.is_duplicate IS NULL THEN CAST(0 AS DOUBLE)
                  ELSE TRY_CAST(trim(p.is_duplicate) AS DOUBLE) END AS label
      FROM current_scores s JOIN current_pairs p USING (pair_id))
SELECT model, pair_id, question1, question2, score FROM s WHERE label = 0 AND prediction = 1
"""


# --- ranking metrics and curves ------------------------------------------------

def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Exact tie-aware ROC AUC of each duplicate model per split."""
    return cv.roc_auc(scored_duplicates(spark, tables), MS)


_COUNTS_BY_SCORE = """
c AS (SELECT model, split, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM labelled WHERE score IS NOT NULL GROUP BY model, split, score),
cum AS (SELECT *, sum(pos) OVER (PARTITION BY model, split ORDER BY score DESC) AS cp,
               sum(neg) OVER (PARTITION BY model, split ORDER BY score DESC) AS cn,
               sum(pos) OVER (PARTITION BY model, split) AS P, sum(neg) OVER (PARTITION BY model, split) AS N
        FROM c)"""

ROC_AUC_SQL = f"""
WITH {q.SCORED_DUPLICATES},
pairs AS (SELECT p.model, p.split, p.score AS ps, n.score AS ns
          FROM labelled p JOIN labelled n ON p.model = n.model AND p.split = n.split
          WHERE p.label = 1 AND n.label = 0),
pn AS (SELECT model, split, count(*) FILTER (WHERE label = 1) AS positives,
              count(*) FILTER (WHERE label = 0) AS negatives FROM labelled GROUP BY model, split),
w AS (SELECT model, split, sum(CASE WHEN ps > ns THEN 1.0 WHEN ps = ns THEN 0.5 ELSE 0.0 END) AS wins
      FROM pairs GROUP BY model, split)
SELECT pn.model, pn.split, pn.positives, pn.negatives,
       CASE WHEN positives = 0 OR negatives = 0 THEN NULL ELSE wins / (positives * negatives) END AS auc
FROM pn LEFT JOIN w USING (model, split)
"""


def curve_area(spark: SparkSession, tables: str) -> DataFrame:
    """Trapezoid area under each duplicate model's ROC curve per split."""
    return cv.roc_area(scored_duplicates(spark, tables), MS)


CURVE_AREA_SQL = f"""
WITH {q.SCORED_DUPLICATES}, {_COUNTS_BY_SCORE},
pts AS (SELECT model, split, 0.0 AS fpr, 0.0 AS tpr, max(P) AS P, max(N) AS N FROM cum GROUP BY model, split
        UNION ALL SELECT model, split, cn / N, cp / P, P, N FROM cum),
seg AS (SELECT model, split, P, N, fpr, tpr,
               lag(fpr) OVER (PARTITION BY model, split ORDER BY fpr, tpr) AS pf,
               lag(tpr) OVER (PARTITION BY model, split ORDER BY fpr, tpr) AS pt FROM pts)
SELECT model, split, CASE WHEN max(P) = 0 OR max(N) = 0 THEN NULL
                          ELSE coalesce(sum((fpr - pf) * (tpr + pt) / 2), 0) END AS area
FROM seg GROUP BY model, split
"""


def roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    """ROC points of each duplicate model per split: the start point, then one per distinct score."""
    return cv.roc_curve(scored_duplicates(spark, tables), MS)


ROC_CURVE_SQL = f"""
WITH {q.SCORED_DUPLICATES}, {_COUNTS_BY_SCORE}
SELECT DISTINCT model, split, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM labelled
UNION ALL
SELECT model, split, score, CASE WHEN N = 0 THEN NULL ELSE cn / N END, CASE WHEN P = 0 THEN NULL ELSE cp / P END
FROM cum
"""


def roc_curve_corners(spark: SparkSession, tables: str) -> DataFrame:
    """The ROC points of each duplicate model per split at which the drawn line bends, and its two ends."""
    return cv.roc_curve(scored_duplicates(spark, tables), MS, corners=True)


ROC_CURVE_CORNERS_SQL = f"""
WITH {q.SCORED_DUPLICATES}, {_COUNTS_BY_SCORE},
n AS (SELECT *, lead(pos) OVER w AS next_pos, lead(neg) OVER w AS next_neg FROM cum
      WINDOW w AS (PARTITION BY model, split ORDER BY score DESC))
SELECT DISTINCT model, split, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM labelled
UNION ALL
SELECT model, split, score, CASE WHEN N = 0 THEN NULL ELSE cn / N END, CASE WHEN P = 0 THEN NULL ELSE cp / P END
FROM n WHERE next_pos IS NULL OR pos * next_neg <> next_pos * neg
"""


def tune_decision_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """The threshold of the highest training F1 of each duplicate model, and what it gives on test rows.

    Test F1 stands beside that of the stored predictions; both are NULL for a model without test rows.
    """
    path = job_dir(spark, "decision_threshold")
    scored_duplicates(spark, tables, predicted=True).select("model", "split", "label", "prediction", "score").write.parquet(path)
    scored = spark.read.parquet(path)
    best = cv.best_threshold(scored.filter("split = 'train'"), ["model"]).withColumnRenamed("f1", "train_f1")
    test = scored.filter("split = 'test'").join(best.select("model", "threshold"), "model")
    chosen, real = F.col("score") >= F.col("threshold"), F.col("label") == 1
    f1 = lambda said: F.when(F.count_if(said | real) == 0, F.lit(0.0)).otherwise(
        2 * F.count_if(said & real) / (F.count_if(said) + F.count_if(real)))
    gains = test.groupBy("model").agg(f1(chosen).alias("test_f1"), f1(F.col("prediction") == 1).alias("test_f1_stored"))
    return best.join(gains, "model", "left").select("model", "threshold", "train_f1", "test_f1", "test_f1_stored")


_BOTH = "probability IS NOT NULL AND prediction IS NOT NULL"

TUNE_DECISION_THRESHOLD_SQL = f"""
WITH {q.SCORED_DUPLICATES.replace("probability IS NOT NULL", _BOTH)},
t AS (SELECT a.model, a.score, count(*) FILTER (WHERE b.label = 1 AND b.score >= a.score) AS tp,
             count(*) FILTER (WHERE b.score >= a.score) AS said, count(*) FILTER (WHERE b.label = 1) AS real
      FROM (SELECT DISTINCT model, score FROM labelled WHERE split = 'train') a
      JOIN labelled b ON a.model = b.model AND b.split = 'train' GROUP BY a.model, a.score),
best AS (SELECT model, score AS threshold, CASE WHEN said + real = 0 THEN 0.0 ELSE 2 * tp / (said + real) END AS train_f1 FROM t
         QUALIFY row_number() OVER (PARTITION BY model ORDER BY train_f1 DESC, threshold DESC) = 1),
g AS (SELECT b.model, 2 * count(*) FILTER (WHERE label = 1 AND score >= threshold) AS tp2,
             count(*) FILTER (WHERE score >= threshold) + count(*) FILTER (WHERE label = 1) AS n,
             2 * count(*) FILTER (WHERE label = 1 AND prediction = 1) AS stp2,
             count(*) FILTER (WHERE prediction = 1) + count(*) FILTER (WHERE label = 1) AS sn
      FROM best b JOIN labelled l ON b.model = l.model AND l.split = 'test' GROUP BY b.model)
SELECT model, threshold, train_f1, CASE WHEN n = 0 THEN 0.0 ELSE tp2 / n END AS test_f1,
       CASE WHEN sn = 0 THEN 0.0 ELSE stp2 / sn END AS test_f1_stored
FROM best LEFT JOIN g USING (model)
"""


def calibrate_duplicate_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Test scores of each duplicate model as probabilities that match how often such pairs are duplicates.

    The curves are learned on train rows.  Writes each model's mean squared error on the labelled test rows,
    before and after.
    """
    out_dir = job_dir(spark, "calibrated_scores")
    stored = load_table(spark, tables, "pair_scores").withColumn("score", lb.class_probability("probability", 1))
    scores = current_scores(stored, task="duplicate", require="score", columns=["split", "score"])
    labels = duplicate_labelled(current_question_pairs(spark, tables, ["is_duplicate"])).select("pair_id", "label")
    scores.join(labels, "pair_id", "left").write.parquet(f"{out_dir}/scores")
    scored = spark.read.parquet(f"{out_dir}/scores")
    train = scored.filter("split = 'train' AND label IS NOT NULL")
    test = calibrated(train, scored.filter("split = 'test'"), "model")
    test.write.parquet(f"{out_dir}/calibrated")
    test = spark.read.parquet(f"{out_dir}/calibrated")
    error = lambda c: F.avg(F.pow(F.col(c) - F.col("label"), 2))
    (test.filter("label IS NOT NULL").groupBy("model").agg(error("score").alias("before"), error("calibrated").alias("after"))
     .write.parquet(f"{out_dir}/mean_squared_errors"))
    return test.select("model", "pair_id", "score", "calibrated")


# The curve at a score is the greatest, over all ranges that begin at or before it, of the least mean
# label over all ends at or after it.
CALIBRATE_DUPLICATE_SCORES_SQL = f"""
WITH {q.CURRENT_PAIRS},
s AS (SELECT model, pair_id, split, probability[2] AS score FROM pair_scores
      WHERE task = 'duplicate' AND probability[2] IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY pair_id, model ORDER BY scored_at DESC, score_id DESC) = 1),
l AS (SELECT pair_id, CASE WHEN is_duplicate IS NULL THEN 0 ELSE TRY_CAST(trim(is_duplicate) AS DOUBLE) END AS label
      FROM current_pairs),
p AS (SELECT model, score, sum(label) AS y, count(*) AS n FROM s JOIN l USING (pair_id)
      WHERE split = 'train' AND label IN (0, 1) GROUP BY model, score),
c AS (SELECT *, sum(y) OVER w AS cy, sum(n) OVER w AS cn FROM p WINDOW w AS (PARTITION BY model ORDER BY score)),
r AS (SELECT a.model, a.score AS first, b.score,
             min((b.cy - a.cy + a.y) / (b.cn - a.cn + a.n)) OVER (PARTITION BY a.model, a.score ORDER BY b.score DESC) AS least
      FROM c a JOIN c b ON a.model = b.model AND a.score <= b.score),
f AS (SELECT model, score, max(least) AS v FROM r GROUP BY model, score),
t AS (SELECT s.model, s.pair_id, s.score, lo.score AS x0, lo.v AS v0 FROM s ASOF LEFT JOIN f lo
      ON s.model = lo.model AND s.score >= lo.score WHERE s.split = 'test'),
u AS (SELECT t.*, hi.score AS x1, hi.v AS v1 FROM t ASOF LEFT JOIN f hi ON t.model = hi.model AND t.score <= hi.score)
SELECT model, pair_id, score, CASE WHEN x0 IS NULL THEN v1 WHEN x1 IS NULL OR x1 = x0 THEN v0
                                   ELSE v0 + (v1 - v0) * (score - x0) / (x1 - x0) END AS calibrated FROM u
"""


def precision_recall_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Precision-recall points of each duplicate model per split, with the (recall 0, precision 1) end."""
    return cv.pr_curve(scored_duplicates(spark, tables), MS)


PRECISION_RECALL_CURVE_SQL = f"""
WITH {q.SCORED_DUPLICATES}, {_COUNTS_BY_SCORE}
SELECT DISTINCT model, split, CAST(NULL AS DOUBLE) AS threshold, 1.0 AS precision, 0.0 AS recall FROM labelled
UNION ALL
SELECT model, split, score, CASE WHEN cp + cn = 0 THEN NULL ELSE cp / (cp + cn) END,
       CASE WHEN P = 0 THEN NULL ELSE cp / P END
FROM cum
"""


def roc_auc_binned(spark: SparkSession, tables: str, bins: int = 1000) -> DataFrame:
    """ROC AUC of each duplicate model per split from scores grouped into at most ``bins`` bins."""
    return cv.roc_auc_binned(scored_duplicates(spark, tables), MS, bins=bins)


def sampled_roc_curve(spark: SparkSession, tables: str, model: str = "dup_forest", n: int = 10000,
                      seed: int = 42) -> DataFrame:
    """ROC points of one duplicate model from a keyed sample of about ``n`` scored rows."""
    df = scored_duplicates(spark, tables, extra_score_columns=["score_id"], model=model)
    kept = sample_capped(df, n=n, seed=seed, key="score_id")
    return cv.roc_curve(kept, [])


SAMPLED_ROC_CURVE_SQL = f"""
WITH {q.CURRENT_PAIRS},
{q.current_scores('duplicate', 'probability')},
s AS (SELECT s.score_id, s.probability[2] AS score,
             CASE WHEN p.is_duplicate IS NULL THEN CAST(0 AS DOUBLE)
                  ELSE TRY_CAST(trim(p.is_duplicate) AS DOUBLE) END AS label
      FROM current_scores s JOIN current_pairs p USING (pair_id) WHERE s.model = 'dup_forest'),
l AS (SELECT * FROM s WHERE label IN (0, 1)),
f AS (SELECT least(1.0, 10000.0 / count(*)) AS f FROM l),
k AS (SELECT l.* FROM l, f WHERE f.f >= 1.0
      OR ('0x' || substr(md5('42:' || CAST(score_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < f.f),
c AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM k GROUP BY score),
cum AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn,
               sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM c)
SELECT CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM (SELECT 1 FROM k LIMIT 1)
UNION ALL
SELECT score, CASE WHEN N = 0 THEN NULL ELSE cn / N END, CASE WHEN P = 0 THEN NULL ELSE cp / P END FROM cum
"""


# --- unlabelled summaries ---------------------------------------------------------

def prediction_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Current non-NULL predictions per class for every stored model."""
    scores = current_scores(load_table(spark, tables, "pair_scores"), columns=["prediction"])
    return mt.prediction_distribution(scores, ["model"])


PREDICTION_DISTRIBUTION_SQL = f"""
WITH {LATEST_SCORES_SQL.strip().replace('SELECT * FROM', 'cur AS (SELECT * FROM', 1)})
SELECT model, prediction, count(*) AS n FROM cur WHERE prediction IS NOT NULL GROUP BY model, prediction
"""


def score_histogram(spark: SparkSession, tables: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of each duplicate model's current class-1 scores."""
    scores = current_scores(load_table(spark, tables, "pair_scores"), task="duplicate",
                            columns=["probability"])
    scored = scores.filter(F.col("probability").isNotNull()).withColumn(
        "score", lb.class_probability("probability", 1))
    return mt.score_histogram(scored, ["model"], "score", bins)


SCORE_HISTOGRAM_SQL = """
WITH cur AS (SELECT * FROM pair_scores WHERE task = 'duplicate'
             QUALIFY row_number() OVER (PARTITION BY pair_id, model ORDER BY scored_at DESC, score_id DESC) = 1),
s AS (SELECT model, probability[2] AS score FROM cur WHERE probability IS NOT NULL AND probability[2] IS NOT NULL),
r AS (SELECT model, CASE WHEN min(score) = max(score) THEN min(score) - 0.5 ELSE min(score) END AS lo0,
             CASE WHEN min(score) = max(score) THEN max(score) + 0.5 ELSE max(score) END AS hi0
      FROM s GROUP BY model),
b AS (SELECT s.model, least(CAST(floor((score - lo0) / ((hi0 - lo0) / 10)) AS INTEGER) + 1, 10) AS bin
      FROM s JOIN r USING (model)),
g AS (SELECT model, lo0, hi0, unnest(range(1, 11)) AS bin FROM r),
n AS (SELECT model, bin, count(*) AS n FROM b GROUP BY model, bin)
SELECT g.model, CAST(g.bin AS INTEGER) AS bin, lo0 + (g.bin - 1) * (hi0 - lo0) / 10 AS lo,
       CASE WHEN g.bin = 10 THEN hi0 ELSE lo0 + g.bin * (hi0 - lo0) / 10 END AS hi,
       CAST(coalesce(n.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN n USING (model, bin)
"""


# --- multiclass (three-way) -----------------------------------------------------

def weighted_multiclass_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall, F1 of each three-way model per split."""
    return mt.weighted_metrics(scored_nli(spark, tables), MS)


def _sql_class_stats(group: str) -> str:
    return f"""
conf AS (SELECT {group}, label, prediction, count(*) AS n FROM labelled
         WHERE prediction IS NOT NULL GROUP BY ALL),
st AS (SELECT {group}, cls, sum(support) AS support, sum(predicted) AS predicted, sum(tp) AS tp FROM (
         SELECT {group}, label AS cls, n AS support, 0 AS predicted, CASE WHEN label = prediction THEN n ELSE 0 END AS tp
         FROM conf
         UNION ALL SELECT {group}, prediction, 0, n, 0 FROM conf) x GROUP BY ALL),
m AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS p,
             CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS r FROM st),
f AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM m)"""


WEIGHTED_MULTICLASS_METRICS_SQL = f"""
WITH {q.SCORED_NLI}, {_sql_class_stats('model, split')}
SELECT model, split, sum(tp) / sum(support) AS accuracy, sum(support * p) / sum(support) AS weighted_precision,
       sum(support * r) / sum(support) AS weighted_recall, sum(support * f1) / sum(support) AS weighted_f1
FROM f GROUP BY model, split
"""


def metrics_by_genre(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and weighted F1 of each three-way model per text genre."""
    wm = mt.weighted_metrics(scored_nli(spark, tables), ["model", "genre"])
    rows = scored_nli(spark, tables).groupBy("model", "genre").agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(wm, ["model", "genre"]).select("model", "genre", "rows", "accuracy", "weighted_f1")


METRICS_BY_GENRE_SQL = f"""
WITH {q.SCORED_NLI}, {_sql_class_stats('model, genre')}
SELECT model, genre, sum(support) AS rows, sum(tp) / sum(support) AS accuracy,
       sum(support * f1) / sum(support) AS weighted_f1
FROM f GROUP BY model, genre
"""


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Full confusion matrix of each three-way model over all splits, zero cells included."""
    return mt.confusion_matrix(scored_nli(spark, tables), ["model"])


CONFUSION_MATRIX_SQL = f"""
WITH {q.SCORED_NLI},
conf AS (SELECT model, label, prediction, count(*) AS n FROM labelled GROUP BY ALL),
cls AS (SELECT model, label AS c FROM conf UNION SELECT model, prediction FROM conf)
SELECT a.model, a.c AS label, b.c AS prediction, CAST(coalesce(conf.n, 0) AS BIGINT) AS n
FROM cls a JOIN cls b ON a.model = b.model
LEFT JOIN conf ON conf.model = a.model AND conf.label = a.c AND conf.prediction = b.c
"""


def class_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per-class precision, recall, F1, support plus accuracy and averages, per three-way model."""
    return mt.class_report(scored_nli(spark, tables), ["model"])


CLASS_REPORT_SQL = f"""
WITH {q.SCORED_NLI}, {_sql_class_stats('model')},
t AS (SELECT model, sum(support) AS n, sum(tp) / sum(support) AS acc, avg(p) AS mp, avg(r) AS mr, avg(f1) AS mf,
             sum(support * p) / sum(support) AS wp, sum(support * r) / sum(support) AS wr,
             sum(support * f1) / sum(support) AS wf FROM f GROUP BY model)
SELECT model, CASE WHEN cls = 0 THEN 'entailment' WHEN cls = 1 THEN 'contradiction' WHEN cls = 2 THEN 'neutral' END
       AS class_name, p AS precision, r AS recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT model, 'accuracy', acc, acc, acc, CAST(n AS BIGINT) FROM t
UNION ALL SELECT model, 'macro avg', mp, mr, mf, CAST(n AS BIGINT) FROM t
UNION ALL SELECT model, 'weighted avg', wp, wr, wf, CAST(n AS BIGINT) FROM t
"""


def select_nli_model(spark: SparkSession, tables: str, preferred: str = "nli_forest") -> DataFrame:
    """Pick the stored three-way model with the best held-out accuracy; ties go to ``preferred``."""
    return mt.select_model(scored_nli(spark, tables).filter(F.col("split") == "test"), "model", preferred)


SELECT_NLI_MODEL_SQL = f"""
WITH {q.SCORED_NLI},
a AS (SELECT model, count(*) AS rows, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
      FROM labelled WHERE split = 'test' GROUP BY model),
b AS (SELECT model FROM a ORDER BY accuracy DESC, (model = 'nli_forest') DESC, model DESC LIMIT 1)
SELECT a.model, a.rows, a.accuracy, a.model = b.model AS chosen FROM a, b
"""


# --- side-by-side summaries -------------------------------------------------------

def metrics_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Nine metrics of every duplicate model, train and test side by side."""
    out = mt.metrics_summary(scored_duplicates(spark, tables), "split", ["model"])
    return out.drop("metric_order")


def _sql_nine_metrics(model_filter: str = "") -> str:
    where = f"WHERE {model_filter}" if model_filter else ""
    return f"""
{q.SCORED_DUPLICATES.replace("labelled AS (SELECT * FROM scored WHERE label IN (0.0, 1.0))",
                             f"labelled AS (SELECT * FROM scored WHERE label IN (0.0, 1.0) {'AND ' + model_filter if model_filter else ''})")},
reg AS (SELECT model, split, avg((label - prediction) ^ 2) AS mse, sqrt(avg((label - prediction) ^ 2)) AS rmse,
               avg(abs(label - prediction)) AS mae,
               CASE WHEN var_pop(label) FILTER (WHERE prediction IS NOT NULL) * count(prediction) = 0 THEN NULL
                    ELSE 1 - sum((label - prediction) ^ 2) / (var_pop(label) FILTER (WHERE prediction IS NOT NULL) * count(prediction)) END AS r2
        FROM labelled GROUP BY model, split),
pairs AS (SELECT p.model, p.split, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END)
                 / (count(*)) AS auc
          FROM labelled p JOIN labelled n ON p.model = n.model AND p.split = n.split
          WHERE p.label = 1 AND n.label = 0 GROUP BY p.model, p.split),
{_sql_class_stats('model, split')},
wm AS (SELECT model, split, sum(tp) / sum(support) AS acc, sum(support * p) / sum(support) AS wp,
              sum(support * r) / sum(support) AS wr, sum(support * f1) / sum(support) AS wf FROM f GROUP BY model, split),
long AS (
  SELECT model, split, 'MSE' AS metric, mse AS value FROM reg UNION ALL SELECT model, split, 'RMSE', rmse FROM reg
  UNION ALL SELECT model, split, 'MAE', mae FROM reg UNION ALL SELECT model, split, 'R²', r2 FROM reg
  UNION ALL SELECT r.model, r.split, 'AUC', a.auc FROM reg r LEFT JOIN pairs a USING (model, split)
  UNION ALL SELECT model, split, 'Accuracy', acc FROM wm UNION ALL SELECT model, split, 'Precision', wp FROM wm
  UNION ALL SELECT model, split, 'Recall', wr FROM wm UNION ALL SELECT model, split, 'F1', wf FROM wm)"""


METRICS_SUMMARY_SQL = f"""
WITH {_sql_nine_metrics()}
SELECT model, metric, max(value) FILTER (WHERE split = 'train') AS train, max(value) FILTER (WHERE split = 'test') AS test
FROM long GROUP BY model, metric
"""

WRITE_METRICS_CSV_SQL = f"""
WITH {_sql_nine_metrics("model = 'dup_forest'")}
SELECT metric AS "Metric", max(value) FILTER (WHERE split = 'train') AS "Training",
       max(value) FILTER (WHERE split = 'test') AS "Test"
FROM long GROUP BY metric
"""


KEY_METRICS = {"AUC": "AUC", "Accuracy": "Accuracy", "Precision": "Precision", "Recall": "Recall", "F1": "F1 Score"}


def key_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Five metrics of every duplicate model for train and test rows as chart data.

    A chart needs a bar for each metric, so one that cannot be computed is 0.
    """
    wide = mt.metrics_summary(scored_duplicates(spark, tables, predicted=True), "split", ["model"], metrics=list(KEY_METRICS))
    name = F.element_at(F.create_map(*[F.lit(x) for pair in KEY_METRICS.items() for x in pair]), F.col("metric"))
    bars = F.explode(F.array(*[F.struct(F.lit(to).alias("dataset"), F.coalesce(F.col(split), F.lit(0.0)).alias("value"))
                               for split, to in (("train", "Training"), ("test", "Test"))]))
    return wide.select("model", name.alias("metric"), bars.alias("bar")).select("model", "bar.dataset", "metric", "bar.value")


KEY_METRICS_SQL = f"""
WITH {_sql_nine_metrics().replace("probability IS NOT NULL", _BOTH)},
bars AS (SELECT m.model, s.split, k.metric FROM (SELECT DISTINCT model FROM labelled) m,
                (VALUES ('train'), ('test')) s(split), (VALUES ('AUC'), ('Accuracy'), ('Precision'), ('Recall'), ('F1')) k(metric))
SELECT model, CASE split WHEN 'train' THEN 'Training' ELSE 'Test' END AS dataset,
       CASE metric WHEN 'F1' THEN 'F1 Score' ELSE metric END AS metric, coalesce(value, 0.0) AS value
FROM bars LEFT JOIN long USING (model, split, metric)
"""


def metrics_summary_nli3(spark: SparkSession, tables: str) -> DataFrame:
    """Nine metrics of every three-way model, train and test side by side.

    AUC ranks each class against the two others and is weighted by the rows of the class.
    """
    out = mt.metrics_summary(scored_nli(spark, tables, scored=True), "split", ["model"], score="probability", classes=3)
    return out.drop("metric_order")


METRICS_SUMMARY_NLI3_SQL = f"""
WITH {q.SCORED_NLI.replace("s.prediction,", "s.prediction, s.probability,").replace("prediction IS NOT NULL", _BOTH)},
reg AS (SELECT model, split, avg((label - prediction) ^ 2) AS mse, avg(abs(label - prediction)) AS mae,
               CASE WHEN var_pop(label) = 0 THEN NULL ELSE 1 - avg((label - prediction) ^ 2) / var_pop(label) END AS r2
        FROM labelled GROUP BY model, split),
ranked AS (SELECT a.model, a.split, a.label, any_value(c.n) AS n,
                  avg(CASE WHEN a.p > b.probability[a.label::INTEGER + 1] THEN 1.0
                           WHEN a.p = b.probability[a.label::INTEGER + 1] THEN 0.5 ELSE 0.0 END) AS auc
           FROM (SELECT *, probability[label::INTEGER + 1] AS p FROM labelled) a
           JOIN labelled b ON a.model = b.model AND a.split = b.split AND a.label <> b.label
           JOIN (SELECT model, split, label, count(*) AS n FROM labelled GROUP BY ALL) c
             ON c.model = a.model AND c.split = a.split AND c.label = a.label
           GROUP BY a.model, a.split, a.label),
auc AS (SELECT model, split, sum(auc * n) / sum(n) AS auc FROM ranked GROUP BY model, split),
{_sql_class_stats('model, split')},
wm AS (SELECT model, split, sum(tp) / sum(support) AS acc, sum(support * p) / sum(support) AS wp,
              sum(support * r) / sum(support) AS wr, sum(support * f1) / sum(support) AS wf FROM f GROUP BY model, split),
long AS (
  SELECT model, split, 'MSE' AS metric, mse AS value FROM reg UNION ALL SELECT model, split, 'RMSE', sqrt(mse) FROM reg
  UNION ALL SELECT model, split, 'MAE', mae FROM reg UNION ALL SELECT model, split, 'R²', r2 FROM reg
  UNION ALL SELECT r.model, r.split, 'AUC', a.auc FROM reg r LEFT JOIN auc a USING (model, split)
  UNION ALL SELECT model, split, 'Accuracy', acc FROM wm UNION ALL SELECT model, split, 'Precision', wp FROM wm
  UNION ALL SELECT model, split, 'Recall', wr FROM wm UNION ALL SELECT model, split, 'F1', wf FROM wm)
SELECT model, metric, max(value) FILTER (WHERE split = 'train') AS train, max(value) FILTER (WHERE split = 'test') AS test
FROM long GROUP BY model, metric
"""


def evaluation_report(spark: SparkSession, tables: str, forest=None, features=()) -> DataFrame:
    """The whole evaluation of the stored predictions as one long table.

    Labelled duplicate scores get binary metrics, the nine-metric summary,
    curves and the score histogram; labelled three-way predictions get
    weighted metrics, the confusion matrix and the class report.  All
    current scores, with or without a label, get what needs none: the
    prediction distribution, the histogram of two-class scores and, if a
    ``forest`` is given, its importances (``features`` names its inputs).
    Columns: report, model, split, item, value.  The two scored projections are written once to
    the session's shared folder, so the many report parts read a narrow
    table instead of repeating the merges and the join.
    """
    from pairlab.operators.evaluate import evaluate, long_report

    base = job_dir(spark, "evaluation_report")
    keep = ["model", "split", "label", "prediction", "score"]
    scored_duplicates(spark, tables).select(*keep).write.mode("errorifexists").parquet(f"{base}/duplicate")
    scored_nli(spark, tables).select("model", "split", "label", "prediction").write.mode("errorifexists") \
        .parquet(f"{base}/nli3")
    dup = evaluate(spark.read.parquet(f"{base}/duplicate"), ["model", "split"], kind="binary")
    nli = evaluate(spark.read.parquet(f"{base}/nli3"), ["model", "split"], kind="multiclass")
    stored = current_scores(load_table(spark, tables, "pair_scores"), columns=["prediction", "probability"])
    score = F.when(F.size("probability") == 2, lb.class_probability("probability", 1))
    unlabelled = evaluate(stored.select("model", "prediction", score.alias("score")), ["model"], forest=forest,
                          features=features)
    return long_report({**{f"duplicate.{k}": v for k, v in dup.items()},
                        **{f"nli3.{k}": v for k, v in nli.items()},
                        **{f"all.{k}": v for k, v in unlabelled.items()}})


def hot_question_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Duplicate-model quality on pairs that contain the most frequent question, against the rest.

    The most frequent question is the id seen most often as either side of
    the current pairs (ties to the smaller id), found by one grouped count
    and a top-1; each scored pair is then tagged ``hot_question`` or
    ``other``.  Returns model, segment, rows, accuracy, precision, recall and
    F1 (class 1 positive).
    """
    pairs = current_question_pairs(spark, tables, ["qid1", "qid2"])
    ids = pairs.select(F.explode(F.array("qid1", "qid2")).alias("qid"))
    top = ids.groupBy("qid").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "qid").limit(1).collect()
    hot = top[0]["qid"] if top else None
    scored = scored_duplicates(spark, tables, extra_pair_columns=["qid1", "qid2"])
    segment = F.when((F.col("qid1") == F.lit(hot)) | (F.col("qid2") == F.lit(hot)), F.lit("hot_question")) \
        .otherwise(F.lit("other"))
    scored = scored.withColumn("segment", segment)
    rows = scored.groupBy("model", "segment").agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(mt.binary_metrics(scored, ["model", "segment"]), ["model", "segment"])


HOT_QUESTION_QUALITY_SQL = f"""
WITH {q.SCORED_DUPLICATES},
ids AS (SELECT unnest([qid1, qid2]) AS qid FROM current_pairs),
hot AS (SELECT qid FROM ids GROUP BY qid ORDER BY count(*) DESC, qid LIMIT 1),
seg AS (SELECT l.*, CASE WHEN p.qid1 = (SELECT qid FROM hot) OR p.qid2 = (SELECT qid FROM hot)
                         THEN 'hot_question' ELSE 'other' END AS segment
        FROM labelled l JOIN current_pairs p USING (pair_id)),
c AS (SELECT model, segment, count(*) AS rows,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
      FROM seg GROUP BY model, segment),
m AS (SELECT *, CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT model, segment, rows, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""
