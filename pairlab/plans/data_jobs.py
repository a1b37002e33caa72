"""Data jobs: landing-file ingest, merges of deliveries, exports, samples and profiles.

Jobs that write put their output under the session's shared folder (see
:mod:`pairlab.session`) and return the resulting DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlab.functions import labels as lb
from pairlab.operators import metrics as mt
from pairlab.operators.latest import current_scores, latest_by_key, merge_latest
from pairlab.operators.sampling import assign_folds, sample_fraction
from pairlab.plans import sql_snippets as q
from pairlab.plans.eval_jobs import WRITE_METRICS_CSV_SQL, scored_duplicates
from pairlab.plans.views import current_question_pairs
from pairlab.session import job_dir, list_names, path_exists
from pairlab.sources import tsv
from pairlab.sources import writers as wr
from pairlab.sources.deltas import DeltaTable, new_attempt
from pairlab.sources.tables import PAIR_TABLE_KEYS, PAIR_TABLE_TEXTS, PAIR_TABLES, load_table

QUESTION_PAIR_COLUMNS = ("pair_id", "qid1", "qid2", "question1", "question2", "is_duplicate",
                         "created_at", "ingested_at")


# --- landed TSV files ------------------------------------------------------------

DUPLICATE_TRAIN_COLUMNS = ("id", "qid1", "qid2", "question1", "question2", "is_duplicate")
INFERENCE3_TRAIN_COLUMNS = ("index", "sentence1", "sentence2", "gold_label")
INFERENCE2_TRAIN_COLUMNS = ("index", "sentence1", "sentence2", "label")
TEST_FILE_KINDS = ("duplicates", "inference3", "inference2")


def _write_parse(spark: SparkSession, name: str, parsed: tsv.ParsedLines) -> DataFrame:
    return parsed.stored(f"{job_dir(spark, name)}/lines").rows


def parse_duplicate_train(lines: DataFrame) -> tsv.ParsedLines:
    return tsv.parse_landed_lines(tsv.landed_lines(lines, "landing/duplicates/train"), DUPLICATE_TRAIN_COLUMNS)


def ingest_duplicate_tsv(spark: SparkSession, tables: str) -> DataFrame:
    """Landed duplicate-question training files parsed into string columns; bad lines quarantined."""
    return _write_parse(spark, "ingest_duplicate_tsv", parse_duplicate_train(load_table(spark, tables, "tsv_lines")))


def ingest_inference_tsv(spark: SparkSession, tables: str) -> DataFrame:
    """Landed three-way inference training files parsed into string columns; bad lines quarantined."""
    lines = tsv.landed_lines(load_table(spark, tables, "tsv_lines"), "landing/inference3/train")
    return _write_parse(spark, "ingest_inference_tsv", tsv.parse_landed_lines(lines, INFERENCE3_TRAIN_COLUMNS))


def ingest_binary_tsv_inferred(spark: SparkSession, tables: str) -> DataFrame:
    """Landed binary inference training files with integer index and label; bad lines quarantined."""
    lines = tsv.landed_lines(load_table(spark, tables, "tsv_lines"), "landing/inference2/train")
    parsed = tsv.parse_landed_lines(lines, INFERENCE2_TRAIN_COLUMNS, integer_columns=["index"],
                                    nullable_integer_columns=["label"])
    return _write_parse(spark, "ingest_binary_tsv_inferred", parsed)


def ingest_unlabelled_tsv(spark: SparkSession, tables: str) -> DataFrame:
    """All landed unlabelled test files of the three tasks as one (kind, id, text_a, text_b) table."""
    lines = load_table(spark, tables, "tsv_lines")
    kind = None
    for k in TEST_FILE_KINDS:
        cond = F.col("file").startswith(f"landing/{k}/test")
        kind = F.when(cond, F.lit(k)) if kind is None else kind.when(cond, F.lit(k))
    lines = lines.withColumn("kind", kind).filter(F.col("kind").isNotNull())
    parsed = tsv.parse_landed_lines(lines, ("id", "text_a", "text_b"), extra_columns=["kind"])
    return _write_parse(spark, "ingest_unlabelled_tsv", parsed)


def _sql_split_lines(prefix_filter: str) -> str:
    return f"""
l AS (SELECT DISTINCT ON (file, line_no) file, line_no,
             regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', '') AS line
      FROM tsv_lines WHERE {prefix_filter}),
h AS (SELECT file, len(string_split(line, chr(9))) AS hn FROM l WHERE line_no = 1),
d AS (SELECT l.*, h.hn, string_split(l.line, chr(9)) AS f FROM l JOIN h USING (file)
      WHERE line_no > 1 AND NOT regexp_matches(line, '^ *$'))"""


INGEST_DUPLICATE_TSV_SQL = f"""
WITH {_sql_split_lines("starts_with(file, 'landing/duplicates/train')")}
SELECT file, line_no, nullif(f[1], '') AS id, nullif(f[2], '') AS qid1, nullif(f[3], '') AS qid2,
       nullif(f[4], '') AS question1, nullif(f[5], '') AS question2, nullif(f[6], '') AS is_duplicate
FROM d WHERE len(f) = hn
"""

INGEST_INFERENCE_TSV_SQL = f"""
WITH {_sql_split_lines("starts_with(file, 'landing/inference3/train')")}
SELECT file, line_no, nullif(f[1], '') AS index, nullif(f[2], '') AS sentence1, nullif(f[3], '') AS sentence2,
       nullif(f[4], '') AS gold_label
FROM d WHERE len(f) = hn
"""

INGEST_BINARY_TSV_INFERRED_SQL = f"""
WITH {_sql_split_lines("starts_with(file, 'landing/inference2/train')")}
SELECT file, line_no, TRY_CAST(f[1] AS BIGINT) AS index, nullif(f[2], '') AS sentence1,
       nullif(f[3], '') AS sentence2, TRY_CAST(nullif(f[4], '') AS INTEGER) AS label
FROM d WHERE len(f) = hn AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND (f[4] = '' OR (regexp_matches(f[4], '^[+-]?[0-9]+$') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL))
"""

INGEST_UNLABELLED_TSV_SQL = f"""
WITH {_sql_split_lines("starts_with(file, 'landing/duplicates/test') OR starts_with(file, 'landing/inference3/test') OR starts_with(file, 'landing/inference2/test')")}
SELECT CASE WHEN starts_with(file, 'landing/duplicates/test') THEN 'duplicates'
            WHEN starts_with(file, 'landing/inference3/test') THEN 'inference3' ELSE 'inference2' END AS kind,
       file, line_no, nullif(f[1], '') AS id, nullif(f[2], '') AS text_a, nullif(f[3], '') AS text_b
FROM d WHERE len(f) = hn
"""


# --- merging deliveries --------------------------------------------------------------

def snapshot_paths(spark: SparkSession, target: str) -> list[str]:
    """Committed snapshot folders of a versioned target, oldest first.

    A snapshot folder is ``snapshot=<version>-<attempt>``; only folders whose
    write committed (a ``_SUCCESS`` marker) count, so an interrupted write
    is never read.
    """
    if not path_exists(spark, target):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(target)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("snapshot=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            found.append((int(name.split("=", 1)[1].split("-", 1)[0]), st.getPath().toString()))
    return [p for _, p in sorted(found)]


def upsert(spark: SparkSession, updates: DataFrame, target: str, keys=("pair_id",),
           order=("ingested_at",)) -> str:
    """Merge ``updates`` into the versioned table at ``target``; returns the new snapshot path.

    The current snapshot and the updates are merged by key, the greatest
    ``order`` winning, and written as a new snapshot folder; a snapshot is
    only current once its write committed, and nothing is overwritten.
    Re-running with the same input writes an identical snapshot.
    """
    snaps = snapshot_paths(spark, target)
    current = spark.read.parquet(snaps[-1]) if snaps else None
    merged = merge_latest(current, updates, list(keys), list(order))
    nxt = f"{target.rstrip('/')}/snapshot={len(snaps):06d}-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").parquet(nxt)
    return nxt


def upsert_question_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Question pair deliveries merged into one current row per pair, the latest delivery winning.

    The merge is written to a versioned target table and applied a second
    time with the same input, which leaves the table unchanged.
    """
    target = job_dir(spark, "current_question_pairs")
    deliveries = load_table(spark, tables, "question_pairs")
    upsert(spark, deliveries, target)
    path = upsert(spark, deliveries, target)
    return spark.read.parquet(path).select(*QUESTION_PAIR_COLUMNS)


UPSERT_QUESTION_PAIRS_SQL = f"WITH {q.CURRENT_PAIRS} SELECT * FROM current_pairs"


def days_table(spark: SparkSession, target: str, time_col: str = "ingested_at", keys=("pair_id",),
               schema=None) -> DeltaTable:
    """The table that :func:`load_by_day` fills; its ``read()`` merges all finished days."""
    return DeltaTable(spark, target, tuple(keys), (time_col,), schema)


def load_by_day(spark: SparkSession, source: DataFrame, target: str, time_col: str = "ingested_at",
                keys=("pair_id",), stop_after: int | None = None, compact_every: int = 90) -> str | None:
    """Load ``source`` into ``target`` one day of ``time_col`` at a time, resumably.

    One pass over the source sorts the rows of all unfinished days into one folder per day.  The days
    are then committed in order, and each counts in the table from then on: after a stop,
    ``days_table(spark, target).read()`` is the merge of the finished days (greatest ``time_col``
    wins).  Every ``compact_every`` days and at the end the table is written anew with one row per key.
    A rerun skips finished days, so no day changes the result twice.  Rows without a time form a
    last day of their own.  ``stop_after`` stops after that many days, as an interruption would.
    Returns the compacted table's path once every day is finished, else None.
    """
    table = days_table(spark, target, time_col, keys, source.schema)
    day = F.coalesce(F.to_date(time_col).cast("string"), F.lit("none"))
    attempt = new_attempt()
    (source.withColumn("delta_part", day).filter(~F.col("delta_part").isin(sorted(table.parts())))
     .repartitionByRange("delta_part", *keys).write.partitionBy("delta_part").parquet(table.delta_path(attempt)))
    days = sorted(n.split("=", 1)[1] for n in list_names(spark, table.delta_path(attempt)) if n.startswith("delta_part="))
    for done, name in enumerate(days, 1):
        table.add(name, attempt)
        if done == stop_after and done < len(days):
            return None
        if done % compact_every == 0:
            table.compact()
    return table.compact()


def incremental_question_pair_load(spark: SparkSession, tables: str) -> DataFrame:
    """Question pairs loaded day by day into the current-pairs table, resumable after a stop."""
    target = job_dir(spark, "question_pairs_by_day")
    current = load_by_day(spark, load_table(spark, tables, "question_pairs"), target)
    return spark.read.parquet(current).select(*QUESTION_PAIR_COLUMNS)


INCREMENTAL_QUESTION_PAIR_LOAD_SQL = UPSERT_QUESTION_PAIRS_SQL


# --- exports --------------------------------------------------------------------------

def export_duplicate_predictions(spark: SparkSession, tables: str, model: str = "dup_forest") -> DataFrame:
    """One model's current duplicate predictions with both raw questions, exported as CSV."""
    stored = load_table(spark, tables, "pair_scores").filter(F.col("model") == model)
    scores = current_scores(stored, task="duplicate", columns=["prediction", "probability"])
    pairs = current_question_pairs(spark, tables, ["question1", "question2"])
    out = wr.stored(scores.join(pairs, "pair_id").select(
        F.col("pair_id").alias("id"), "question1", "question2", "prediction",
        wr.array_json("probability").alias("probability")), job_dir(spark, "duplicate_predictions"))
    wr.write_csv(out, job_dir(spark, "duplicate_predictions_csv"))
    return out


EXPORT_DUPLICATE_PREDICTIONS_SQL = f"""
WITH {q.CURRENT_PAIRS},
s AS (SELECT * FROM pair_scores WHERE task = 'duplicate' AND model = 'dup_forest'
      QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY scored_at DESC, score_id DESC) = 1)
SELECT s.pair_id AS id, p.question1, p.question2, s.prediction,
       CASE WHEN s.probability IS NULL THEN NULL
            ELSE '[' || array_to_string(list_transform(s.probability, lambda x: CAST(x AS VARCHAR)), ',') || ']' END
       AS probability
FROM s JOIN current_pairs p USING (pair_id)
"""


def export_nli_predictions(spark: SparkSession, tables: str, model: str = "nli_forest") -> DataFrame:
    """One model's current three-way predictions with raw sentences and class names, as CSV."""
    stored = load_table(spark, tables, "pair_scores").filter(F.col("model") == model)
    scores = current_scores(stored, task="nli3", columns=["prediction", "probability"])
    pairs = load_table(spark, tables, "nli_pairs").select("pair_id", "sentence1", "sentence2")
    out = wr.stored(scores.join(pairs, "pair_id").select(
        F.col("pair_id").alias("index"), "sentence1", "sentence2", "prediction",
        wr.array_json("probability").alias("probability"),
        lb.decode_nli_label("prediction").alias("predicted_label")), job_dir(spark, "nli_predictions"))
    wr.write_csv(out, job_dir(spark, "nli_predictions_csv"))
    return out


EXPORT_NLI_PREDICTIONS_SQL = """
WITH s AS (SELECT * FROM pair_scores WHERE task = 'nli3' AND model = 'nli_forest'
           QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY scored_at DESC, score_id DESC) = 1)
SELECT s.pair_id AS index, n.sentence1, n.sentence2, s.prediction,
       CASE WHEN s.probability IS NULL THEN NULL
            ELSE '[' || array_to_string(list_transform(s.probability, lambda x: CAST(x AS VARCHAR)), ',') || ']' END
       AS probability,
       CASE WHEN s.prediction = 0 THEN 'entailment' WHEN s.prediction = 1 THEN 'contradiction'
            WHEN s.prediction = 2 THEN 'neutral' END AS predicted_label
FROM s JOIN nli_pairs n USING (pair_id)
"""


def write_metrics_csv(spark: SparkSession, tables: str, model: str = "dup_forest") -> DataFrame:
    """Nine metrics of one duplicate model for train and test rows, written as one CSV."""
    scored = scored_duplicates(spark, tables, model=model)
    summary = mt.metrics_summary(scored, "split", [], split_names={"train": "Training", "test": "Test"})
    out = wr.stored(summary.select(F.col("metric").alias("Metric"), "Training", "Test", "metric_order"),
                    job_dir(spark, "metrics"))
    wr.write_metrics(out, job_dir(spark, "metrics_csv"))
    return out.orderBy("metric_order").drop("metric_order")


# --- samples, folds, counts and profiles ----------------------------------------------------

def sample_question_pairs(spark: SparkSession, tables: str, fraction: float | None = 0.3,
                          seed: int = 42) -> DataFrame:
    """A keyed, reproducible sample of the current question pairs."""
    return sample_fraction(current_question_pairs(spark, tables), fraction, seed=seed, key="pair_id")


SAMPLE_QUESTION_PAIRS_SQL = f"""
WITH {q.CURRENT_PAIRS}
SELECT * FROM current_pairs
WHERE ('0x' || substr(md5('42:' || CAST(pair_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.3
"""


def cross_validation_folds(spark: SparkSession, tables: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Every labelled binary-inference row assigned to one of ``k`` reproducible folds."""
    df = load_table(spark, tables, "binary_nli_pairs").filter(F.col("label").isNotNull()).select("index")
    return assign_folds(df, "index", k, seed)


CROSS_VALIDATION_FOLDS_SQL = """
SELECT index, CAST(floor(('0x' || substr(md5('fold:42:' || CAST(index AS VARCHAR)), 1, 8))::BIGINT
                         / 4294967296.0 * 5) AS INTEGER) AS fold
FROM binary_nli_pairs WHERE label IS NOT NULL
"""


def dataset_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and distinct keys of every pair table."""
    parts = []
    for name in PAIR_TABLES:
        key = PAIR_TABLE_KEYS[name]
        parts.append(load_table(spark, tables, name).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_keys"))
            .select(F.lit(name).alias("table_name"), "rows", "distinct_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DATASET_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(DISTINCT {PAIR_TABLE_KEYS[t]}) AS distinct_keys FROM {t}"
    for t in PAIR_TABLES)


def pair_table_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Missing, empty, blank, non-ASCII and longest values of every pair-table text column.

    One aggregation per table covers both of its text columns.
    """
    parts = []
    for name in PAIR_TABLES:
        df = load_table(spark, tables, name)
        cols = PAIR_TABLE_TEXTS[name]
        aggs = []
        for c in cols:
            x = F.col(c)
            aggs += [F.count_if(x.isNull()).alias(f"{c}__nulls"), F.count_if(x == "").alias(f"{c}__empty"),
                     F.count_if((x != "") & x.rlike(r"^\p{IsWhite_Space}+$")).alias(f"{c}__blank"),
                     F.count_if(x.rlike(r"[^\x{00}-\x{7F}]")).alias(f"{c}__non_ascii"),
                     F.max(F.length(x)).alias(f"{c}__max_chars")]
        agg = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
        agg = agg.select(F.explode(F.array(*[F.struct(
            F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col("rows"),
            F.col(f"{c}__nulls").alias("nulls"), F.col(f"{c}__empty").alias("empty"),
            F.col(f"{c}__blank").alias("blank"), F.col(f"{c}__non_ascii").alias("non_ascii"),
            F.col(f"{c}__max_chars").cast("int").alias("max_chars")) for c in cols])).alias("_p")).select("_p.*")
        parts.append(agg)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PAIR_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} = '') AS empty, "
    rf"count(*) FILTER (WHERE {c} <> '' AND regexp_matches({c}, '^[\s\x0B\x{{85}}\p{{Z}}]+$')) AS blank, "
    rf"count(*) FILTER (WHERE regexp_matches({c}, '[^\x00-\x7F]')) AS non_ascii, "
    f"CAST(max(length({c})) AS INTEGER) AS max_chars FROM {t}"
    for t in PAIR_TABLES for c in PAIR_TABLE_TEXTS[t])
