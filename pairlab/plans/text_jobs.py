"""Per-pair text jobs: cleaning, tokens, pair features and label encodings.

Every job reads whole tables from a folder of Parquet tables and returns a
DataFrame of plain projections (plus, for the current question pairs, one
latest-row merge).  No Python runs per row; each plan is a scan feeding one
whole-stage-generated projection.  The ``*_SQL`` constants restate each
job's result in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlab.functions import features as pf
from pairlab.functions import labels as lb
from pairlab.functions import text as tx
from pairlab.operators.lemmatize import lemmatize
from pairlab.operators.sampling import preview
from pairlab.plans import sql_snippets as q
from pairlab.plans.views import (
    NLI2_SCALAR_COLUMNS,
    current_question_pairs,
    duplicate_scalars,
    letters_view,
    nli2_scalars,
    nli3_scalars,
    punctuation_view,
)
from pairlab.sources.tables import load_table

Q = tx.EMPTY_QUESTION
S = tx.EMPTY_SENTENCE


# --- cleaning ---------------------------------------------------------------

def clean_letters(spark: SparkSession, tables: str) -> DataFrame:
    """Both three-way sentences reduced to lower-case ASCII letters and white space."""
    df = load_table(spark, tables, "nli_pairs")
    return df.select("pair_id", tx.clean_letters("sentence1").alias("clean_a"),
                     tx.clean_letters("sentence2").alias("clean_b"))


CLEAN_LETTERS_SQL = f"""
SELECT pair_id, {q.letters('sentence1')} AS clean_a, {q.letters('sentence2')} AS clean_b FROM nli_pairs
"""


def clean_punctuation(spark: SparkSession, tables: str) -> DataFrame:
    """Both binary-inference sentences lower-cased, de-punctuated, collapsed and trimmed."""
    df = load_table(spark, tables, "binary_nli_pairs")
    return df.select("index", tx.clean_punctuation("sentence1").alias("clean_a"),
                     tx.clean_punctuation("sentence2").alias("clean_b"))


CLEAN_PUNCTUATION_SQL = f"""
SELECT index, {q.punctuation('sentence1')} AS clean_a, {q.punctuation('sentence2')} AS clean_b
FROM binary_nli_pairs
"""


def combine_text_views(spark: SparkSession, tables: str) -> DataFrame:
    """The combined view of each binary-inference pair: cleaned A, one space, cleaned B."""
    df = load_table(spark, tables, "binary_nli_pairs")
    return df.select("index", tx.combine_text(tx.clean_punctuation("sentence1"),
                                              tx.clean_punctuation("sentence2")).alias("combined"))


COMBINE_TEXT_VIEWS_SQL = f"""
SELECT index, {q.punctuation('sentence1')} || ' ' || {q.punctuation('sentence2')} AS combined
FROM binary_nli_pairs
"""


def fill_empty_questions(spark: SparkSession, tables: str) -> DataFrame:
    """Both questions of each current pair on the letters path, sentinel for missing text."""
    df = current_question_pairs(spark, tables, ["question1", "question2"])
    return df.select("pair_id", tx.fill_empty_text("question1", Q).alias("q1_clean"),
                     tx.fill_empty_text("question2", Q).alias("q2_clean"))


FILL_EMPTY_QUESTIONS_SQL = f"""
WITH {q.CURRENT_PAIRS}
SELECT pair_id, {q.filled('question1', Q)} AS q1_clean, {q.filled('question2', Q)} AS q2_clean
FROM current_pairs
"""


def preview_cleaned_pairs(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The ``n`` current pairs with the smallest pair_id, cleaned (a top-n, not a sample)."""
    return preview(fill_empty_questions(spark, tables), ["pair_id", "q1_clean", "q2_clean"], n, "pair_id")


PREVIEW_CLEANED_PAIRS_SQL = f"""
WITH {q.CURRENT_PAIRS}
SELECT pair_id, {q.filled('question1', Q)} AS q1_clean, {q.filled('question2', Q)} AS q2_clean
FROM current_pairs ORDER BY pair_id LIMIT 5
"""


# --- tokens -----------------------------------------------------------------

def tokenize_questions(spark: SparkSession, tables: str) -> DataFrame:
    """Whitespace tokens of both cleaned questions of each current pair."""
    df = letters_view(current_question_pairs(spark, tables, ["question1", "question2"]),
                      "question1", "question2", Q)
    return df.select("pair_id", "tokens_a", "tokens_b")


TOKENIZE_QUESTIONS_SQL = f"""
WITH {q.CURRENT_PAIRS}
SELECT pair_id, {q.tokens(q.filled('question1', Q))} AS tokens_a,
       {q.tokens(q.filled('question2', Q))} AS tokens_b
FROM current_pairs
"""


def remove_stopwords(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of both cleaned binary-inference sentences minus English stop words."""
    df = punctuation_view(load_table(spark, tables, "binary_nli_pairs"), "sentence1", "sentence2")
    return df.select("index", "filtered_a", "filtered_b")


REMOVE_STOPWORDS_SQL = f"""
SELECT index, {q.no_stopwords(q.tokens(q.punctuation('sentence1')))} AS filtered_a,
       {q.no_stopwords(q.tokens(q.punctuation('sentence2')))} AS filtered_b
FROM binary_nli_pairs
"""


def word_bigrams(spark: SparkSession, tables: str) -> DataFrame:
    """Adjacent-token bigrams of both three-way sentences after stop-word removal."""
    df = letters_view(load_table(spark, tables, "nli_pairs"), "sentence1", "sentence2", S, stopwords=True)
    return df.select("pair_id", tx.ngrams("filtered_a", 2).alias("bigrams_a"),
                     tx.ngrams("filtered_b", 2).alias("bigrams_b"))


def _sql_bigrams(t: str) -> str:
    return (f"CASE WHEN len({t}) < 2 THEN []::VARCHAR[] ELSE "
            f"list_transform(range(1, len({t})), lambda i: {t}[i] || ' ' || {t}[i + 1]) END")


WORD_BIGRAMS_SQL = f"""
WITH f AS (
  SELECT pair_id, {q.no_stopwords(q.tokens(q.filled('sentence1', S)))} AS fa,
         {q.no_stopwords(q.tokens(q.filled('sentence2', S)))} AS fb
  FROM nli_pairs
)
SELECT pair_id, {_sql_bigrams('fa')} AS bigrams_a, {_sql_bigrams('fb')} AS bigrams_b FROM f
"""


def lemmatize_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Filtered tokens of the first binary-inference sentence mapped through the lexicon."""
    df = punctuation_view(load_table(spark, tables, "binary_nli_pairs"), "sentence1", "sentence2")
    lexicon = load_table(spark, tables, "lexicon")
    return lemmatize(df.select("index", "filtered_a"), "index", "filtered_a", lexicon, "lemmas") \
        .select("index", "lemmas")


LEMMATIZE_TOKENS_SQL = f"""
WITH lex AS (SELECT form, min(lemma) AS lemma FROM lexicon WHERE lemma IS NOT NULL GROUP BY form),
t AS (SELECT index, {q.no_stopwords(q.tokens(q.punctuation('sentence1')))} AS toks FROM binary_nli_pairs),
e AS (SELECT index, toks, unnest(range(1, len(toks) + 1)) AS pos FROM t),
m AS (SELECT e.index, e.pos, coalesce(lex.lemma, e.toks[e.pos]) AS lemma
      FROM e LEFT JOIN lex ON lex.form = e.toks[e.pos])
SELECT t.index, coalesce((SELECT list(m.lemma ORDER BY m.pos) FROM m WHERE m.index = t.index), []::VARCHAR[])
       AS lemmas
FROM t
"""


# --- pair features ----------------------------------------------------------

def question_length_features(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned lengths of both questions of each current pair and their absolute difference."""
    df = letters_view(current_question_pairs(spark, tables, ["question1", "question2"]),
                      "question1", "question2", Q)
    return duplicate_scalars(df).select("pair_id", "len_a", "len_b", "length_diff")


QUESTION_LENGTH_FEATURES_SQL = f"""
WITH {q.CURRENT_PAIRS},
c AS (SELECT pair_id, {q.filled('question1', Q)} AS a, {q.filled('question2', Q)} AS b FROM current_pairs)
SELECT pair_id, CAST(length(a) AS INTEGER) AS len_a, CAST(length(b) AS INTEGER) AS len_b,
       CAST(abs(length(a) - length(b)) AS INTEGER) AS length_diff
FROM c
"""


def sentence_length_features(spark: SparkSession, tables: str) -> DataFrame:
    """Signed length difference and length ratio of the cleaned binary-inference sentences."""
    df = punctuation_view(load_table(spark, tables, "binary_nli_pairs"), "sentence1", "sentence2")
    return df.select("index", pf.text_length("clean_a").alias("len_a"), pf.text_length("clean_b").alias("len_b"),
                     pf.length_diff_signed("clean_a", "clean_b").alias("length_diff"),
                     pf.length_ratio("clean_a", "clean_b").alias("length_ratio"))


SENTENCE_LENGTH_FEATURES_SQL = f"""
WITH c AS (SELECT index, {q.punctuation('sentence1')} AS a, {q.punctuation('sentence2')} AS b
           FROM binary_nli_pairs)
SELECT index, CAST(length(a) AS INTEGER) AS len_a, CAST(length(b) AS INTEGER) AS len_b,
       CAST(length(a) - length(b) AS INTEGER) AS length_diff,
       CASE WHEN length(b) = 0 THEN 0.0 ELSE length(a) / length(b) END AS length_ratio
FROM c
"""


def token_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct tokens shared by the two questions of each current pair."""
    df = letters_view(current_question_pairs(spark, tables, ["question1", "question2"]),
                      "question1", "question2", Q)
    return df.select("pair_id", pf.token_overlap("tokens_a", "tokens_b").alias("overlap"))


TOKEN_OVERLAP_SQL = f"""
WITH {q.CURRENT_PAIRS}
SELECT pair_id, CAST({q.overlap(q.tokens(q.filled('question1', Q)), q.tokens(q.filled('question2', Q)))}
       AS INTEGER) AS overlap
FROM current_pairs
"""


def dice_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Dice-style token overlap ``2I / (nA + nB)`` of each three-way pair."""
    df = letters_view(load_table(spark, tables, "nli_pairs"), "sentence1", "sentence2", S)
    return df.select("pair_id", pf.overlap_dice("tokens_a", "tokens_b").alias("dice"))


DICE_OVERLAP_SQL = f"""
WITH t AS (SELECT pair_id, {q.tokens(q.filled('sentence1', S))} AS a, {q.tokens(q.filled('sentence2', S))} AS b
           FROM nli_pairs)
SELECT pair_id, CASE WHEN len(a) + len(b) = 0 THEN 0.0
                     ELSE 2.0 * {q.overlap('a', 'b')} / (len(a) + len(b)) END AS dice
FROM t
"""


def bag_jaccard_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Bag-style Jaccard ``I / (nA + nB - I)`` of the filtered binary-inference tokens."""
    df = punctuation_view(load_table(spark, tables, "binary_nli_pairs"), "sentence1", "sentence2")
    return df.select("index", pf.overlap_jaccard_bag("filtered_a", "filtered_b").alias("jaccard"))


def _sql_filtered_pairs() -> str:
    return (f"SELECT index, {q.no_stopwords(q.tokens(q.punctuation('sentence1')))} AS a, "
            f"{q.no_stopwords(q.tokens(q.punctuation('sentence2')))} AS b FROM binary_nli_pairs")


BAG_JACCARD_OVERLAP_SQL = f"""
WITH t AS ({_sql_filtered_pairs()}),
i AS (SELECT index, a, b, {q.overlap('a', 'b')} AS i FROM t)
SELECT index, CASE WHEN len(a) + len(b) - i = 0 THEN 0.0 ELSE i / (len(a) + len(b) - i) END AS jaccard FROM i
"""


def set_jaccard_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """True set Jaccard of the filtered binary-inference tokens."""
    df = punctuation_view(load_table(spark, tables, "binary_nli_pairs"), "sentence1", "sentence2")
    return df.select("index", pf.overlap_jaccard_set("filtered_a", "filtered_b").alias("jaccard"))


SET_JACCARD_OVERLAP_SQL = f"""
WITH t AS ({_sql_filtered_pairs()})
SELECT index, CASE WHEN len(a) = 0 OR len(b) = 0 THEN 0.0
                   ELSE {q.overlap('a', 'b')} / len(list_distinct(list_concat(a, b))) END AS jaccard
FROM t
"""


def edit_distance_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Character edit distance between the cleaned sentences of each three-way pair."""
    df = letters_view(load_table(spark, tables, "nli_pairs"), "sentence1", "sentence2", S)
    return df.select("pair_id", pf.edit_distance("clean_a", "clean_b").alias("edit_distance"))


EDIT_DISTANCE_PAIRS_SQL = f"""
SELECT pair_id, CAST(levenshtein({q.filled('sentence1', S)}, {q.filled('sentence2', S)}) AS INTEGER)
       AS edit_distance
FROM nli_pairs
"""


def negation_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Negation in each filtered binary-inference sentence and whether exactly one side has it."""
    df = nli2_scalars(punctuation_view(load_table(spark, tables, "binary_nli_pairs"), "sentence1", "sentence2"))
    return df.select("index", "neg_a", "neg_b", "mismatch")


NEGATION_FLAGS_SQL = f"""
WITH t AS ({_sql_filtered_pairs()}),
n AS (SELECT index, {q.negated('a')} AS neg_a, {q.negated('b')} AS neg_b FROM t)
SELECT index, CAST(neg_a AS INTEGER) AS neg_a, CAST(neg_b AS INTEGER) AS neg_b,
       CAST(CASE WHEN neg_a <> neg_b THEN 1 ELSE 0 END AS INTEGER) AS mismatch
FROM n
"""


def negation_flags_unfiltered(spark: SparkSession, tables: str) -> DataFrame:
    """Negation in each whole binary-inference sentence, contractions such as ``don't`` included.

    Tokens keep their apostrophes and stop words stay, so every negation word can match.
    """
    df = load_table(spark, tables, "binary_nli_pairs").select(
        "index", *[pf.has_negation(F.split(tx.clean_punctuation(c, keep="'"), " ")).alias(n)
                   for c, n in (("sentence1", "neg_a"), ("sentence2", "neg_b"))])
    return df.withColumn("mismatch", pf.negation_mismatch("neg_a", "neg_b"))


def _sql_words_with_apostrophes(column: str) -> str:
    """Words of a text; a private character stands in for the apostrophe while punctuation goes."""
    hidden = q.punctuation(f"replace({column}, '''', chr(57344))")
    return f"string_split(replace({hidden}, chr(57344), ''''), ' ')"


NEGATION_FLAGS_UNFILTERED_SQL = f"""
WITH t AS (SELECT index, {_sql_words_with_apostrophes('sentence1')} AS a, {_sql_words_with_apostrophes('sentence2')} AS b
           FROM binary_nli_pairs),
n AS (SELECT index, {q.negated('a')} AS neg_a, {q.negated('b')} AS neg_b FROM t)
SELECT index, CAST(neg_a AS INTEGER) AS neg_a, CAST(neg_b AS INTEGER) AS neg_b,
       CAST(CASE WHEN neg_a <> neg_b THEN 1 ELSE 0 END AS INTEGER) AS mismatch
FROM n
"""


def duplicate_pair_scalars(spark: SparkSession, tables: str) -> DataFrame:
    """The four scalar duplicate features of every unlabelled test pair."""
    df = letters_view(load_table(spark, tables, "question_pairs_test"), "question1", "question2", Q)
    return duplicate_scalars(df).select("test_id", "len_a", "len_b", "length_diff", "overlap")


DUPLICATE_PAIR_SCALARS_SQL = f"""
WITH c AS (SELECT test_id, {q.filled('question1', Q)} AS a, {q.filled('question2', Q)} AS b
           FROM question_pairs_test)
SELECT test_id, CAST(length(a) AS INTEGER) AS len_a, CAST(length(b) AS INTEGER) AS len_b,
       CAST(abs(length(a) - length(b)) AS INTEGER) AS length_diff,
       CAST({q.overlap(q.tokens('a'), q.tokens('b'))} AS INTEGER) AS overlap
FROM c
"""


def nli3_pair_scalars(spark: SparkSession, tables: str) -> DataFrame:
    """The seven scalar three-way features of every unlabelled test pair."""
    df = nli3_scalars(letters_view(load_table(spark, tables, "nli_pairs_test"), "sentence1", "sentence2", S))
    return df.select("index", "len_a", "len_b", "length_diff", "length_ratio", "overlap", "dice", "edit_distance")


NLI3_PAIR_SCALARS_SQL = f"""
WITH c AS (SELECT index, {q.filled('sentence1', S)} AS a, {q.filled('sentence2', S)} AS b FROM nli_pairs_test),
t AS (SELECT index, a, b, {q.tokens('a')} AS ta, {q.tokens('b')} AS tb FROM c)
SELECT index, CAST(length(a) AS INTEGER) AS len_a, CAST(length(b) AS INTEGER) AS len_b,
       CAST(abs(length(a) - length(b)) AS INTEGER) AS length_diff,
       CASE WHEN length(b) = 0 THEN 0.0 ELSE length(a) / length(b) END AS length_ratio,
       CAST({q.overlap('ta', 'tb')} AS INTEGER) AS overlap,
       CASE WHEN len(ta) + len(tb) = 0 THEN 0.0 ELSE 2.0 * {q.overlap('ta', 'tb')} / (len(ta) + len(tb)) END
         AS dice,
       CAST(levenshtein(a, b) AS INTEGER) AS edit_distance
FROM t
"""


def nli2_pair_scalars(spark: SparkSession, tables: str) -> DataFrame:
    """The seven scalar binary-inference features of every binary test pair."""
    df = nli2_scalars(punctuation_view(load_table(spark, tables, "binary_nli_pairs_test"),
                                       "sentence1", "sentence2"))
    return df.select("index", *NLI2_SCALAR_COLUMNS)


NLI2_PAIR_SCALARS_SQL = f"""
WITH c AS (SELECT index, {q.punctuation('sentence1')} AS ca, {q.punctuation('sentence2')} AS cb
           FROM binary_nli_pairs_test),
t AS (SELECT index, ca, cb, {q.no_stopwords(q.tokens('ca'))} AS a, {q.no_stopwords(q.tokens('cb'))} AS b FROM c),
i AS (SELECT *, {q.overlap('a', 'b')} AS i, {q.negated('a')} AS na, {q.negated('b')} AS nb FROM t)
SELECT index, CAST(length(ca) - length(cb) AS INTEGER) AS length_diff,
       CASE WHEN length(cb) = 0 THEN 0.0 ELSE length(ca) / length(cb) END AS length_ratio,
       CAST(i AS INTEGER) AS overlap,
       CASE WHEN len(a) + len(b) - i = 0 THEN 0.0 ELSE i / (len(a) + len(b) - i) END AS jaccard,
       CAST(na AS INTEGER) AS neg_a, CAST(nb AS INTEGER) AS neg_b,
       CAST(CASE WHEN na <> nb THEN 1 ELSE 0 END AS INTEGER) AS mismatch
FROM i
"""


def assemble_nli2_scalars(spark: SparkSession, tables: str) -> DataFrame:
    """The seven binary-inference scalars of each training row as one ordered feature array.

    Rows with a NULL or NaN feature are dropped, as the feature assembler
    of the binary-inference model skips them.
    """
    df = nli2_scalars(punctuation_view(load_table(spark, tables, "binary_nli_pairs"), "sentence1", "sentence2"))
    feats = F.array(*[F.col(c).cast("double") for c in NLI2_SCALAR_COLUMNS])
    ok = F.forall(feats, lambda v: v.isNotNull() & ~F.isnan(v))
    return df.select("index", feats.alias("features")).filter(ok)


# --- labels and stored outputs -------------------------------------------------

def encode_nli_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Three-way gold label text to its class index (anything unrecognised is neutral)."""
    df = load_table(spark, tables, "nli_pairs")
    return df.select("pair_id", "gold_label", lb.encode_nli_label("gold_label").alias("label"))


ENCODE_NLI_LABELS_SQL = """
SELECT pair_id, gold_label,
       CAST(CASE WHEN gold_label = 'entailment' THEN 0 WHEN gold_label = 'contradiction' THEN 1
            ELSE 2 END AS DOUBLE) AS label
FROM nli_pairs
"""


def encode_duplicate_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Duplicate flags of the current pairs as numbers: NULL to 0, unreadable text to NULL."""
    df = current_question_pairs(spark, tables, ["is_duplicate"])
    return df.select("pair_id", "is_duplicate", lb.encode_binary_label("is_duplicate").alias("label"))


ENCODE_DUPLICATE_LABELS_SQL = f"""
WITH {q.CURRENT_PAIRS}
SELECT pair_id, is_duplicate,
       CASE WHEN is_duplicate IS NULL THEN CAST(0 AS DOUBLE) ELSE TRY_CAST(trim(is_duplicate) AS DOUBLE) END AS label
FROM current_pairs
"""


def decode_nli_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Stored three-way class predictions mapped back to class names."""
    df = load_table(spark, tables, "pair_scores").filter(F.col("task") == "nli3")
    return df.select("score_id", "prediction", lb.decode_nli_label("prediction").alias("predicted_label"))


DECODE_NLI_PREDICTIONS_SQL = """
SELECT score_id, prediction,
       CASE WHEN prediction = 0 THEN 'entailment' WHEN prediction = 1 THEN 'contradiction'
            WHEN prediction = 2 THEN 'neutral' END AS predicted_label
FROM pair_scores WHERE task = 'nli3'
"""


def positive_probability(spark: SparkSession, tables: str) -> DataFrame:
    """The class-1 entry of every stored probability vector."""
    df = load_table(spark, tables, "pair_scores")
    return df.select("score_id", "task", lb.class_probability("probability", 1).alias("probability_1"))


POSITIVE_PROBABILITY_SQL = """
SELECT score_id, task, CASE WHEN len(probability) >= 2 THEN probability[2] END AS probability_1
FROM pair_scores
"""


# --- label-level summaries -----------------------------------------------------

def negation_by_label(spark: SparkSession, tables: str) -> DataFrame:
    """How often each side is negated, and sides disagree, per binary-inference label."""
    df = nli2_scalars(punctuation_view(load_table(spark, tables, "binary_nli_pairs").filter(
        F.col("label").isNotNull()), "sentence1", "sentence2"))
    return df.groupBy("label").agg(F.count(F.lit(1)).alias("pairs"), F.avg("neg_a").alias("share_neg_a"),
                                   F.avg("neg_b").alias("share_neg_b"), F.avg("mismatch").alias("share_mismatch"))


NEGATION_BY_LABEL_SQL = f"""
WITH t AS (SELECT index, label, {q.no_stopwords(q.tokens(q.punctuation('sentence1')))} AS a,
                  {q.no_stopwords(q.tokens(q.punctuation('sentence2')))} AS b
           FROM binary_nli_pairs WHERE label IS NOT NULL),
n AS (SELECT label, {q.negated('a')} AS na, {q.negated('b')} AS nb FROM t)
SELECT label, count(*) AS pairs, avg(na) AS share_neg_a, avg(nb) AS share_neg_b,
       avg(CASE WHEN na <> nb THEN 1 ELSE 0 END) AS share_mismatch
FROM n GROUP BY label
"""


def similarity_by_label(spark: SparkSession, tables: str) -> DataFrame:
    """Mean length gap, shared tokens, Dice overlap and edit distance per three-way gold label.

    One scan of the pair table, per-row features as projections, then one
    grouped aggregation with partial aggregation before the shuffle.
    """
    df = nli3_scalars(letters_view(load_table(spark, tables, "nli_pairs"), "sentence1", "sentence2", S))
    df = df.withColumn("label", lb.encode_nli_label("gold_label"))
    return df.groupBy("label").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("length_diff").alias("avg_length_diff"),
        F.avg("overlap").alias("avg_overlap"), F.avg("dice").alias("avg_dice"),
        F.avg("edit_distance").alias("avg_edit_distance"))


SIMILARITY_BY_LABEL_SQL = f"""
WITH c AS (SELECT {q.filled('sentence1', S)} AS a, {q.filled('sentence2', S)} AS b,
                  CAST(CASE WHEN gold_label = 'entailment' THEN 0 WHEN gold_label = 'contradiction' THEN 1
                       ELSE 2 END AS DOUBLE) AS label
           FROM nli_pairs),
t AS (SELECT *, {q.tokens('a')} AS ta, {q.tokens('b')} AS tb FROM c)
SELECT label, count(*) AS pairs, avg(abs(length(a) - length(b))) AS avg_length_diff,
       avg({q.overlap('ta', 'tb')}) AS avg_overlap,
       avg(CASE WHEN len(ta) + len(tb) = 0 THEN 0.0 ELSE 2.0 * {q.overlap('ta', 'tb')} / (len(ta) + len(tb)) END)
         AS avg_dice,
       avg(levenshtein(a, b)) AS avg_edit_distance
FROM t GROUP BY label
"""


def standardize_scalars(spark: SparkSession, tables: str) -> DataFrame:
    """The four duplicate scalars of all current pairs, centred and scaled by sample deviation.

    Means and deviations come from one global aggregate - a single row read
    back to the driver - and are applied as constants in a projection.
    """
    df = duplicate_scalars(letters_view(current_question_pairs(spark, tables, ["question1", "question2"]),
                                        "question1", "question2", Q))
    cols = ("len_a", "len_b", "length_diff", "overlap")
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                   *[F.stddev_samp(c).alias(f"s_{c}") for c in cols]).first()
    z = []
    for c in cols:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if not sd:
            z.append(F.lit(0.0).alias(f"z_{c}"))
        else:
            z.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(f"z_{c}"))
    return df.select("pair_id", *z)


STANDARDIZE_SCALARS_SQL = f"""
WITH {q.CURRENT_PAIRS},
c AS (SELECT pair_id, {q.filled('question1', Q)} AS a, {q.filled('question2', Q)} AS b FROM current_pairs),
f AS (SELECT pair_id, length(a) AS len_a, length(b) AS len_b, abs(length(a) - length(b)) AS length_diff,
             {q.overlap(q.tokens('a'), q.tokens('b'))} AS overlap FROM c),
s AS (SELECT avg(len_a) ma, stddev_samp(len_a) sa, avg(len_b) mb, stddev_samp(len_b) sb,
             avg(length_diff) md, stddev_samp(length_diff) sd, avg(overlap) mo, stddev_samp(overlap) so FROM f)
SELECT pair_id,
       CASE WHEN coalesce(sa, 0) = 0 THEN 0.0 ELSE (len_a - ma) / sa END AS z_len_a,
       CASE WHEN coalesce(sb, 0) = 0 THEN 0.0 ELSE (len_b - mb) / sb END AS z_len_b,
       CASE WHEN coalesce(sd, 0) = 0 THEN 0.0 ELSE (length_diff - md) / sd END AS z_length_diff,
       CASE WHEN coalesce(so, 0) = 0 THEN 0.0 ELSE (overlap - mo) / so END AS z_overlap
FROM f, s
"""
