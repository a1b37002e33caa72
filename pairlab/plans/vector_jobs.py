"""Term-vector jobs: hashed term counts, vocabularies, counts, IDF, TF-IDF, word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlab.functions import text as tx
from pairlab.operators import vocabulary as vc
from pairlab.plans import sql_snippets as q
from pairlab.plans.views import current_question_pairs, letters_view, punctuation_view
from pairlab.session import job_dir
from pairlab.sources.tables import load_table

# Largest vocabulary of the binary-inference term counts.
NLI2_VOCABULARY_SIZE = 262144


def hashed_term_counts(spark: SparkSession, tables: str, num_features: int = 1000) -> DataFrame:
    """Each current question's filtered tokens counted into ``num_features`` hash buckets, per side."""
    df = letters_view(current_question_pairs(spark, tables, ["question1", "question2"]),
                      "question1", "question2", tx.EMPTY_QUESTION, stopwords=True)
    sides = df.select("pair_id", F.explode(F.array(
        F.struct(F.lit("a").alias("side"), F.col("filtered_a").alias("tokens")),
        F.struct(F.lit("b").alias("side"), F.col("filtered_b").alias("tokens")))).alias("_s")) \
        .select("pair_id", "_s.side", "_s.tokens")
    counts = vc.hashed_counts(sides.withColumn("_k", F.struct("pair_id", "side")), "_k", "tokens", num_features)
    return counts.select("_k.pair_id", "_k.side", "bucket", "count")


def _combined_view(spark: SparkSession, tables: str) -> DataFrame:
    return punctuation_view(load_table(spark, tables, "binary_nli_pairs"), "sentence1", "sentence2", combined=True)


def fit_vocabulary(spark: SparkSession, tables: str, size: int = 300) -> DataFrame:
    """The ``size``-term unigram vocabulary of three-way first sentences, with tf and df."""
    df = letters_view(load_table(spark, tables, "nli_pairs"), "sentence1", "sentence2", tx.EMPTY_SENTENCE,
                      stopwords=True)
    return vc.fit_vocabulary(df, "filtered_a", size=size, min_df=2)


def _sql_term_stats(row_tokens: str) -> str:
    return f"""
r AS ({row_tokens}),
e AS (SELECT rid, unnest(toks) AS term FROM r),
s AS (SELECT term, count(*) AS tf, count(DISTINCT rid) AS df FROM e GROUP BY term)"""


FIT_VOCABULARY_SQL = f"""
WITH {_sql_term_stats(f"SELECT pair_id AS rid, {q.no_stopwords(q.tokens(q.filled('sentence1', tx.EMPTY_SENTENCE)))} AS toks FROM nli_pairs")},
v AS (SELECT term, tf, df FROM s WHERE df >= 2 ORDER BY tf DESC, term LIMIT 300)
SELECT term, CAST(row_number() OVER (ORDER BY tf DESC, term) - 1 AS INTEGER) AS idx, tf, df FROM v
"""

_COMBINED_TEXT_SQL = f"({q.punctuation('sentence1')} || ' ' || {q.punctuation('sentence2')})"
_COMBINED_TOKENS_SQL = f"SELECT index AS rid, {q.no_stopwords(q.tokens(_COMBINED_TEXT_SQL))} AS toks FROM binary_nli_pairs"


def _combined_vocabulary(df: DataFrame) -> DataFrame:
    return vc.fit_vocabulary(df, "filtered_ab", size=NLI2_VOCABULARY_SIZE, min_df=2)


def count_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Sparse vocabulary term counts of every combined binary-inference view."""
    df = _combined_view(spark, tables)
    vocab = _combined_vocabulary(df)
    return vc.count_terms(df, "index", "filtered_ab", vocab)


COUNT_VECTORS_SQL = f"""
WITH {_sql_term_stats(_COMBINED_TOKENS_SQL)},
v AS (SELECT term, CAST(row_number() OVER (ORDER BY tf DESC, term) - 1 AS INTEGER) AS term_index
      FROM s WHERE df >= 2 QUALIFY term_index < 262144)
SELECT e.rid AS index, e.term, v.term_index, count(*) AS count FROM e JOIN v USING (term)
GROUP BY e.rid, e.term, v.term_index
"""


def idf_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Inverse document frequency of each vocabulary term of the combined binary-inference view."""
    df = _combined_view(spark, tables)
    vocab = _combined_vocabulary(df)
    rows = df.count()
    return vc.idf_weights(vocab, rows).select("term", F.col("idx").alias("term_index"), "df", "idf")


IDF_WEIGHTS_SQL = f"""
WITH {_sql_term_stats(_COMBINED_TOKENS_SQL)},
m AS (SELECT count(*) AS m FROM binary_nli_pairs),
v AS (SELECT term, CAST(row_number() OVER (ORDER BY tf DESC, term) - 1 AS INTEGER) AS term_index, df
      FROM s WHERE df >= 2 QUALIFY term_index < 262144)
SELECT term, term_index, df, ln((m + 1.0) / (df + 1.0)) AS idf FROM v, m
"""


def tfidf_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Combined-view term counts weighted by inverse document frequency, per row and term."""
    df = _combined_view(spark, tables)
    vocab = _combined_vocabulary(df)
    weights = vc.idf_weights(vocab, df.count()).select("term", "idf")
    counts = vc.count_terms(df, "index", "filtered_ab", vocab)
    return counts.join(weights, "term").select(
        "index", "term", (F.col("count") * F.col("idf")).alias("tfidf"))


TFIDF_VECTORS_SQL = f"""
WITH {_sql_term_stats(_COMBINED_TOKENS_SQL)},
m AS (SELECT count(*) AS m FROM binary_nli_pairs),
v AS (SELECT term, CAST(row_number() OVER (ORDER BY tf DESC, term) - 1 AS INTEGER) AS term_index, df
      FROM s WHERE df >= 2 QUALIFY term_index < 262144),
c AS (SELECT e.rid, e.term, count(*) AS n FROM e JOIN v USING (term) GROUP BY e.rid, e.term)
SELECT c.rid AS index, c.term, c.n * ln((m + 1.0) / (v.df + 1.0)) AS tfidf FROM c JOIN v USING (term), m
"""


def word2vec_word_vectors(spark: SparkSession, tables: str, dim: int = 100, seed: int = 42,
                          num_partitions: int = 1) -> DataFrame:
    """Skip-gram word vectors of the combined binary-inference view, with exact occurrence counts.

    The per-row embeddings (average of word vectors over all tokens) are
    written as a side output under the session's shared folder.
    ``num_partitions`` > 1 trains in parallel at the cost of exact
    repeatability across partitionings.
    """
    from pyspark.ml.feature import Word2Vec
    from pyspark.ml.functions import vector_to_array

    df = _combined_view(spark, tables).select("index", "filtered_ab")
    w2v = Word2Vec(vectorSize=dim, minCount=2, windowSize=5, seed=seed, numPartitions=num_partitions,
                   inputCol="filtered_ab", outputCol="embedding")
    model = w2v.fit(df)
    side = job_dir(spark, "word2vec_row_embeddings")
    model.transform(df).select("index", vector_to_array("embedding").alias("embedding")) \
        .write.mode("errorifexists").parquet(side)
    stats = vc.term_stats(df, "filtered_ab").filter(F.col("tf") >= 2)
    vectors = model.getVectors().select("word", vector_to_array("vector").alias("vector"))
    return stats.select(F.col("term").alias("word"), F.col("tf").alias("occurrences")) \
        .join(vectors, "word").select("word", "occurrences", "vector")
