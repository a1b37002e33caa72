"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

Every job takes the session and a folder with ``documents`` (``doc_id, text, lang, source``) and,
where named, ``benchmark``, ``embeddings`` and ``labels``, and returns a DataFrame.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlab.llm import (
    clusters, contamination, licenses, line_rules, mixing, neighbours, quality, repeats, secrets, tokens, toxicity,
)
from pairlab.llm.common import saved, utf8
from pairlab.llm.learning import key_remainder
from pairlab.llm.near_duplicates import near_duplicate_groups
from pairlab.sources.tables import load_table

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that each document names, with the places of the phrases that name them."""
    found = licenses.scan_licenses(load_table(spark, tables, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def token_counts(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of each document, and whether it is longer than a context of 512 tokens.

    ``tokenizers`` is the folder of tokenizer files; by default the one that TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        definition = f.read()
    counts = tokens.count_tokens(load_table(spark, tables, "documents"), definition)
    return counts.select("*", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the weighted mix takes from each document."""
    docs = load_table(spark, tables, "documents")
    sizes = saved(docs.select("doc_id", "source", mixing.word_count("text").alias("size")), "sizes")
    mixed = mixing.mix(sizes)
    return mixed.select("doc_id", "size", mixed["mix"]["source_size"].alias("source_size"),
                        mixed["mix"]["target"].alias("target"), (mixed["mix"]["copies"] * F.col("size")).alias("taken"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that repeat benchmark passages, and whether it counts as contaminated."""
    docs = load_table(spark, tables, "documents").select("doc_id", "text")
    found = contamination.find_benchmark(docs, load_table(spark, tables, "benchmark"))
    at = found["found"]
    return found.select(
        "doc_id", at["n_words"].alias("n_words"), contamination.hit_words(at).alias("n_hit"),
        F.size(at["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(at["items"], ","), 256).alias("items_sha256"),
        contamination.is_contaminated(at).alias("contaminated"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of each document, learned from labels outside the held-out fifth of the keys."""
    docs, labels = load_table(spark, tables, "documents"), load_table(spark, tables, "labels")
    score = quality.fit_quality(docs, labels.filter(key_remainder("doc_id", 5) != 0))
    scored = docs.select("doc_id", (key_remainder("doc_id", 5) == 0).alias("held_out"), score(utf8("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of each document, learned from labels outside the held-out third of the keys."""
    docs, labels = load_table(spark, tables, "documents"), load_table(spark, tables, "labels")
    score = toxicity.fit_toxicity(docs, labels.filter(key_remainder("doc_id", 3) != 1))
    scored = docs.select("doc_id", (key_remainder("doc_id", 3) == 1).alias("held_out"), score(utf8("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in each document: counts by kind and the places of all spans."""
    found = secrets.find_secrets(load_table(spark, tables, "documents").select("doc_id", "text"))
    counts = [secrets.count_kind(F.col("secrets"), k).alias(f"n_{name}") for k, (name, *_) in enumerate(secrets.PATTERNS)]
    spans = F.col("secrets")
    return found.select("doc_id", *counts, F.sha2(secrets.written(spans, len(secrets.PATTERNS)), 256).alias("base_sha256"),
                        secrets.written(spans).alias("spans"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of each document, named by its smallest document id."""
    return near_duplicate_groups(load_table(spark, tables, "documents"))


def repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """What each document loses when strings of 400 bytes that occur elsewhere are removed."""
    cut = repeats.remove_repeats(load_table(spark, tables, "documents"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return cut.select("doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    vectors = load_table(spark, tables, "embeddings")
    return neighbours.nearest(vectors, F.col("vec_id") % 100 == 0)


def centroid_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of each vector among 16, its squared distance, and how close clusters are on the whole."""
    assigned, centroids = clusters.cluster_vectors(load_table(spark, tables, "embeddings"))
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    name = F.element_at(F.array(*map(F.lit, names)) if names else F.array(F.lit("")), F.col("cluster") + 1)
    return clusters.with_inertia(assigned).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", name.alias("centroid_sha256"))


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Word, sign and repetition counts of each document, and whether the quality rules keep it."""
    judged = line_rules.judge(load_table(spark, tables, "documents"))
    return judged.select("doc_id", *line_rules.COUNTS, "base_failed", "kept", "n_removed")
