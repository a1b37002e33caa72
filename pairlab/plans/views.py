"""Prepared text views of the pair tables, shared by features, models and reports.

Each task sees its text one way:

* duplicate questions and three-way inference use the *letters* path -
  missing text becomes a sentinel, everything but ASCII letters and white
  space becomes a space, then raw whitespace tokens;
* binary inference uses the *punctuation* path - cleaned, collapsed text,
  whitespace tokens minus English stop words.

The helpers add ``clean_a``/``clean_b``, ``tokens_a``/``tokens_b`` (and
``filtered_*`` where stop words are removed) to any DataFrame holding the two
text columns, as plain projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlab.functions import features as pf
from pairlab.functions import text as tx
from pairlab.operators.latest import current_pairs
from pairlab.sources.tables import load_table


def letters_view(df: DataFrame, a: str, b: str, sentinel: str, stopwords: bool = False) -> DataFrame:
    """Add clean_*, tokens_* (and filtered_* with ``stopwords``) on the letters path."""
    out = df.withColumns({
        "clean_a": tx.fill_empty_text(a, sentinel),
        "clean_b": tx.fill_empty_text(b, sentinel),
    }).withColumns({"tokens_a": tx.tokenize("clean_a"), "tokens_b": tx.tokenize("clean_b")})
    if stopwords:
        out = out.withColumns({"filtered_a": tx.remove_stopwords("tokens_a"),
                               "filtered_b": tx.remove_stopwords("tokens_b")})
    return out


def punctuation_view(df: DataFrame, a: str, b: str, combined: bool = False) -> DataFrame:
    """Add clean_*, tokens_*, filtered_* (and the combined view) on the punctuation path."""
    out = df.withColumns({"clean_a": tx.clean_punctuation(a), "clean_b": tx.clean_punctuation(b)})
    cols = {"tokens_a": tx.tokenize("clean_a"), "tokens_b": tx.tokenize("clean_b")}
    if combined:
        cols["clean_ab"] = tx.combine_text("clean_a", "clean_b")
    out = out.withColumns(cols)
    cols = {"filtered_a": tx.remove_stopwords("tokens_a"), "filtered_b": tx.remove_stopwords("tokens_b")}
    if combined:
        cols["tokens_ab"] = tx.tokenize("clean_ab")
    out = out.withColumns(cols)
    if combined:
        out = out.withColumn("filtered_ab", tx.remove_stopwords("tokens_ab"))
    return out


def duplicate_scalars(df: DataFrame) -> DataFrame:
    """len_a, len_b, length_diff, overlap on a letters view."""
    return df.withColumns({
        "len_a": pf.text_length("clean_a"),
        "len_b": pf.text_length("clean_b"),
        "length_diff": pf.length_diff_abs("clean_a", "clean_b"),
        "overlap": pf.token_overlap("tokens_a", "tokens_b"),
    })


def nli3_scalars(df: DataFrame) -> DataFrame:
    """The seven three-way scalars on a letters view."""
    out = duplicate_scalars(df)
    return out.withColumns({
        "length_ratio": pf.length_ratio("clean_a", "clean_b"),
        "dice": pf.overlap_dice("tokens_a", "tokens_b", overlap="overlap"),
        "edit_distance": pf.edit_distance("clean_a", "clean_b"),
    })


def nli2_scalars(df: DataFrame) -> DataFrame:
    """The seven binary-inference scalars on a punctuation view."""
    out = df.withColumns({
        "length_diff": pf.length_diff_signed("clean_a", "clean_b"),
        "length_ratio": pf.length_ratio("clean_a", "clean_b"),
        "overlap": pf.token_overlap("filtered_a", "filtered_b"),
        "neg_a": pf.has_negation("filtered_a"),
        "neg_b": pf.has_negation("filtered_b"),
    })
    return out.withColumns({
        "jaccard": pf.overlap_jaccard_bag("filtered_a", "filtered_b", overlap="overlap"),
        "mismatch": pf.negation_mismatch("neg_a", "neg_b"),
    })


NLI2_SCALAR_COLUMNS = ("length_diff", "length_ratio", "overlap", "jaccard", "neg_a", "neg_b", "mismatch")
NLI3_SCALAR_COLUMNS = ("len_a", "len_b", "length_diff", "length_ratio", "overlap", "dice", "edit_distance")
DUPLICATE_SCALAR_COLUMNS = ("len_a", "len_b", "length_diff", "overlap")


def current_question_pairs(spark, tables: str, columns=None) -> DataFrame:
    """The latest delivery of each question pair, read from ``tables``."""
    return current_pairs(load_table(spark, tables, "question_pairs"), columns=columns)


def duplicate_labelled(df: DataFrame, flag: str = "is_duplicate") -> DataFrame:
    """Add ``label``: NULL flag read as 0, text read as a number; keep labels 0 and 1."""
    from pairlab.functions.labels import encode_binary_label

    return df.withColumn("label", encode_binary_label(flag)).filter(F.col("label").isin(0.0, 1.0))
