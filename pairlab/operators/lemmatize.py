"""Token lemmatisation through a caller-supplied (form, lemma) lexicon.

The lexicon is reduced to one lemma per form (the smallest non-NULL lemma in
code-point order; repeated rows and NULL lemmas ignored, forms matched
exactly and case-sensitively).  It is joined by token - by broadcast where
Spark finds it small enough - and rows are reassembled in token order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lexicon_map(lexicon: DataFrame, form: str = "form", lemma: str = "lemma") -> DataFrame:
    """One row per form with its lemma."""
    return (lexicon.filter(F.col(lemma).isNotNull()).groupBy(F.col(form).alias("form"))
            .agg(F.min(lemma).alias("lemma")))


def lemmatize(df: DataFrame, key: str, tokens: str, lexicon: DataFrame, output: str = "lemmas") -> DataFrame:
    """Add ``output``: each token replaced by its lemma, unknown tokens unchanged.

    ``key`` must be unique and never NULL.  The result keeps the length and
    order of the tokens; NULL tokens give an empty list.
    """
    exploded = df.select(key, F.posexplode_outer(tokens).alias("_pos", "_tok"))
    mapped = exploded.join(lexicon_map(lexicon).withColumnRenamed("form", "_tok"), "_tok", "left")
    regrouped = mapped.groupBy(key).agg(F.array_sort(F.filter(
        F.collect_list(F.struct("_pos", F.coalesce("lemma", "_tok").alias("_lemma"))),
        lambda s: s["_pos"].isNotNull())).alias("_sorted"))
    lemmas = regrouped.select(key, F.transform("_sorted", lambda s: s["_lemma"]).alias(output))
    return df.join(lemmas, key, "left")
