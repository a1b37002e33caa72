"""From raw documents to a training mix: toxicity, duplicates, benchmark passages, secrets, weights.

Each stage takes the session, the documents that the stage before it kept and the folder of
tables, and returns documents.  All but the last return the columns that they were given.  Whole
texts are read, however long; other columns may have any name, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlab.llm import contamination, mixing, near_duplicates, secrets, toxicity
from pairlab.llm.common import free_name, saved, small_batches, utf8
from pairlab.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject (score below 0.7).

    NULL and empty texts stay, and so does or goes every repeated row alike.
    """
    small_batches(spark)
    every, labels = load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels")
    score = toxicity.fit_toxicity(every, labels)
    return docs.filter(score(utf8("text")) < 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near duplicates.

    Texts without words (NULL, empty or signs only) and rows without an id stay; of rows that repeat
    an id that stays, one does.
    """
    small_batches(spark)
    return near_duplicates.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark passages.

    Texts without words stay, and repeated rows are judged alike.  An empty benchmark removes nothing.
    """
    small_batches(spark)
    found = contamination.find_benchmark(docs, load_table(spark, sf_dir, "benchmark"))
    at = found[found.columns[-1]]
    return found.filter(~contamination.is_contaminated(at)).select(*[found[c] for c in docs.columns])


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with ``[SECRET]`` in place of each secret and ``n_chars`` counted anew there.

    NULL and empty texts stay as they are, and repeated rows are changed alike.
    """
    found = secrets.find_secrets(docs)
    spans = found[found.columns[-1]]
    text = secrets.redacted(found["text"], spans)
    size = F.when(F.size(spans) > 0, F.length(text)).otherwise(found["n_chars"]).cast(docs.schema["n_chars"].dataType)
    changed = {"text": text.alias("text"), "n_chars": size.alias("n_chars")}
    return found.select(*[changed.get(c, found[c]) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix takes them, with ``copy`` counting from 1.

    Only sizes and sources are put in order; texts stay where they are until the copies are joined to
    them.  NULL and empty texts have size 0: they do not change what is taken, and come as often as
    their place in the order says.  Repeated rows are drawn one by one.
    """
    row, copies = free_name(docs, "row"), free_name(docs, "copies")
    placed = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    sizes = saved(placed.select(F.col(row).alias("row"), "doc_id", "source", mixing.word_count("text").alias("size")), "sizes")
    mixed = mixing.mix(sizes)
    taken = mixed.select(F.col("row").alias(row), mixed["mix"]["copies"].cast("int").alias(copies)).filter(F.col(copies) > 0)
    # Hashing the narrow side spares the texts a sort.
    found = placed.join(taken.hint("shuffle_hash"), row)
    return found.select(
        *docs.columns, F.explode(F.sequence(F.lit(1), F.col(copies))).alias(free_name(docs, "copy")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, each on the written result of the one before."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
