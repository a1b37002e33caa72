"""Loading the pair tables.

Tables are Parquet datasets named after the table inside one folder
(``<folder>/<name>.parquet``).  Reads are plain ``spark.read.parquet`` so
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAIR_TABLES: tuple[str, ...] = (
    "question_pairs", "question_pairs_test", "nli_pairs", "nli_pairs_test",
    "binary_nli_pairs", "binary_nli_pairs_test",
)

# First (key) column of each pair table.
PAIR_TABLE_KEYS: dict[str, str] = {
    "question_pairs": "pair_id",
    "question_pairs_test": "test_id",
    "nli_pairs": "pair_id",
    "nli_pairs_test": "index",
    "binary_nli_pairs": "index",
    "binary_nli_pairs_test": "index",
}

# The two raw text columns of each pair table.
PAIR_TABLE_TEXTS: dict[str, tuple[str, str]] = {
    "question_pairs": ("question1", "question2"),
    "question_pairs_test": ("question1", "question2"),
    "nli_pairs": ("sentence1", "sentence2"),
    "nli_pairs_test": ("sentence1", "sentence2"),
    "binary_nli_pairs": ("sentence1", "sentence2"),
    "binary_nli_pairs_test": ("sentence1", "sentence2"),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
