"""Distributed CSV exports of predictions and metric summaries.

Predictions are written by every task in parallel - no rows pass through
the driver.  Fields holding the separator, quotes or line breaks are quoted
with quotes doubled, and leading or trailing spaces are kept, so text with
tabs, quotes, newlines or padding reads back unchanged.  NULL is written as
an empty unquoted field and the empty string as ``""``, so the two stay
apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlab.functions._col import as_col

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def array_json(values) -> Column:
    """An ``array<double>`` as JSON text such as ``[0.874,0.126]``; NULL stays NULL."""
    c = as_col(values)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.to_json(c))


def vector_json(vector) -> Column:
    """An ML vector as JSON array text of its values in order."""
    from pyspark.ml.functions import vector_to_array

    return array_json(vector_to_array(as_col(vector)))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a CSV folder with a header to a new ``path``; returns the path."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet to a new ``path`` and read back, so that later uses don't compute it again."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Read side: an unquoted empty field is NULL, a quoted empty field the empty string.
NULL_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a folder written by :func:`write_csv` back (strings unless ``schema``)."""
    reader = spark.read.options(header="true", escape='"', multiLine="true", nullValue=NULL_MARK,
                                ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_predictions(df: DataFrame, path: str, probability_col: str = "probability") -> str:
    """Write a prediction table; an array or vector probability becomes JSON text."""
    dtype = df.schema[probability_col].dataType.simpleString() if probability_col in df.columns else ""
    if dtype.startswith("array"):
        df = df.withColumn(probability_col, array_json(probability_col))
    elif probability_col in df.columns and dtype not in ("string", "double"):
        df = df.withColumn(probability_col, vector_json(probability_col))
    return write_csv(df, path)


def write_metrics(summary: DataFrame, path: str, order_col: str = "metric_order") -> str:
    """Write a small metric summary as one CSV file, rows in ``order_col`` order."""
    out = summary.repartition(1).sortWithinPartitions(order_col).drop(order_col)
    return write_csv(out, path)
