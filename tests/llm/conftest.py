"""Documents that the tests of the corpus operators share."""

from __future__ import annotations

import os

import pandas as pd
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", None if r[1] is None else len(r[1])) for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def table(folder: str, name: str) -> pd.DataFrame:
    """A table as pandas, every integer column kept exact."""
    import pyarrow.parquet as pq

    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas(integer_object_nulls=True)
