"""What the corpus operators share: words of a text, written tables, free column names."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlab.session import job_dir

# Words are runs of ASCII digits and letters and of every non-ASCII character.  In UTF-8 all
# bytes of a non-ASCII character are above 0x7F, so one byte table lower-cases A-Z and turns
# every other ASCII character into a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a UTF-8 text; none for NULL."""
    return text.translate(_WORD_BYTES).split() if text else []


def utf8(column: str) -> Column:
    """A text column as UTF-8 bytes, the form in which it is handed to Python."""
    return F.col(column).cast("string").cast("binary")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder that all executors share, and read back."""
    spark = df.sparkSession
    path = job_dir(spark, f"llm/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Hand texts to Python at most ``rows`` at a time in this session, if more were set.

    Texts differ in length by orders of magnitude, and a worker holds a whole batch several times over.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def rows_of(batches: Iterator) -> Iterator[tuple]:
    """Rows of Arrow record batches as tuples of Python values."""
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of True in a boolean array."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LETTERS = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.concatenate(([np.uint64(1)], np.cumprod(np.full(n, base, np.uint64), dtype=np.uint64)))


class _Powers:
    """Powers of the hash base and of its inverse, kept as long as the longest text so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            cls.up, cls.down = _powers(_ODD, 2 * n), _powers(_INVERSE, 2 * n)
        return cls.up, cls.down


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes with their bits well spread."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`slice_hashes` gets the hash of any slice of the bytes."""
    up, _ = _Powers.of(len(data))
    return np.concatenate(([np.uint64(0)], np.cumsum(_LETTERS[data] * up[:len(data)], dtype=np.uint64)))


def slice_hashes(prefix: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of the slices ``starts[i]:stops[i]``, equal for equal bytes wherever they stand."""
    _, down = _Powers.of(len(prefix))
    return mixed((prefix[stops] - prefix[starts]) * down[starts] + (stops - starts).astype(np.uint64))


def shingle_hashes(text: bytes | None, size: int = 5) -> np.ndarray:
    """Hashes of each run of ``size`` words, in order; a shorter text that has words is one run."""
    data = np.frombuffer((text or b"").translate(_WORD_BYTES), np.uint8)
    starts, stops = runs(data != 32)
    if not len(starts):
        return np.empty(0, np.uint64)
    words = slice_hashes(prefix_hashes(data), starts, stops)
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = mixed(out + words[i:len(words) - size + 1 + i] * np.uint64(2 * i + 3))
    return out
