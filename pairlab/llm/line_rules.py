"""Quality rules on repeated text: inside a document, and lines that many documents of a host share.

Menus, notices and footers stand on many pages of one host.  Every line is normalised (lower case,
digits as 0, no signs) and hashed, and the different documents of a host that hold it are counted.
Lines on too many of them are taken out, and a document that loses most of its words is rejected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairlab.llm.common import free_name, mixed, prefix_hashes, runs, saved, slice_hashes, utf8

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
_CONTINUED = bytes(range(0x80, 0xC0))
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_BLANKED = bytes(32 if b in SPACE else b for b in range(256))


def repeated_words(text: bytes, size: int = 8) -> int:
    """How many words stand in a run of ``size`` words that the text holds twice or more."""
    starts, stops = runs(np.frombuffer(text.translate(_BLANKED), np.uint8) != 32)
    windows = len(starts) - size + 1
    if windows < 2:
        return 0
    words = slice_hashes(prefix_hashes(np.frombuffer(text, np.uint8)), starts, stops)
    hashes = np.zeros(windows, np.uint64)
    for i in range(size):
        hashes = mixed(hashes + words[i:windows + i] * np.uint64(2 * i + 3))
    _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[which] > 1)
    covered = np.zeros(len(starts) + 1, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + size, -1)
    return int((np.cumsum(covered)[:-1] > 0).sum())


def _lines(text: bytes) -> Iterator[tuple[bytes, int, int]]:
    """Lines with a word: as they are, their number of words, and the hash of the normalised line (0 if only signs)."""
    for line in text.split(b"\n"):
        if words := len(line.split()):
            plain = b" ".join(line.translate(_PLAIN).split())
            yield line, words, int.from_bytes(hashlib.blake2b(plain, digest_size=8).digest(), "little", signed=True) if plain else 0


def describe(text: bytes | None) -> tuple:
    """Counts of one text, and the hashes of its different lines with their words."""
    text = text or b""
    lines, seen, repeated = {}, set(), 0
    for line, words, plain in _lines(text):
        repeated += line in seen
        seen.add(line)
        if plain:
            lines[plain] = lines.get(plain, 0) + words
    return (len(text.split()), len(text.translate(None, SPACE + _CONTINUED)), len(text) - len(text.translate(None, SYMBOLS)),
            repeated, repeated_words(text), list(lines), list(lines.values()))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_DESCRIPTION = T.StructType([*(T.StructField(c, T.LongType()) for c in COUNTS),
                             T.StructField("lines", T.ArrayType(T.LongType())), T.StructField("words", T.ArrayType(T.LongType()))])


@F.pandas_udf(_DESCRIPTION)
def _described(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([describe(t) for t in texts], columns=_DESCRIPTION.names)


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", least: int = 20,
          share: float = 0.01, left: float = 0.5) -> DataFrame:
    """What the lines and words of each document say: one narrow row per row of ``docs``.

    ``key, same`` (a hash of the text), the number of words, their characters, signs such as ``#`` or ``|``, lines equal
    to an earlier one, words in repeated runs of eight, ``removed`` and ``n_removed`` (lines, as
    hashes, and their words, that are on more than ``least`` different documents of the host and on
    more than ``share`` of them), ``base_failed`` (under 20 words, or over 30% of them in repeated
    runs) and ``kept``: not failed, and with ``left`` or more of its words outside removed lines.

    Documents of the same text count once, so copies and repeated rows make no line frequent.  NULL
    is a host of its own, and a NULL or empty text has no words and fails.  Other columns are not read.
    """
    rows = saved(docs.select(F.col(key).alias("key"), F.col(host).alias("host"), F.xxhash64(text).alias("same"),
                             _described(utf8(text)).alias("d"), F.monotonically_increasing_id().alias("at"))
                 .select("key", "host", "same", "at", "d.*"), "lines")
    # A line is known by one hash over host and line, which spreads the lines of a large host.
    lines = (rows.select("at", "host", "same", F.explode(F.arrays_zip("lines", "words")).alias("l"))
             .select("at", "host", "same", "l.*").withColumn("line", F.xxhash64("host", "lines")))
    hosts = rows.groupBy("host").agg(F.count_distinct("same").alias("size")).withColumnRenamed("host", "of")
    often = (lines.groupBy("line").agg(F.count_distinct("same").alias("on"), F.any_value("host").alias("host"))
             .filter(F.col("on") > least).join(hosts, F.col("host").eqNullSafe(F.col("of")))
             .filter(F.col("on") > share * F.col("size")).select("line"))
    lost = (lines.join(saved(often, "frequent_lines"), "line").groupBy("at")
            .agg(F.sum("words").alias("n_removed"), F.collect_list("lines").alias("removed")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rest = F.col("n_words") - F.col("n_removed")
    return (rows.join(lost, "at", "left").fillna(0, ["n_removed"])
            .select(F.col("key").alias(key), "same", *COUNTS, "removed", "n_removed", failed.alias("base_failed"),
                    (~failed & (rest >= left * F.col("n_words"))).alias("kept")))


@F.pandas_udf(T.StringType())
def _without(texts: pd.Series, removed: pd.Series) -> pd.Series:
    def cut(text: bytes, lines: np.ndarray) -> str:
        lines = set(lines)
        gone = {line for line, _, plain in _lines(text) if plain in lines}
        return b"\n".join(line for line in text.split(b"\n") if line not in gone).decode()

    return pd.Series([cut(t, r) for t, r in zip(texts, removed)], dtype=object)


def keep_good(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", **limits: float) -> DataFrame:
    """The documents that :func:`judge` keeps, without the lines that too many documents of their host share.

    Columns stay as they are but for ``text``.  Repeated rows all stay or all go.
    """
    own, same, cut = (free_name(docs, c) for c in ("own", "same", "cut"))
    kept = (judge(docs, key, text, host, **limits).filter("kept").groupBy(F.col(key).alias(own), F.col("same").alias(same))
            .agg(F.any_value("removed").alias(cut)))
    found = docs.join(kept, F.col(key).eqNullSafe(F.col(own)) & (F.xxhash64(text) == F.col(same)))
    changed = F.when(F.col(cut).isNull(), F.col(text)).otherwise(_without(utf8(text), F.coalesce(cut, F.array().cast("array<long>"))))
    return found.select(*[changed.alias(c) if c == text else F.col(c) for c in docs.columns])
