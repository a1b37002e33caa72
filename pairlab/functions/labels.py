"""Label encoding, class decoding, probability access and keyed hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairlab.functions._col import as_col

# Three-way inference classes in class-index order.
NLI_CLASSES: tuple[str, ...] = ("entailment", "contradiction", "neutral")

TWO_POW_32 = 4294967296.0


def encode_nli_label(gold, classes=NLI_CLASSES, default: float | None = 2.0) -> Column:
    """Exact, case-sensitive class name to index; anything else (NULL too) to ``default``."""
    g = as_col(gold)
    expr = None
    for i, name in enumerate(classes):
        expr = (F.when(g == name, F.lit(float(i))) if expr is None
                else expr.when(g == name, F.lit(float(i))))
    return expr.otherwise(F.lit(default).cast("double"))


# A number in digits; a cast alone would also take forms such as 1d, NaN and inf.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def encode_binary_label(flag, default: float | None = 0.0) -> Column:
    """NULL flag to ``default``; other text, trimmed, read as a number.

    Text that is not a number gives NULL, so such rows can be left out of
    training instead of silently becoming a class.
    """
    f = as_col(flag)
    return (F.when(f.isNull(), F.lit(default).cast("double"))
            .when(F.trim(f).rlike(DECIMAL_NUMBER), F.trim(f).try_cast("double")))


def decode_nli_label(prediction, classes=NLI_CLASSES) -> Column:
    """Class index back to its name; unknown indices and NULL give NULL."""
    p = as_col(prediction)
    expr = None
    for i, name in enumerate(classes):
        expr = (F.when(p == float(i), F.lit(name)) if expr is None
                else expr.when(p == float(i), F.lit(name)))
    return expr


def class_probability(probability, index: int = 1) -> Column:
    """Entry ``index`` (from 0) of a probability array; NULL when absent.

    Accepts an ``array<double>`` column.  ML vectors should go through
    :func:`pyspark.ml.functions.vector_to_array` first.
    """
    return F.get(as_col(probability), index)


def keyed_unit(key, seed: int = 42, salt: str | None = None) -> Column:
    """A reproducible uniform value in [0, 1) derived from a row key.

    The first eight hex digits of ``md5('<seed>:<key>')`` (or
    ``md5('<salt>:<seed>:<key>')``) read as an unsigned 32-bit number over
    2^32.  It depends only on the key and seed, never on partitioning.
    """
    parts = [F.lit(f"{seed}:"), as_col(key).cast("string")]
    if salt is not None:
        parts.insert(0, F.lit(f"{salt}:"))
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def keyed_fold(key, k: int = 5, seed: int = 42) -> Column:
    """Cross-validation fold in ``0..k-1`` from the key, salted apart from sampling."""
    return F.floor(keyed_unit(key, seed, salt="fold") * k).cast("int")
