"""Labelled samples and small linear models, shared by the document classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairlab.llm.common import utf8

Features = Callable[[bytes | None], np.ndarray]


def key_remainder(key: str, parts: int) -> Column:
    """crc32 of a key's text, modulo ``parts``; NULL keys count as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, text: str = "text",
                   key: str = "doc_id") -> DataFrame:
    """``key, label, text`` of up to ``rows`` documents labelled 0 or 1, chosen by a hash of the key."""
    chosen = (labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull())
              .select(F.col(key).alias("key"), F.col(label).alias("label"))
              .orderBy(F.xxhash64("key"), "key").limit(rows))
    return docs.select(F.col(key).alias("key"), utf8(text).alias("text")).join(F.broadcast(chosen), "key")


def labelled_features(docs: DataFrame, labels: DataFrame, label: str, features: Features, rows: int,
                      text: str = "text", key: str = "doc_id") -> tuple[np.ndarray, np.ndarray]:
    """Features and 0/1 labels of up to ``rows`` labelled documents, chosen by a hash of the key.

    Only these keys and their feature rows reach the driver, so ``rows`` bounds both.
    """
    @F.pandas_udf("array<float>")
    def computed(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).astype(np.float32) for t in texts])

    found = labelled_texts(docs, labels, label, rows, text, key).select("key", "label", computed("text").alias("x")).collect()
    if not found:
        return np.empty((0, 0)), np.empty(0)
    found.sort(key=lambda r: r["key"])
    return np.array([r["x"] for r in found], dtype=np.float64), np.array([r["label"] for r in found], dtype=np.float64)


def newton(slope: Callable[[np.ndarray], np.ndarray], size: int, penalty: float, steps: int = 30) -> np.ndarray:
    """Ridge weights by Newton's method; ``slope`` gives the gradient of the fit, then the rows of its curvature."""
    w = np.zeros(size)
    for _ in range(steps):
        gradient, *curvature = slope(w)
        step = np.linalg.solve(np.array(curvature) + penalty * np.eye(size), gradient - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a ridge logistic regression, ``y`` in 0 to 1."""
    def slope(w: np.ndarray) -> np.ndarray:
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        return np.vstack([x.T @ (y - p), (x * (p * (1 - p))[:, None]).T @ x])

    return newton(slope, x.shape[1], penalty, steps)


def scorer(features: Features, score: Callable[[np.ndarray], np.ndarray]) -> Callable[[Column], Column]:
    """A column function from UTF-8 text to a score, a batch of texts at a time."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(score(np.stack([features(t) for t in texts])) if len(texts) else [], dtype="float64")

    return scored
