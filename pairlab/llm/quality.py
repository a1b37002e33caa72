"""Text quality by pairwise ranking.

A Bradley-Terry model gives every document a strength that is linear in its features; the chance
that a good document is preferred to a poor one is the logistic function of the difference of
their strengths.  Weights are learned from pairs of a good and a poor document by logistic loss
on feature differences.  Documents below a quantile of strengths, the share of poor documents
among those learned from, count as poor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairlab.llm.common import utf8, words_of
from pairlab.llm.learning import newton, scorer
from pairlab.session import job_dir
from pairlab.sources.writers import stored


def form(text: bytes | None) -> np.ndarray:
    """Features of a whole text's form: shares of characters, and how much it repeats itself."""
    text = text or b""
    size = max(1, len(text))
    bytes_ = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / size
    words = words_of(text)
    n = max(1, len(words))
    lines = [line for line in text.split(b"\n") if line]
    common = max(np.unique(np.array([hash(w) for w in words]), return_counts=True)[1]) / n if words else 0.0
    signs = np.r_[bytes_[10], bytes_[32:48], bytes_[58:65], bytes_[91:97], bytes_[123:128]]
    upper, lower, digits = bytes_[65:91].sum(), bytes_[97:123].sum(), bytes_[48:58].sum()
    shares = np.r_[signs, upper, lower, digits, signs[2:].sum()]
    return np.r_[np.sqrt(shares), np.minimum(1, shares * 20), len(set(words)) / n, common, np.sqrt(common),
                 len(set(lines)) / max(1, len(lines)), np.log1p(len(words)), np.log1p(len(words)) ** 2 / 10,
                 sum(map(len, words)) / n / 10, float(not words), float(len(words) < 20)]


def pair_differences(x: np.ndarray, good: np.ndarray, each: int, seed: int = 5) -> np.ndarray:
    """Feature differences of good and poor documents, ``each`` pairs for every document."""
    random = np.random.default_rng(seed)
    high, low = np.flatnonzero(good == 1), np.flatnonzero(good == 0)
    a = np.r_[np.repeat(high, each), random.choice(high, each * len(low))]
    b = np.r_[random.choice(low, each * len(high)), np.repeat(low, each)]
    return x[a] - x[b]


def _dealt(docs: DataFrame, labels: DataFrame, rows: int, label: str, text: str, key: str) -> DataFrame:
    """Features and labels of all labelled documents, in groups of about ``rows``, each packed into one row."""
    @F.pandas_udf("array<float>")
    def computed(texts: pd.Series) -> pd.Series:
        return pd.Series([form(t).astype(np.float32) for t in texts])

    known = labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).alias("label"))
    groups = -(-known.count() // rows) or 1
    # Features are far smaller than texts, so they are what is sent to the labels, at any number of labels.
    found = docs.select(F.col(key).alias("key"), computed(utf8(text)).alias("x")).join(known.hint("merge"), "key").select(
        "key", F.col("label").cast("double").alias("label"), "x")

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key", kind="stable")
        return pd.DataFrame({"x": [np.stack(group["x"]).astype(np.float32).tobytes()], "good": [group["label"].to_numpy(np.float64).tobytes()]})

    dealt = found.groupBy(F.pmod(F.xxhash64("key"), F.lit(groups))).applyInPandas(packed, "x binary, good binary")
    return stored(dealt, job_dir(docs.sparkSession, "quality_features"))


def _total(dealt: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all groups of what ``part`` gives for a group's features and labels."""
    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for x, good in zip(batch["x"], batch["good"]):
                good = np.frombuffer(good)
                values = part(np.frombuffer(x, np.float32).reshape(len(good), -1).astype(np.float64), good)
                yield pd.DataFrame({"i": np.arange(values.size), "v": values.ravel()})

    found = dealt.mapInPandas(parts, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).orderBy("i").collect()
    return np.array([r["v"] for r in found])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 10_000, label: str = "quality", cut: float = 0.3,
                text: str = "text", key: str = "doc_id", pairs: int = 4) -> Callable[[Column], Column]:
    """A column function from UTF-8 text to a quality score from 0 to 1, poor below ``cut``.

    Fitted on all labelled documents, in ``pairs`` pairs each.  Pairs are formed within groups of about ``rows``
    documents, and only sums over the groups reach the driver.  Without labels of both
    classes every document scores 0.5.  NULL and empty texts are scored like any other.
    """
    dealt = _dealt(docs, labels, rows, label, text, key)
    sums = _total(dealt, lambda x, good: np.r_[len(x), np.sum(good == 0), x.sum(0)])
    if not len(sums) or sums[1] in (0, sums[0]):
        return scorer(form, lambda x: np.full(len(x), 0.5))
    n, middle = int(sums[0]), sums[2:] / sums[0]
    spread = np.sqrt(_total(dealt, lambda x, good: np.square(x - middle).sum(0)) / n) + 1e-3

    def slope(weights: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Gradient and curvature of the logistic loss of a group's pairs, each pair counted in both directions."""
        def of_group(x: np.ndarray, good: np.ndarray) -> np.ndarray:
            if len(set(good)) < 2:
                return np.zeros((len(weights) + 1, len(weights)))
            d = pair_differences((x - middle) / spread, good, pairs)
            p = 1 / (1 + np.exp(-np.clip(d @ weights, -30, 30)))
            return 2 * np.vstack([d.T @ (1 - p), (d * (p * (1 - p))[:, None]).T @ d])
        return of_group

    weights = newton(lambda w: _total(dealt, slope(w)).reshape(-1, len(w)), len(middle), penalty=5.0)

    def strengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for x in batch["x"]:
                yield pd.DataFrame({"s": (np.frombuffer(x, np.float32).reshape(-1, len(middle)) - middle) / spread @ weights})

    # The strength below which as many documents lie as are poor, between its two neighbours in rank.
    place = (n - 1) * sums[1] / n
    ranks = [(int(place) + 0.5) / n, (min(int(place) + 1, n - 1) + 0.5) / n]
    low, high = dealt.mapInPandas(strengths, "s double").agg(F.percentile_approx("s", ranks, 1_000_000)).first()[0]
    shift = np.log(cut / (1 - cut)) - (low + (high - low) * (place - int(place)))
    return scorer(form, lambda x: 1 / (1 + np.exp(-np.clip((x - middle) / spread @ weights + shift, -30, 30))))
