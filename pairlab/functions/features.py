"""Pair similarity features as native Spark column expressions.

``A`` and ``B`` are token lists, ``nA``/``nB`` their sizes counting repeats and
``I`` the number of *distinct* tokens they share.  The Dice and bag-Jaccard
ratios divide a distinct count by non-distinct sizes on purpose: that is the
definition the trained models were built with, so identical texts with
repeated words score below 1.  :func:`overlap_jaccard_set` is the true set
measure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairlab.functions._col import as_col

# Words that mark a negated sentence, as the binary-inference model checks
# them.  After punctuation cleaning and stop-word removal only never, none,
# nobody, nothing, neither, nowhere, hardly, scarcely and barely can still
# match; the rest are kept so the flag also works on unfiltered tokens.
NEGATION_WORDS: tuple[str, ...] = (
    "no", "not", "never", "none", "nobody", "nothing", "neither", "nor",
    "nowhere", "hardly", "scarcely", "barely", "doesn't", "isn't", "wasn't",
    "shouldn't", "wouldn't", "couldn't", "won't", "can't", "don't",
)


def text_length(text) -> Column:
    """Characters (code points) in the text."""
    return F.length(as_col(text))


def length_diff_abs(a, b) -> Column:
    return F.abs(F.length(as_col(a)) - F.length(as_col(b)))


def length_diff_signed(a, b) -> Column:
    return F.length(as_col(a)) - F.length(as_col(b))


def length_ratio(a, b) -> Column:
    """Length of A over length of B as a double; 0.0 when B is empty."""
    la, lb = F.length(as_col(a)), F.length(as_col(b))
    return F.when(lb == 0, F.lit(0.0)).otherwise(la.cast("double") / lb)


def token_overlap(a, b) -> Column:
    """``I``: distinct tokens present in both lists (the empty token counts)."""
    return F.size(F.array_intersect(as_col(a), as_col(b)))


def overlap_dice(a, b, overlap=None) -> Column:
    """``2I / (nA + nB)``; 0.0 when both lists are empty."""
    i = token_overlap(a, b) if overlap is None else as_col(overlap)
    denom = F.size(as_col(a)) + F.size(as_col(b))
    return F.when(denom == 0, F.lit(0.0)).otherwise((2.0 * i) / denom)


def overlap_jaccard_bag(a, b, overlap=None) -> Column:
    """``I / (nA + nB - I)``; 0.0 when the denominator is 0."""
    i = token_overlap(a, b) if overlap is None else as_col(overlap)
    denom = F.size(as_col(a)) + F.size(as_col(b)) - i
    return F.when(denom == 0, F.lit(0.0)).otherwise(i.cast("double") / denom)


def overlap_jaccard_set(a, b) -> Column:
    """Set Jaccard ``|A ∩ B| / |A ∪ B|``; 0.0 when either list is NULL or empty."""
    ca, cb = as_col(a), as_col(b)
    ratio = F.size(F.array_intersect(ca, cb)).cast("double") / F.size(F.array_union(ca, cb))
    empty = ca.isNull() | cb.isNull() | (F.size(ca) == 0) | (F.size(cb) == 0)
    return F.when(empty, F.lit(0.0)).otherwise(ratio)


def edit_distance(a, b) -> Column:
    """Character Levenshtein distance (insert, delete, substitute each cost 1)."""
    return F.levenshtein(as_col(a), as_col(b))


def has_negation(tokens, words=NEGATION_WORDS) -> Column:
    """1 when any token is a negation word, else 0; NULL tokens give 0."""
    lit_words = F.array(*[F.lit(w) for w in words])
    return F.coalesce(F.arrays_overlap(as_col(tokens), lit_words), F.lit(False)).cast("int")


def negation_mismatch(neg_a, neg_b) -> Column:
    """1 when exactly one side is negated."""
    return (as_col(neg_a) != as_col(neg_b)).cast("int")
