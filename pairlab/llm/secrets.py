"""Secret scans in DataFrame operations only: fixed patterns plus a character Markov test.

Three patterns find keys assigned to a telling name, access key ids and long hexadecimal runs.
Other long strings are judged by two character Markov models, one of random strings and one of
ordinary identifiers: a string is a secret if its characters follow each other rather as in the
former, by the mean log-likelihood ratio of its character pairs.  Both models are counted from
samples of the corpus itself that the fixed patterns label: what they match is random, other long
strings are ordinary.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairlab.llm.common import free_name

# Kind, pattern, the group whose length counts, and its least length.  The patterns take whole
# runs, and what is too short is dropped afterwards; for the last two, asking for the length
# inside the pattern finds the same runs.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
KINDS = (*(p[0] for p in PATTERNS), "random")
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/=_-"
_CHAR = r"[A-Za-z0-9+/=_-]"
# Long strings, from their first character on.
CANDIDATE = rf"(?<!{_CHAR}){_CHAR}{{12,}}"
# Ruled lines and other repeated signs have fewer different characters than a random string.
LEAST_DIFFERENT = 5
_SPANS = "array<struct<start: int, kind: int, stop: int>>"


def _matches(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0, keep=None) -> Column:
    """Spans of the leftmost non-overlapping matches, in code points.

    Splitting at the pattern gives the gaps between the matches, so adding up lengths of gaps and
    matches gives the places.
    """
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    inner = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(gaps.alias("gap"), found.alias("match"), inner.alias("inner"))
    none = F.from_json(F.lit("[]"), _SPANS)

    def add(state: Column, part: Column) -> Column:
        start = (state["at"] + F.length(part["gap"])).cast("int")
        stop = (start + F.coalesce(F.length(part["match"]), F.lit(0))).cast("int")
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"))
        good = part["match"].isNotNull() & (F.length(part["inner"]) >= least)
        if keep is not None:
            good = good & keep(part["match"])
        return F.struct(stop.alias("at"), F.when(good, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def fit_markov(docs: DataFrame, text: str = "text", sample_rows: int = 4000) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each pair of characters.

    The models are fitted on the strings of about ``sample_rows`` documents.  Their tables have one
    cell per pair of :data:`ALPHABET` and one added count per cell.
    """
    rows = docs.count()
    sample = docs.select(F.col(text).alias("text")).sample(min(1.0, sample_rows / max(rows, 1)), seed=7)
    secret = F.concat(*[F.regexp_extract_all("text", F.lit(p), F.lit(g)) for _, p, g, _ in PATTERNS])
    long = F.regexp_extract_all("text", F.lit(_CHAR + "{8,}"), F.lit(0))
    labelled = sample.select(F.explode(F.concat(
        F.transform(F.filter(secret, lambda s: F.length(s) >= 12),
                    lambda s: F.struct(s.alias("s"), F.lit(1).alias("random"))),
        F.transform(F.filter(F.array_except(long, secret), lambda s: ~s.rlike("[0-9a-f]{16,}|AKIA")),
                    lambda s: F.struct(s.alias("s"), F.lit(0).alias("random"))))).alias("x")).select("x.*")
    pairs = labelled.select("random", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("s") - 1), lambda i: F.substring(F.col("s"), i, F.lit(2)))).alias("pair"))
    counts = {(r["random"], r["pair"]): r["n"] for r in pairs.groupBy("random", "pair")
              .agg(F.count(F.lit(1)).alias("n")).filter(F.col("pair").rlike(f"^{_CHAR}{{2}}$")).collect()}

    def logs(random: int) -> list[float]:
        out = []
        for a in ALPHABET:
            row = [counts.get((random, a + b), 0) + 1 for b in ALPHABET]
            out += [math.log(n / sum(row)) for n in row]
        return out

    return [round(r - o, 2) for r, o in zip(logs(1), logs(0))]


def _ratio(characters: Column, table: Column) -> Column:
    """Mean log-likelihood ratio of the pairs of neighbouring characters."""
    def add(state: Column, character: Column) -> Column:
        at = F.instr(F.lit(ALPHABET), character)
        pair = F.element_at(table, ((state["last"] - 1) * len(ALPHABET) + at).cast("int"))
        return F.struct(at.alias("last"), F.when(state["last"] > 0, state["total"] + pair).otherwise(0.0).alias("total"))

    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("total"))
    return F.aggregate(characters, start, add, lambda s: s["total"]) / (F.size(characters) - 1)


def _is_random(string: Column, table: Column, margin: float) -> Column:
    characters = F.split(string, "")
    return (_ratio(characters, table) > margin) & (F.size(F.array_distinct(characters)) >= LEAST_DIFFERENT)


def find_secrets(docs: DataFrame, text: str = "text", ratios: list[float] | None = None, margin: float = 0.5) -> DataFrame:
    """``docs`` with a column ``secrets``: spans of each whole text, by start, then kind.

    A span has ``start`` and ``stop`` in code points and ``kind``, its place in :data:`KINDS`.
    Strings that the Markov test finds are left out where a fixed pattern already covers them.
    NULL and empty texts have no spans.  Rows and other columns are kept.
    """
    ratios = fit_markov(docs, text) if ratios is None else ratios
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    fixed, random, out = (free_name(docs, n) for n in ("fixed", "random", "secrets"))
    found = docs.withColumn(fixed, F.concat(*[
        _matches(whole, p, k, group, least) for k, (_, p, group, least) in enumerate(PATTERNS)]))
    found = found.withColumn(random, _matches(whole, CANDIDATE, len(PATTERNS),
                                              keep=lambda s: _is_random(s, table, margin)))
    extra = F.filter(F.col(random), lambda r: ~F.exists(
        F.col(fixed), lambda f: (f["start"] < r["stop"]) & (r["start"] < f["stop"])))
    return found.withColumn(out, F.array_sort(F.concat(F.col(fixed), extra))).drop(fixed, random)


def count_kind(spans: Column, kind: int) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: Column, kinds: int = len(KINDS)) -> Column:
    """Spans of the first ``kinds`` kinds as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.filter(spans, lambda s: s["kind"] < kinds), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    def step(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"),
                        F.when(apart, F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(
        text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
