"""Removal of long byte strings that occur more than once in a corpus.

A string of ``window`` bytes is routed by its content: by the smallest hash among its
32-byte pieces.  Neighbouring strings mostly share that smallest piece, so a text falls into runs of starts
with one route each, about one run for every 185 bytes.  Equal strings always share a route, and
each start belongs to one run only.

* A route that one run takes, without repeating itself, holds nothing that occurs twice.
* Runs with the same bytes repeat each other wholly.
* Only routes with different runs need a look inside.  Their bytes are indexed together, many
  routes at a time, by a run-length compressed Burrows-Wheeler transform: match lengths are worked
  out at the ends of its runs alone, and the matching statistics of all other places follow by
  streaming over the text, as a match shortens by one with each step.
* A route with very many different runs, or very long ones, would not fit one index; its strings are
  counted one by one by their hashes, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairlab.llm.common import prefix_hashes, runs, saved, slice_hashes, utf8

PIECE = 32


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least (or greatest) of each ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def routes(text: bytes, window: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts with the same route: route, first start, length, digest, own repeats.

    The last flag says that the routing piece itself occurs more than once, so that strings of one
    run may equal each other.
    """
    n = len(text)
    if n < window:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    prefix = prefix_hashes(np.frombuffer(text, np.uint8))
    at = np.arange(n - PIECE + 1)
    pieces = slice_hashes(prefix, at, at + PIECE)
    width = window - PIECE + 1
    least = _sliding(pieces, width, np.minimum)
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    last = np.r_[first[1:], len(least)]
    edge = np.zeros(width - 1, np.uint64)
    chosen = pieces[_sliding(np.r_[edge, least, edge], width, np.maximum) == pieces]
    values, counts = np.unique(chosen, return_counts=True)
    again = np.isin(least[first], values[counts > 1])
    digest = slice_hashes(prefix, first, last - 1 + window)
    return least[first].view(np.int64), first, last - first, digest.view(np.int64), again


_ROUTES = T.StructType([T.StructField(n, T.ArrayType(t)) for n, t in (
    ("route", T.LongType()), ("start", T.IntegerType()), ("size", T.IntegerType()), ("digest", T.LongType()),
    ("again", T.BooleanType()))])
_SPANS = "array<struct<a: int, b: int>>"


@F.pandas_udf(T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("removed", T.ArrayType(
    T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))),
    T.StructField("kept", T.BinaryType())]))
def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Texts without the bytes of the spans."""
    out = []
    for text, found in zip(texts, spans):
        gone = np.zeros(len(text), bool)
        for s in found if found is not None else ():
            gone[s["a"]:s["b"]] = True
        data = np.frombuffer(text, np.uint8)
        out.append((len(text), [{"start": int(a), "stop": int(b)} for a, b in zip(*runs(gone))], data[~gone].tobytes()))
    return pd.DataFrame(out, columns=["n_bytes", "removed", "kept"])


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())])))
def _ranges(starts: pd.Series) -> pd.Series:
    """Whole numbers as ranges of neighbours."""
    out = []
    for found in starts:
        at = np.sort(np.asarray(found))
        cuts = np.flatnonzero(np.diff(at) > 1) + 1
        out.append([{"a": int(r[0]), "b": int(r[-1]) + 1} for r in np.split(at, cuts)])
    return pd.Series(out)


def match_lengths(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each place of the joined texts, the longest match that starts at any other place.

    Returns these lengths and the place where each text starts.  Matches end with their text.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64)
    ends = starts + sizes - 1
    symbols[ends] = 256 + np.arange(len(texts))  # every text ends with a sign of its own
    n = len(symbols)
    # Ranks of all places by their next 1, 3, 9, ... symbols, until all places differ.
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    levels, step = [(1, rank)], 1
    times = 3 if n < 1 << 20 else 2
    while rank.max() < n - 1:
        key = rank + 1
        for i in range(1, times):
            later = np.zeros(n, np.int64)
            if i * step < n:
                later[:n - i * step] = rank[i * step:] + 1
            key = key * (n + 1) + later
        rank = np.unique(key, return_inverse=True)[1].astype(np.int64)
        step *= times
        levels.append((step, rank))
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)

    def shared(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        length = np.zeros(len(i), np.int64)
        for size, ranks in reversed(levels):
            for _ in range(times - 1 if size < step else 1):
                p, q = i + length, j + length
                inside = (p < n) & (q < n)
                same = inside & (ranks[np.where(inside, p, 0)] == ranks[np.where(inside, q, 0)])
                length += np.where(same, size, 0)
        return length

    before = symbols[order - 1]  # the transform; its first symbol wraps around
    before[order == 0] = -1
    edge = np.flatnonzero(before[1:] != before[:-1])  # the last row of each run but the final one
    at_edge = shared(order[edge], order[edge + 1])
    best = np.zeros(n, np.int64)
    for rows, outer in ((edge + 1, 0), (edge, n - 1)):  # matches with the row before, and after
        known = np.zeros(n, np.int64)
        places = order[rows]
        known[places] = at_edge + places
        known[order[outer]] = max(known[order[outer]], order[outer])
        best = np.maximum(best, np.maximum.accumulate(known) - np.arange(n))
    return best, starts


def _indexed(window: int, most: int):
    """Repeated starts of each run, from partitions sorted by route."""
    def judge(frames: list[pd.DataFrame]) -> pd.DataFrame:
        part = pd.concat(frames, ignore_index=True)
        best, starts = match_lengths(list(part["bytes"]))
        found = []
        for s, size, copies in zip(starts, part["size"], part["copies"]):
            a, b = runs(best[s:s + size] >= window) if copies < 2 else ([0], [size])
            found.append([{"a": int(x), "b": int(y)} for x, y in zip(a, b)])
        return part[["route", "digest"]].assign(spans=found)

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in frames:
            for _, part in frame.groupby("route", sort=True):
                if size > most and held[-1]["route"].iloc[0] != part["route"].iloc[0]:
                    yield judge(held)
                    held, size = [], 0
                held.append(part)
                size += int(part["bytes"].str.len().sum())
        if held:
            yield judge(held)

    return scan


def _udfs(window: int):
    @F.pandas_udf(_ROUTES)
    def routed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[c.tolist() for c in routes(t or b"", window)] for t in texts],
                            columns=_ROUTES.names)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def strings(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            at = np.arange(len(t) - window + 1)
            out.append(slice_hashes(prefix_hashes(np.frombuffer(t, np.uint8)), at, at + window).view(np.int64))
        return pd.Series(out)

    return routed, strings


def _repeated_runs(docs: DataFrame, found: DataFrame, window: int, index_bytes: int, most_runs: int, strings) -> DataFrame:
    """``route, digest, spans``: the starts, inside each run, of strings that occur more than once."""
    kinds = saved(found.groupBy("route", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.max("again").alias("again"), F.any_value("size").alias("size"),
        F.min(F.struct("row", "start")).alias("seen")), "runs")
    n, size = F.count(F.lit(1)), F.sum(F.col("size") + (window - 1))
    per_route = kinds.groupBy("route").agg(((n > most_runs) | (size > 2 * index_bytes)).alias("large"), n.alias("kinds"),
                                           F.max("again").alias("inner")).filter("kinds > 1 or inner").drop("kinds", "inner")
    whole = F.array(F.struct(F.lit(0).alias("a"), F.col("size").alias("b"))).cast(_SPANS)
    plain = kinds.filter("copies > 1").join(per_route, "route", "left_anti").select("route", "digest", whole.alias("spans"))
    mixed = kinds.join(per_route, "route").select("route", "digest", "copies", "size", "large", "seen.*")
    wanted = mixed.groupBy("row").agg(F.collect_list(F.struct("route", "digest", "copies", "size", "large", "start")).alias("w"))
    # Equal rows are cut once.
    cut = docs.join(wanted, "row").dropDuplicates(["row"]).select("text", F.explode("w").alias("w")).select(
        "w.*", F.substring(F.col("text"), F.col("w.start") + 1, F.col("w.size") + window - 1).alias("bytes"))
    cut = saved(cut.drop("start"), "open_runs")
    small = (cut.filter(~F.col("large")).repartition("route").sortWithinPartitions("route")
             .mapInPandas(_indexed(window, index_bytes), f"route long, digest long, spans {_SPANS}"))
    each = cut.filter("large").select(
        "route", "digest", "copies", F.posexplode(strings("bytes")).alias("a", "string"))
    often = each.groupBy("string").agg(F.sum("copies").alias("n")).filter("n > 1").select("string")
    counted = each.join(often, "string").groupBy("route", "digest").agg(F.collect_set("a").alias("starts")).select(
        "route", "digest", _ranges("starts").alias("spans"))
    return plain.union(small).union(counted)


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", window: int = 400,
                   index_bytes: int = 400_000, most_runs: int = 1000) -> DataFrame:
    """What is left of each text without the bytes of strings that also start anywhere else.

    Returns ``key``, ``n_bytes``, ``removed`` (merged byte ranges) and ``kept`` (the remaining
    bytes, joined) for every row.  All strings of ``window`` bytes of the UTF-8 texts are judged on
    the input; none crosses documents, overlaps count.  NULL and shorter texts keep all they have;
    repeated rows repeat each other.  ``index_bytes`` and ``most_runs`` bound the size of an index
    and change no result.
    """
    routed, strings = _udfs(window)
    whole = F.coalesce(utf8(text), F.lit(b""))
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(key), F.col(text)).alias("row"), whole.alias("text"))
    found = rows.select("row", routed("text").alias("r")).select("row", F.explode(F.arrays_zip(
        *[F.col(f"r.{n}").alias(n) for n in _ROUTES.names])).alias("r")).select("row", "r.*")
    found = saved(found, "routes")
    verdicts = _repeated_runs(rows.select("row", "text"), found, window, index_bytes, most_runs, strings)
    spans = (found.join(verdicts, ["route", "digest"]).select("row", "start", F.explode("spans").alias("s"))
             .select("row", (F.col("start") + F.col("s.a")).alias("a"), (F.col("start") + F.col("s.b") + window - 1).alias("b"))
             .groupBy("row").agg(F.collect_set(F.struct("a", "b")).alias("spans")))
    result = rows.join(spans, "row", "left").select("key", _cut("text", "spans").alias("c"))
    return result.select(F.col("key").alias(key), "c.*")
