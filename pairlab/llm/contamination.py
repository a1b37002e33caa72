"""Benchmark passages inside documents: a prefix-filtered join of word windows.

Every benchmark item is cut into windows of consecutive words (an item shorter than a window is
one window).  Only exact containment counts, so a window's filter prefix is a single word: the
rarest of its words over all documents.  A document is joined with the index at its occurrences
of such rare words; the word's place in the window and both lengths fix where the window would
have to start, and only there are the words compared.

The index is sent to every task in blocks of a bounded number of words, so its size never
depends on the benchmark; each block is held against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairlab.llm.common import free_name, saved, utf8, words_of
from pairlab.llm.licenses import word_rarity

FOUND = "struct<n_words: long, hits: array<struct<start: int, stop: int>>, items: array<string>>"


def _blocks(items: DataFrame, item: str, text: str, most: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """Items with their words, in blocks of about ``most`` words."""
    block, held = [], 0
    for name, value in items.select(F.col(item).cast("string"), utf8(text)).toLocalIterator():
        words = words_of(bytes(value)) if value else []
        if words:
            block.append((name, words))
            held += len(words)
        if held >= most:
            yield block
            block, held = [], 0
    yield block


def window_index(block: list[tuple[str | None, list[bytes]]], size: int, rarity: dict[bytes, float]) -> dict:
    """Rarest word -> (its place, window length) -> window -> items."""
    index: dict[bytes, dict[tuple[int, int], dict[bytes, set]]] = {}
    for name, words in block:
        for start in range(max(1, len(words) - size + 1)):
            window = words[start:start + size]
            place = max(range(len(window)), key=lambda i: (rarity[window[i]], window[i], -i))
            found = index.setdefault(window[place], {}).setdefault((place, len(window)), {})
            found.setdefault(b" ".join(window), set()).add(name)
    return index


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _join(index: Broadcast) -> Column:
    @F.pandas_udf(FOUND)
    def match(texts: pd.Series, hits: pd.Series, items: pd.Series) -> pd.DataFrame:
        rare, out = index.value, []
        for text, spans, names in zip(texts, hits, items):
            words = words_of(text)
            spans = [] if spans is None else [(s["start"], s["stop"]) for s in spans]
            names = set() if names is None else set(names)
            if rare and not rare.keys().isdisjoint(words):
                for i, word in enumerate(words):
                    for (place, size), windows in rare.get(word, {}).items():
                        start = i - place
                        if start >= 0 and start + size <= len(words):
                            owners = windows.get(b" ".join(words[start:start + size]))
                            if owners:
                                spans.append((start, start + size))
                                names |= owners
            out.append((len(words), [{"start": a, "stop": b} for a, b in _merged(spans)],
                        sorted(n for n in names if n is not None)))
        return pd.DataFrame(out, columns=["n_words", "hits", "items"])

    return match


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                   item_text: str = "text", window: int = 13, block_words: int = 1_000_000) -> DataFrame:
    """``docs`` with a struct column ``found``: ``n_words``, ``hits`` and ``items``.

    ``hits`` are the merged word ranges that lie inside an occurring window, ``items`` the distinct
    non-NULL ids, as text, of items with such a window.  Items without words match nothing; an item
    without an id still marks words.  NULL texts have no words.  Rows and other columns are kept.
    """
    found = free_name(docs, "found")
    out = docs.withColumn(found, F.lit(None).cast(FOUND))
    done = 0
    for block in _blocks(benchmark, item, item_text, block_words):
        rarity = word_rarity(docs, text, frozenset(w for _, words in block for w in words))
        index = docs.sparkSession.sparkContext.broadcast(window_index(block, window, rarity))
        if done:
            out = saved(out, "contamination")
        out = out.withColumn(found, _join(index)(utf8(text), F.col(found)["hits"], F.col(found)["items"]))
        done += 1
    return out


def is_contaminated(found: Column, times: int = 20) -> Column:
    """Whether hit words are at least one in ``times`` of a document's words."""
    hit = hit_words(found)
    return (hit > 0) & (hit * times >= found["n_words"])


def hit_words(found: Column) -> Column:
    return F.aggregate(found["hits"], F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
