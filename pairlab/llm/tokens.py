"""Token counts of whole documents under a byte-level BPE tokenizer, without token ids.

A byte-level tokenizer first splits a text into pre-tokens (a word with its leading space, a run
of digits, of signs or of white space) and then cuts each pre-token into pieces on its own.  So a
document's token count is the sum, over its distinct pre-tokens, of frequency times pieces, and
the pieces of a pre-token need counting only once for the whole corpus.

A bounded dictionary of frequent pre-tokens, taken from a sample, is sent to every task and
settles most of a document on the spot.  It only saves shuffling: every other pre-token goes
through an ordinary join with the table of distinct pre-tokens, and the counts are exact
whatever the sample holds.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlab.llm.common import saved

# The byte-level split in the terms of Python's own pattern module, which reads these characters
# as the tokenizer does: letters, digits, signs and white space of the common scripts.
_SPLIT = re.compile(r" ?[^\W\d_]+|'(?:s|t|re|ve|m|ll|d)| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# Texts with any other character are split by the tokenizer itself.
UNCOMMON = re.compile(
    "[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-ɐͰ-ͷΆ-ϿЀ-ԯ"
    "‐-‧ぁ-ゖァ-ヺ一-龥가-힣]"
)
_LONGEST_SHARED = 48


def _loaded(definition: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def splitter(definition: str) -> Callable[[str], tuple[Counter, int]]:
    """A function from a text to its pre-token frequencies and its number of special tokens."""
    described = json.loads(definition)
    before = described.get("pre_tokenizer") or {}
    if (described.get("normalizer") or before.get("type") != "ByteLevel" or before.get("add_prefix_space")
            or not before.get("use_regex", True)):
        raise ValueError("only byte-level tokenizers without normalizer or prefix space are supported")
    added = described.get("added_tokens") or []
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError("added tokens that strip or need whole words are not supported")
    special = "|".join(re.escape(t["content"]) for t in sorted(added, key=lambda t: -len(t["content"])))
    special = re.compile(special) if special else None
    own = _loaded(definition).pre_tokenizer

    def pre_tokens(text: str) -> list[str]:
        if UNCOMMON.search(text):
            return [text[a:b] for _, (a, b) in own.pre_tokenize_str(text)]
        return _SPLIT.findall(text)

    def split(text: str) -> tuple[Counter, int]:
        if special is None or not special.search(text):
            return Counter(pre_tokens(text)), 0
        parts, found = special.split(text), Counter()
        for part in parts:
            found.update(pre_tokens(part))
        return found, len(parts) - 1

    return split


def _pieces(definition: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches):
        tokenizer = _loaded(definition)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            counts = [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
            yield pa.record_batch([pa.array(texts, pa.string()), pa.array(counts, pa.int64())], ["part", "pieces"])

    return count


def _frequent(docs: DataFrame, text: str, definition: str, sample_rows: int, size: int) -> dict[str, int]:
    """Pieces of up to ``size`` frequent pre-tokens of a sample of about ``sample_rows`` texts."""
    rows = docs.count()
    if not rows:
        return {}

    def parts(batches):
        split = splitter(definition)
        for batch in batches:
            found = Counter()
            for value in batch.column(0).to_pylist():
                found.update(split(value or "")[0].keys())
            kept = [(p, n) for p, n in found.items() if len(p) <= _LONGEST_SHARED]
            yield pa.record_batch([pa.array([p for p, _ in kept], pa.string()),
                                   pa.array([n for _, n in kept], pa.int64())], ["part", "n"])

    sample = docs.select(text).sample(min(1.0, sample_rows / rows), seed=1)
    top = (sample.mapInArrow(parts, "part string, n long").groupBy("part").agg(F.sum("n").alias("n"))
           .filter("n > 1").orderBy(F.desc("n"), "part").limit(size))
    found = [r["part"] for r in top.select("part").collect()]
    encoded = _loaded(definition).encode_batch(found, add_special_tokens=False)
    return {p: len(e.ids) for p, e in zip(found, encoded)}


def count_tokens(docs: DataFrame, definition: str, text: str = "text", key: str = "doc_id",
                 sample_rows: int = 12_000, dictionary_size: int = 500_000) -> DataFrame:
    """``key``, ``n_bytes`` and ``n_tokens`` of every row's whole text.

    ``definition`` is the content of the tokenizer's JSON file.  Special tokens written out in a
    text count as one token each, none is added, nothing is cut or padded.  NULL and empty texts
    have 0 bytes and 0 tokens; repeated rows each give a row; an empty table gives none.
    ``sample_rows`` and ``dictionary_size`` bound what is sent to every task and change no count.
    """
    kind = docs.schema[key].dataType
    frequent = docs.sparkSession.sparkContext.broadcast(
        _frequent(docs, text, definition, sample_rows, dictionary_size))

    def tally(batches):
        split, known = splitter(definition), frequent.value
        for batch in batches:
            size, tokens, at, part, times = [], [], [], [], []
            rows = batch.column(0).to_pylist()
            for row, value in zip(rows, batch.column(2).to_pylist()):
                value = value or ""
                found, total = split(value)
                for p, n in found.items():
                    pieces = known.get(p)
                    if pieces is None:
                        at.append(row)
                        part.append(p)
                        times.append(n)
                    else:
                        total += n * pieces
                size.append(len(value.encode()))
                tokens.append(total)
            keys = batch.column(1)
            yield pa.record_batch([
                pa.array(rows + at, pa.int64()), pa.concat_arrays([keys, pa.nulls(len(at), keys.type)]),
                pa.array(size + [None] * len(at), pa.int64()),
                pa.array([None] * len(rows) + part, pa.string()), pa.array(tokens + times, pa.int64()),
            ], ["at", "key", "n_bytes", "part", "n"])

    numbered = docs.select(F.monotonically_increasing_id().alias("at"), F.col(key).alias("key"),
                           F.col(text).cast("string").alias("text"))
    counted = saved(numbered.mapInArrow(
        tally, f"at long, key {kind.simpleString()}, n_bytes long, part string, n long"), "pre_tokens")
    open_parts = counted.filter("part is not null").select("at", "part", "n")
    pieces = open_parts.select("part").distinct().mapInArrow(_pieces(definition), "part string, pieces long")
    rest = open_parts.join(pieces, "part").select("at", (F.col("n") * F.col("pieces")).alias("n"))
    rest = rest.groupBy("at").agg(F.sum("n").alias("more"))
    return (counted.filter("part is null").join(rest, "at", "left")
            .select(F.col("key").alias(key), "n_bytes",
                    (F.col("n") + F.coalesce("more", F.lit(0))).alias("n_tokens")))
