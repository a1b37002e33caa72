"""Term hashing, vocabularies and word vectors checked against direct computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array


def rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & 0xFFFFFFFF


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, returned as a signed 32-bit integer."""
    c1, c2, h, n = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF, len(data)
    for i in range(0, n - n % 4, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail, k = data[n - n % 4:], 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h ^= k
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


TOKENS = [["what", "is", "café", "", "what"], [], ["a", "ab", "abc", "abcd", "abcde", "字", "😀"]]


def test_word2vec_embedding_is_mean_over_all_tokens(spark):
    sents = [["a", "b", "c", "a"], ["b", "c", "d"], ["a", "c", "zz"], []]
    df = spark.createDataFrame([(s,) for s in sents], "t array<string>")
    model = Word2Vec(vectorSize=5, minCount=2, seed=42, inputCol="t", outputCol="e").fit(df)
    vectors = {r.word: np.array(r.v) for r in model.getVectors().select("word", vector_to_array("vector").alias("v")).collect()}
    again = Word2Vec(vectorSize=5, minCount=2, seed=42, inputCol="t", outputCol="e").fit(df)
    for r in again.getVectors().select("word", vector_to_array("vector").alias("v")).collect():
        assert np.allclose(vectors[r.word], r.v)
    for s, r in zip(sents, model.transform(df).select(vector_to_array("e").alias("e")).collect()):
        want = sum((vectors[w] for w in s if w in vectors), np.zeros(5)) / max(len(s), 1)
        assert np.allclose(r.e, want, atol=1e-6)
