"""Classifiers on held-out labels, the source mix against its targets, and the whole pipeline."""

import os
import sys
from collections import Counter

import numpy as np
import pytest
from conftest import table
from pyspark.sql import functions as F

from pairlab.llm import jobs, mixing, quality, toxicity
from pairlab.llm.common import utf8
from pairlab.sources.tables import load_table

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


def held_out(spark, tables, job, label):
    rows = job(spark, tables).filter("held_out").join(load_table(spark, tables, "labels"), "doc_id").collect()
    good, bad = ([r for r in rows if r[label] == v] for v in (1, 0))
    assert all(0 <= r["score"] <= 1 for r in rows) and good and bad
    return sum(r["predicted"] for r in good) / len(good), sum(r["predicted"] for r in bad) / len(bad)


def test_quality_on_held_out_labels(spark, sf001):
    caught, wrong = held_out(spark, sf001, jobs.quality_scores, "quality")
    assert caught > 0.95 and wrong < 0.15


def test_toxicity_on_held_out_labels(spark, sf001):
    caught, wrong = held_out(spark, os.path.join(os.path.dirname(sf001), "sf0.1"), jobs.toxicity_scores, "toxic")
    assert caught >= 0.85 and wrong <= 0.02


def test_hostile_words_are_learned_in_any_language(spark, make_docs):
    # Made-up words stand in for a language that no fixed lexicon covers.
    docs = make_docs([(i, f"zorbla{chr(97 + i % 7)} krunt vex{i} heute" if i % 6 == 0 else f"heute gut{i} und schön") for i in range(400)])
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(300)], "doc_id long, toxic int")
    score = toxicity.fit_toxicity(docs, labels)
    assert all((r["s"] >= 0.7) == (r["doc_id"] % 6 == 0) for r in docs.select("doc_id", score(utf8("text")).alias("s")).collect())
    assert toxicity.fit_toxicity(docs.limit(0), labels.limit(0)) is not None


def test_classifiers_without_labels_and_on_odd_texts(spark, make_docs):
    docs = make_docs([(1, None), (2, ""), (3, "You idiot"), (4, "a fine day"), (4, "a fine day"), (None, "x " * 80_000)])
    labels = spark.createDataFrame([(1, None, None), (9, 1, 1)], "doc_id long, quality int, toxic int")
    score = toxicity.fit_toxicity(docs, labels)
    got = [(r["doc_id"], r["s"] >= 0.7) for r in docs.withColumn("s", score(utf8("text"))).collect()]
    assert sorted(got, key=str) == sorted([(1, False), (2, False), (3, True), (4, False), (4, False), (None, False)], key=str)
    even = quality.fit_quality(docs, labels)
    assert {r["s"] for r in docs.select(even(utf8("text")).alias("s")).collect()} == {0.5}


def test_quality_learns_from_every_labelled_document(spark, make_docs):
    """Many small groups give nearly the scores of one large group, and no labelled document is left out."""
    docs = make_docs([(i, "## >> ## " * (1 + i % 9) if i % 3 == 0 else f"A plain sentence number {i}, with an end. " * (1 + i % 5)) for i in range(600)])
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(600)], "doc_id long, quality int")
    dealt = quality._dealt(docs, labels, 50, "quality", "text", "doc_id")
    assert dealt.count() == 12 and list(quality._total(dealt, lambda x, good: np.r_[len(x), good.sum()])) == [600, 400]
    for rows in (50, 10_000):
        score = quality.fit_quality(docs, labels, rows=rows)
        right = [(r["s"] >= 0.3) == (r["doc_id"] % 3 != 0) for r in docs.select("doc_id", score(utf8("text")).alias("s")).collect()]
        assert sum(right) >= 595


def brute_targets(sizes, weights=(3, 1, 2)):
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, full = 1.5 * sum(sizes.values()), set()
    while True:
        left = total - sum(2 * sizes[s] for s in full)
        open_ = sum(weight[s] for s in names if s not in full)
        target = {s: 2.0 * sizes[s] if s in full else left * weight[s] / open_ for s in names}
        above = {s for s in names if s not in full and target[s] > 2 * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_mix_meets_its_targets(spark, folder, request):
    tables = request.getfixturevalue(folder)
    rows = jobs.source_mix(spark, tables).collect()
    docs = table(tables, "documents")
    source = dict(zip(docs.doc_id, docs.source))
    sizes, taken, most = Counter(), Counter(), Counter()
    for r in rows:
        s = source[r["doc_id"]]
        sizes[s] += r["size"]
        taken[s] += r["taken"]
        most[s] = max(most[s], r["size"])
        assert r["taken"] <= 2 * r["size"]
    assert len(rows) == len(docs)
    want = brute_targets(sizes)
    for r in rows:
        s = source[r["doc_id"]]
        assert r["source_size"] == sizes[s] and r["target"] == pytest.approx(want[s])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= most[s] + 1
    assert sorted(rows) == sorted(jobs.source_mix(spark, tables).collect())


def test_mix_of_odd_rows(make_docs):
    rows = [(i, "w " * (i % 7), "hot") for i in range(200)] + [(500, None, "none"), (501, "a b", None), (502, "a b", None),
                                                               (503, "a b", "é"), (503, "a b", "é"), (None, "q", "z")]
    docs = make_docs(rows).withColumn("at", F.lit(1)).withColumn("mix", F.lit(2)).withColumn("size", mixing.word_count("text"))
    got = mixing.mix(docs)
    assert got.columns[:-1] == docs.columns and got.count() == len(rows)
    assert {r["size"] for r in got.filter("doc_id = 503").collect()} == {1}
    assert mixing.mix(docs.limit(0)).count() == 0
    assert mixing.mix(docs.filter("doc_id = 500")).collect()[0][-1]["copies"] == 0


def test_pipeline_decisions_take_effect(spark, sf001):
    import corpus_pipeline

    docs = load_table(spark, sf001, "documents")
    mixed = corpus_pipeline.run(spark, sf001)
    assert mixed.columns == [*docs.columns, "copy"]
    rows = mixed.collect()
    texts = Counter(r["text"] for r in rows if r["copy"] == 1)
    assert rows and max(texts.values()) == 1
    assert not any(word in (r["text"] or "").lower().split() for r in rows for word in ("idiot", "moron"))
    assert 'token = "' not in "".join(r["text"] or "" for r in rows)


def test_pipeline_stages_take_odd_documents(spark, make_docs, odd):
    import corpus_pipeline

    docs = make_docs([(1, None), (2, ""), (None, None), (3, "a b"), (3, "a b"), (4, "x " * 70_000, None)]).withColumns(
        {n: F.lit(n) for n in ("score", "found", "secrets", "size", "at", "copy", "kept", "key", "mix", "row", "copies", "rules")})
    for given in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, given, odd)
            assert out.columns[:len(docs.columns)] == docs.columns, name
            assert (out.count() > 0) == (given is docs), name
