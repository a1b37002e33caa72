"""Calibration against a plain fit of the monotone curve; labels and sentences judged by held-out models."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairlab.operators.calibration import calibrated
from pairlab.plans import model_jobs as mj


def curve(points):
    """Blocks of neighbouring scores, merged until their mean labels never decrease."""
    blocks = []
    for x in sorted({x for x, _ in points}):
        labels = [y for z, y in points if z == x]
        blocks.append([sum(labels), len(labels), [x]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, xs = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + xs]
    return [x for b in blocks for x in b[2]], [b[0] / b[1] for b in blocks for _ in b[2]]


def test_calibration(spark):
    chance = random.Random(6)
    train = [("a", x := chance.randrange(60) / 60, float(chance.random() < x * x)) for _ in range(500)]
    train += [("one score", 0.5, 1.0), ("one score", 0.5, 0.0), ("falling", 0.2, 1.0), ("falling", 0.8, 0.0)]
    rows = [(g, i, i / 97) for g in ("a", "one score", "falling", "unknown") for i in range(-3, 101)]
    found = calibrated(spark.createDataFrame(train, "model string, score double, label double"),
                       spark.createDataFrame(rows, "model string, i int, score double"), "model").collect()
    assert len(found) == len(rows)
    for model in ("a", "one score", "falling"):
        xs, ys = curve([r[1:] for r in train if r[0] == model])
        mine = sorted((r for r in found if r.model == model), key=lambda r: r.score)
        assert [r.calibrated for r in mine] == pytest.approx(np.interp([r.score for r in mine], xs, ys))
    assert {r.calibrated for r in found if r.model == "unknown"} == {None}
    none = spark.createDataFrame([], "model string, score double, label double")
    assert calibrated(none, none, "model").count() == 0


def test_label_errors(spark, sf001):
    found = mj.find_label_errors(spark, sf001).collect()
    assert len({r.pair_id for r in found}) == len(found) and {r.fold for r in found} == {0, 1}
    mean = [np.mean([r.probability for r in found if r.label == label]) for label in (0, 1)]
    assert mean[1] > mean[0]
    for r in found:
        other = r.probability > 0.5 and r.probability >= mean[1] if r.label == 0 else r.probability < 0.5 and r.probability <= mean[0]
        assert r.suspect == other


def test_one_sentence_check(spark, sf0001):
    found = {r.inputs: r for r in mj.nli_one_sentence_check(spark, sf0001).collect()}
    _, held = mj.nli3_rows(spark, sf0001, fraction=0.8)
    assert found.keys() == {"premise", "hypothesis", "both", "majority"}
    assert {r.held_out_rows for r in found.values()} == {held.count()} and found["majority"].gain == 0
    assert all(r.gain == pytest.approx(r.accuracy - found["majority"].accuracy) for r in found.values())
    usual = mj.nli3_rows(spark, sf0001, fraction=0.8)[0].groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    assert found["majority"].accuracy == pytest.approx(held.filter(F.col("label") == usual).count() / held.count())
