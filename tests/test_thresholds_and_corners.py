"""Curve corners, best thresholds and three-class ranking on small made-up scores."""

from __future__ import annotations

import random
from itertools import product

import pytest

from pairlab.operators import curves as cv
from pairlab.operators import metrics as mt
from pairlab.operators.cumulative import running_totals

SCHEMA = "model string, label double, score double"


def scores(n=600, seed=1):
    chance = random.Random(seed)
    rows = [("a", float(chance.random() < 0.4), chance.randrange(80) / 80) for _ in range(n)]
    return rows + [("one class", 1.0, x / 7) for x in range(7)] + [("one score", float(x % 2), 0.5) for x in range(6)]


def line(points):
    """Points from the start on: greatest threshold first."""
    return [(p.fpr, p.tpr) for p in sorted(points, key=lambda p: (p.threshold is not None, -(p.threshold or 0)))]


def area(points):
    return sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(points, points[1:]))


def test_corners_draw_the_same_line(spark):
    df = spark.createDataFrame(scores(), SCHEMA)
    full, few = cv.roc_curve(df, ["model"]).collect(), cv.roc_curve(df, ["model"], corners=True).collect()
    a_full, a_few = (line([p for p in points if p.model == "a"]) for points in (full, few))
    assert set(a_few) < set(a_full) and a_few[0] == (0, 0) and a_few[-1] == (1, 1)
    assert area(a_few) == pytest.approx(area(a_full))
    for (x1, y1), (x2, y2), (x3, y3) in zip(a_few, a_few[1:], a_few[2:]):
        assert abs((x2 - x1) * (y3 - y2) - (x3 - x2) * (y2 - y1)) > 1e-12
    assert [p.threshold for p in few if p.model == "one class"] in ([None, 0.0], [0.0, None])
    assert len([p for p in few if p.model == "one score"]) == 2


@pytest.mark.parametrize("descending, ranges", list(product((True, False), (1, 3, 200))))
def test_following_values_cross_ranges(spark, descending, ranges):
    rows = [(g, float(x), x * x) for g in ("a", "b") for x in random.Random(2).sample(range(100), 40)]
    found = running_totals(spark.createDataFrame(rows, "g string, x double, v long"), ["g"], "x", ["v"], descending, ranges, True)
    for group in "ab":
        got = sorted((r for r in found.collect() if r.g == group), key=lambda r: r.x, reverse=descending)
        assert [r.next_v for r in got] == [r.v for r in got[1:]] + [None]


def test_best_threshold_is_the_best_of_all(spark):
    rows = scores(seed=3)
    found = {r.model: r for r in cv.best_threshold(spark.createDataFrame(rows, SCHEMA), ["model"]).collect()}
    for model in {r[0] for r in rows}:
        mine = [r[1:] for r in rows if r[0] == model]
        f1 = lambda t: 2 * sum(y for y, s in mine if s >= t) / (sum(s >= t for _, s in mine) + sum(y for y, _ in mine))
        best = max((f1(t), t) for _, t in mine)
        assert (found[model].f1, found[model].threshold) == best
    none = cv.best_threshold(spark.createDataFrame([("z", 0.0, 0.2), ("z", 0.0, 0.7)], SCHEMA), ["model"]).first()
    assert (none.threshold, none.f1) == (0.7, 0.0)


def test_three_class_ranking(spark):
    chance = random.Random(5)
    rows = [("m", float(chance.randrange(3)), 0.0, [chance.randrange(9) / 8 for _ in range(3)]) for _ in range(60)]
    rows += [("same", 1.0, 1.0, [0.1, 0.8, 0.1])] * 3
    df = spark.createDataFrame(rows, "model string, label double, prediction double, probability array<double>")
    found = {r.model: r.auc for r in cv.class_auc(df, ["model"], 3).collect()}
    mine, total = [r for r in rows if r[0] == "m"], 0
    for c in range(3):
        own, others = ([r[3][c] for r in mine if (r[1] == c) == same] for same in (True, False))
        total += sum((x > y) + (x == y) / 2 for x in own for y in others) / len(others)
    assert found["m"] == pytest.approx(total / len(mine)) and found["same"] is None
    nine = mt.nine_metrics(df, ["model"], score="probability", classes=3).filter("model = 'm' and metric = 'AUC'").first()
    assert nine.value == pytest.approx(found["m"])
