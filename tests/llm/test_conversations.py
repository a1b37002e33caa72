"""Conversation faults and repairs; every chat turn here is made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from pairlab.llm import conversations as cv

SCHEMA = "conv_id long, turn long, role string, text string, at string"


def brute(rows):
    """The least cost and letters over all edits, with up to two messages inserted at every place."""
    per_row = [[("D", "", 2)] if doomed else
               [("D", "", 2), ("K", initial or "x", 5 * cut), ("R", "u", 5 * cut + 1), ("R", "a", 5 * cut + 1)]
               for initial, doomed, cut in rows]
    gaps = [("", "", 0), ("I", "u", 5), ("I", "a", 5), ("II", "ua", 10), ("II", "au", 10)]
    choices = [gaps] + [c for row in per_row for c in (row, gaps)]
    return min((sum(c[2] for c in way), "".join(c[0] for c in way)) for way in itertools.product(*choices)
               if re.fullmatch("(s?(ua)+)?", "".join(c[1] for c in way)))


def spent(rows, letters):
    return sum(cost for _, _, cost, _ in cv._edited([(i, *r) for i, r in enumerate(rows)], letters))


def test_edits_are_the_cheapest_and_first():
    kinds = [(i, d, c) for i in ("s", "u", "a", "") for d, c in ((False, False), (True, False), (False, True))]
    cases = [list(rows) for n in range(3) for rows in itertools.product(kinds, repeat=n)]
    chance = random.Random(5)
    cases += [[chance.choice(kinds) for _ in range(3)] for _ in range(60)]
    for rows in cases:
        letters = cv.cheapest_edits(rows)
        assert (spent(rows, letters), letters) == brute(rows), rows


def test_inserts_happen_where_they_are_cheap(monkeypatch):
    monkeypatch.setattr(cv, "INSERT", 1)
    cv._edges.cache_clear()
    assert cv.cheapest_edits([("u", False, False)]) == "KI"
    assert cv.cheapest_edits([("s", False, False), ("a", False, False), ("u", False, False)]) == "KIKKI"
    cv._edges.cache_clear()


def test_blocks_do_not_change_the_repair(monkeypatch):
    chance = random.Random(6)
    rows = [[(chance.choice("suuaa"), chance.random() < 0.2, chance.random() < 0.2) for _ in range(n)] for n in (31, 32, 33, 150)]
    short = [cv.cheapest_edits(r) for r in rows]
    monkeypatch.setattr(cv, "_BLOCK", 1000)
    assert short == [cv.cheapest_edits(r) for r in rows]


def test_review_of_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 3, "assistant", "Hello."),
        (2, None, "user", "Who?"), (2, 5, "user", "Who?"), (2, 5, "assistant", "cut off"), (2, 6, "assistant", "  \n"),
        (3, None, None, None), (None, 1, "user", "One?"), (None, 2, "user", "Two. " + "long " * 50_000 + "!"),
        (4, 1, "user", "Same."), (4, 1, "user", "Same."),
    ]
    found = cv.review(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))
    got = {r["conv_id"]: tuple(r)[1:] for r in found.collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {
        1: (1, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hi?\nassistant:Hello.")),
        2: (0, 1, 1, 1, 0, 8, "DDDD", sha("")),
        3: (0, 1, 0, 0, 0, 2, "D", sha("")),
        4: (0, 0, 1, 0, 1, 4, "DD", sha("")),
        None: (0, 0, 0, 0, 1, 1, "KR", sha("user:One?\nassistant:Two. " + "long " * 50_000 + "!")),
    }
    assert cv.review(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repaired_messages(spark):
    rows = spark.createDataFrame([(1, 1, "user", "One?", ""), (1, 2, "user", "Two.", ""), (1, 3, "user", "Three.", "")], SCHEMA)
    made = cv.repair(cv.find_faults(rows)).orderBy("step").collect()
    assert [(r.edit, r.cost, r.role, r.text) for r in made] == [
        ("D", 2, "user", "One?"), ("K", 0, "user", "Two."), ("R", 1, "assistant", "Three.")]
