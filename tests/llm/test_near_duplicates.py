"""Near-duplicate groups against all pairs of small tables, and signatures against their measure."""

import random

import numpy as np
import pytest
from conftest import table

from pairlab.llm import jobs
from pairlab.llm.common import shingle_hashes, words_of
from pairlab.llm.components import components
from pairlab.llm.near_duplicates import keep_one, near_duplicate_groups, signature


def brute_groups(rows, least=0.8):
    sets = {}
    for doc, text in rows:
        w = words_of((text or "").encode())
        sets[doc] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[:i]:
            x, y = sets[a], sets[b]
            if x and y and min(len(x), len(y)) >= least * max(len(x), len(y)):
                shared = len(x & y)
                if shared >= least * (len(x) + len(y) - shared):
                    p, q = sorted((root(a), root(b)))
                    group[q] = p
    return {d: root(d) for d in docs}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_groups_match_all_pairs(spark, folder, request):
    tables = request.getfixturevalue(folder)
    docs = table(tables, "documents").dropna(subset=["doc_id"]).drop_duplicates("doc_id")
    want = brute_groups(list(zip(docs.doc_id, docs.text)))
    got = {r["doc_id"]: r["group_id"] for r in jobs.near_duplicates(spark, tables).collect() if r["doc_id"] is not None}
    assert got == want


def test_chains_hot_groups_and_odd_rows(make_docs):
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(6))
    base = [word() for _ in range(120)]
    rows = [(i, " ".join(base)) for i in range(100, 140)]
    for i in range(140, 200):  # near copies, each with one other word
        rows.append((i, " ".join([*base[:i % 110], word(), *base[i % 110 + 1:]])))
    chain = list(base)
    for i in range(200, 206):  # each text close to the one before, the last far from the first
        chain = [word() for _ in range(6)] + chain[:-6]
        rows.append((i, " ".join(chain)))
    rows += [(1, None), (2, ""), (3, "?!"), (4, "?!"), (5, "one two"), (6, "One, TWO!"), (7, "alone"), (7, "alone"),
             (None, "one two"), (8, "x " * 60_000)]
    docs = make_docs(rows)
    want = brute_groups([x for x in rows if x[0] is not None])
    got = near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    assert {x["doc_id"]: x["group_id"] for x in got if x["doc_id"] is not None} == want
    kept = keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(x["doc_id"] or 0 for x in kept.collect()) == sorted([0, *set(want.values())])
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_pairs_within_a_family_of_one_template(make_docs):
    r = random.Random(5)
    words = lambda n: ["".join(r.choice("abcdefgh") for _ in range(7)) for _ in range(n)]
    template, rows = words(170), []
    for i in range(0, 600, 2):  # 0.75 alike through the template; every tenth text has a partner, 0.82 alike
        own = words(28)
        rows.append((i, " ".join(template + own)))
        rows.append((i + 1, " ".join(template + (own[:9] + words(19) if i % 20 == 0 else words(28)))))
    want = brute_groups(rows)
    assert len(set(want.values())) == 570
    assert {x["doc_id"]: x["group_id"] for x in near_duplicate_groups(make_docs(rows)).collect()} == want


def test_signatures_estimate_probability_jaccard():
    a = np.unique(shingle_hashes(" ".join(f"w{i}" for i in range(300)).encode()))
    x, y = a[:240], a[60:]
    wx, wy = 1 + np.arange(240) % 3.0, 1 + np.arange(60, len(a)) % 3.0
    weight = {**dict.fromkeys(a, (0.0, 0.0))}
    for s, w in zip(x, wx):
        weight[s] = (w, 0.0)
    for s, w in zip(y, wy):
        weight[s] = (weight[s][0], w)
    w = np.array(list(weight.values()))
    both = w[(w > 0).all(1)]
    want = sum(1 / np.maximum(w[:, 0] / p, w[:, 1] / q).sum() for p, q in both)
    same = np.mean(signature(x, wx, 4000) == signature(y, wy, 4000))
    assert abs(same - want) < 0.04


def test_components_of_paths_stars_and_loops(spark):
    links = [(i + 1, i) for i in range(40)] + [(500, i) for i in range(100, 130)] + [(900, 900), (901, 902), (902, 901)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    want = dict.fromkeys(range(41), 0) | dict.fromkeys([500, *range(100, 130)], 100) | dict.fromkeys([901, 902], 901)
    assert got == want
