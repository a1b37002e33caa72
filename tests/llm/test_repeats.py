"""Removal of repeated strings against a count of every string."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from conftest import table

from pairlab.llm import jobs, repeats


def brute(texts, window=400):
    data = [(t or "").encode() for t in texts]
    seen = Counter(hash(d[i:i + window]) for d in data for i in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - window + 1):
            if seen[hash(d[i:i + window])] > 1:
                gone[i:i + window] = True
        edges = np.flatnonzero(np.diff(np.r_[0, gone.astype(int), 0]))
        kept = np.frombuffer(d, np.uint8)[~gone].tobytes()
        out.append((len(d), int(gone.sum()), len(edges) // 2, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_whole_tables_match_brute_force(spark, folder, request):
    tables = request.getfixturevalue(folder)
    docs = table(tables, "documents")
    want = sorted(zip(docs.doc_id, brute(docs.text)))
    got = sorted((r[0], tuple(r[1:])) for r in jobs.repeated_text(spark, tables).collect())
    assert got == want


def test_odd_texts_and_small_indexes(make_docs):
    r = random.Random(1)
    text = lambda n: "".join(r.choice("abcdé ") for _ in range(n))
    shared = text(90)
    texts = [None, "", "short", "a" * 500, "ab" * 30, "a" * 90, text(2000), *[text(60) + shared + text(60) for _ in range(12)],
             shared, text(40) + shared[5:80] + text(40), "twice", "twice", "xyz" * 40_000]
    texts += [texts[6], texts[6][100:900] + "!" + texts[6][700:1500]]
    docs = make_docs(list(enumerate(texts)) + [(99, texts[8]), (99, texts[8])])
    want = sorted(zip([*range(len(texts)), 99, 99], [x[:3] for x in brute([*texts, texts[8], texts[8]], 50)]))
    for most in (1000, 2):
        got = repeats.remove_repeats(docs, window=50, index_bytes=3000, most_runs=most).collect()
        assert sorted((x["doc_id"], (x["n_bytes"], sum(s["stop"] - s["start"] for s in x["removed"]), len(x["removed"])))
                      for x in got) == want
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_shared_passages_go_and_all_else_stays(make_docs):
    r = random.Random(5)
    text = lambda n: " ".join("".join(r.choices("abcdefghijklmnop", k=r.randrange(2, 9))) for _ in range(n))
    passages = [text(n) for n in (75, 110, 400)]
    docs, want = [], {}
    for i in range(60):
        held = [p for k, p in enumerate(passages) if i % (k + 4) == 0 and i < 40]
        # A sign of its own at each side keeps a document's match from going beyond the passage.
        sign = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZqrstuvwxyz"[i % 46]
        parts = [sign + text(30) + sign for _ in range(len(held) + 1)]
        docs.append((i, "".join(a + b for a, b in zip(parts, [*held, ""]))))
        want[i] = ([len(p) for p in held], "".join(parts).encode())
    assert min(map(len, passages)) >= 400
    found = repeats.remove_repeats(make_docs(docs)).collect()
    assert {x["doc_id"]: ([s["stop"] - s["start"] for s in x["removed"]], bytes(x["kept"])) for x in found} == want


def test_equal_rows_share_one_verdict(make_docs):
    r = random.Random(6)
    text = lambda n: "".join(r.choices("abcdef ", k=n))
    whole, other = text(700), text(300)
    rows = [(1, whole)] * 200 + [(2, other + whole[100:400]), (3, text(500))]
    found = repeats.remove_repeats(make_docs(rows), window=50).collect()
    assert sorted((x["doc_id"], len(x["kept"]), len(x["removed"])) for x in found) == [(1, 0, 1)] * 200 + [(2, 300, 1), (3, 500, 0)]


def test_match_lengths():
    texts = [b"abracadabra", b"cadabra!", b"", b"zzzz"]
    best, starts = repeats.match_lengths(texts)
    places = [(t, i) for t in texts for i in range(len(t))]
    for s, t in zip(starts, texts):
        for i in range(len(t)):
            longest = max((n for u, j in places if not (u is t and i == j)
                           for n in range(len(t) - i + 1) if u[j:j + n] == t[i:i + n]), default=0)
            assert best[s + i] == longest, (t, i)
