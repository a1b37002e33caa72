"""Licence, secret and benchmark scans and token counts against plain brute-force versions."""

import hashlib
import re

import pytest
from conftest import table

from pairlab.llm import contamination, jobs, licenses, secrets, tokens
from pairlab.llm.common import utf8
from pairlab.sources.tables import load_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def licence_places(text):
    found, w = [], words(text)
    for phrase, label in licenses.PHRASES.items():
        p = phrase.split()
        found += [(i, label) for i in range(len(w)) if w[i:i + len(p)] == p]
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_licence_phrases_match_brute_force(spark, folder, request):
    tables = request.getfixturevalue(folder)
    got = {r["doc_id"]: r for r in jobs.license_scan(spark, tables).collect()}
    docs = table(tables, "documents")
    assert len(got) == docs.doc_id.nunique()
    for doc, text in zip(docs.doc_id, docs.text):
        places = licence_places(text)
        row = got[doc]
        assert row["n_words"] == len(words(text)) and row["n_base"] == len(places)
        assert row["first_word"] == min((p for p, _ in places), default=None)
        assert row["last_word"] == max((p for p, _ in places), default=None)
        assert row["base_labels"] == ",".join(sorted({x for _, x in places}))
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])


def test_licences_in_odd_texts(make_docs):
    docs = make_docs([(1, None), (2, ""), (3, "MIT License, mit license"), (3, "MIT License, mit license"),
                      (4, "x " * 50_000 + "Licensed under the Apache License, Version 2.0"), (5, "license mit")])
    got = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert got[1]["n_words"] == got[2]["n_words"] == 0 and got[1]["labels"] == []
    assert got[3]["places"] == [0, 2] and got[3]["labels"] == ["mit"]
    assert got[4]["labels"] == ["apache", "apache-2.0"] and got[4]["places"] == [50_003]
    assert got[5]["labels"] == []
    assert licenses.scan_licenses(docs).count() == 6 and licenses.scan_licenses(docs.limit(0)).count() == 0


def test_licences_in_other_wordings(make_docs):
    texts = {"licensed under the GNU Lesser General Public License": ["lgpl"], "CC0 1.0 Universal": ["cc0"],
             "released under the Mozilla Public License 2.0": ["mpl", "mpl-2.0"], "Mozilla Public License 1.1": ["mpl"],
             "under the CC BY-SA 4.0": ["cc-by", "cc-by-sa"], "lesser general public": []}
    got = {r["doc_id"]: r for r in licenses.scan_licenses(make_docs(list(enumerate(texts)))).collect()}
    assert [got[i]["labels"] for i in range(len(texts))] == list(texts.values())
    assert 0.5 < got[0]["score"] < 1 and got[5]["score"] == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_token_counts_match_the_tokenizer(spark, folder, request, tokenizer_json):
    from tokenizers import Tokenizer

    tables = request.getfixturevalue(folder)
    docs = table(tables, "documents")
    encoded = Tokenizer.from_str(tokenizer_json).encode_batch([t or "" for t in docs.text], add_special_tokens=False)
    want = sorted((d, len((t or "").encode()), len(e.ids)) for d, t, e in zip(docs.doc_id, docs.text, encoded))
    got = sorted((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in jobs.token_counts(spark, tables).collect())
    assert got == want


def test_token_counts_of_odd_texts(make_docs, tokenizer_json):
    from tokenizers import Tokenizer

    texts = [None, "", " ", "\n\n  x", "it's we'll 'S ''s", "a<|endoftext|>b <|endoftext|>", "½ ² 一二 ①", "\x1c\x1d a",
             "😀 ok 😀", "word " * 30_000, "x" * 5_000, "a b", "é́ ΰ", "same", "same"]
    full = Tokenizer.from_str(tokenizer_json)
    want = sorted((i, len(full.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts))
    docs = make_docs(list(enumerate(texts)))
    for size in (0, 1000):
        got = tokens.count_tokens(docs, tokenizer_json, dictionary_size=size or 1)
        assert sorted((r["doc_id"], r["n_tokens"]) for r in got.collect()) == want
    assert tokens.count_tokens(docs.limit(0), tokenizer_json).count() == 0


def test_common_characters_are_classed_as_by_the_tokenizer(tokenizer_json):
    from tokenizers import Tokenizer

    own, split = Tokenizer.from_str(tokenizer_json).pre_tokenizer, tokens._SPLIT
    common = [c for c in map(chr, range(0x10000)) if not 0xD800 <= ord(c) < 0xE000 and not tokens.UNCOMMON.search(c)]
    text = "".join(f"a{c}1{c}!{c}\n" for c in common)
    assert len(common) > 30_000
    assert split.findall(text) == [text[a:b] for _, (a, b) in own.pre_tokenize_str(text)]


def base_spans(text):
    found = []
    for k, (name, pattern, group, least) in enumerate(secrets.PATTERNS):
        plain = {"access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}.get(name, pattern)
        found += [(m.start(), k, f"{name}:{m.start()}:{m.end()}")
                  for m in re.finditer(plain, text or "", re.ASCII) if len(m[group]) >= least]
    return [x for _, _, x in sorted(found)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_secret_patterns_match_brute_force(spark, folder, request):
    tables = request.getfixturevalue(folder)
    docs = table(tables, "documents")
    got = {r["doc_id"]: r for r in jobs.secret_scan(spark, tables).collect()}
    for doc, text in zip(docs.doc_id, docs.text):
        want = base_spans(text)
        assert got[doc]["base_sha256"] == digest(",".join(want)), doc
        assert set(want) <= set(got[doc]["spans"].split(",")) | {""}
        assert got[doc]["n_assign"] == sum(x.startswith("assign") for x in want)


def test_secrets_in_odd_texts(spark, make_docs, sf001):
    # All keys and passwords here are made up for the test.
    texts = {
        1: None, 2: "", 3: "😀 password: 'abcdefghijkl' end", 4: "secret: token\":abcdefghijklmnopq",
        5: "AKIAABCDEFGHIJKLMN AKIAX", 6: "deadbeefdeadbeef" * 3 + " tail", 7: "PassWD=short token==longenoughvalue",
        8: "x" * 100_000 + " key q7Xz9LmP2vKt8RwB4nYc6HdJ", 9: "an ordinary_identifier_name_2 and internationalisation",
    }
    docs = make_docs(list(texts.items())).withColumn("secrets", utf8("lang"))
    ratios = secrets.fit_markov(load_table(spark, sf001, "documents"))
    found = secrets.find_secrets(docs, ratios=ratios)
    got = {r["doc_id"]: r for r in found.select("doc_id", secrets.written(found["secrets_"]).alias("s"),
                                                secrets.redacted(found["text"], found["secrets_"]).alias("t")).collect()}
    for doc, text in texts.items():
        fixed = [s for s in got[doc]["s"].split(",") if s and not s.startswith("random")]
        assert fixed == base_spans(text), doc
    assert got[3]["t"] == "😀 [SECRET]' end" and got[1]["t"] is None and got[2]["t"] == ""
    assert got[8]["s"].startswith("random:100005:") and got[9]["s"] == "" and got[9]["t"] == texts[9]


def test_short_keys_and_keys_without_digits(spark, make_docs, sf001):
    # All keys here are made up for the test.
    keys = ["q7Xz9LmP2vKt", "Zk4WqT8xJb2RvN6", "hQzXvKpWjRtBgNcYwFmD", "XqKzJvWpGtRb"]
    plain = ["=" * 40, "-" * 12, "-=" * 20, "x" * 100_000, "internationalisation", "well-understood"]
    docs = make_docs([(i, f"see {s} there") for i, s in enumerate(keys + plain)])
    found = secrets.find_secrets(docs, ratios=secrets.fit_markov(load_table(spark, sf001, "documents")))
    got = {r["doc_id"]: r["s"] for r in found.select("doc_id", secrets.written(found["secrets"]).alias("s")).collect()}
    assert [got[i] for i in range(len(got))] == [f"random:4:{4 + len(k)}" for k in keys] + [""] * len(plain)


def overlap(text, items):
    w, hit, found = words(text), set(), set()
    for name, passage in items:
        p = words(passage)
        for i in range(max(1, len(p) - 12) if p else 0):
            window = p[i:i + 13]
            for s in range(len(w) - len(window) + 1):
                if w[s] == window[0] and w[s:s + len(window)] == window:
                    hit.update(range(s, s + len(window)))
                    found.add(name)
    return len(w), len(hit), sorted(str(n) for n in found if n is not None)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_benchmark_overlap_matches_brute_force(spark, folder, request):
    tables = request.getfixturevalue(folder)
    docs, items = table(tables, "documents").head(250), table(tables, "benchmark")
    items = list(zip(items.item_id, items.text))
    got = {r["doc_id"]: r for r in jobs.benchmark_overlap(spark, tables).collect()}
    for doc, text in zip(docs.doc_id, docs.text):
        n, hit, names = overlap(text, items)
        row = got[doc]
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (n, hit, len(names)), doc
        assert row["items_sha256"] == digest(",".join(names))
        assert row["contaminated"] == (hit > 0 and 20 * hit >= n)


def test_benchmark_blocks_and_odd_items(spark, make_docs):
    passage = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame([("10", passage), ("9", "Short item"), (None, "lonely words"), ("8", None), ("7", "?!"),
                                   ("9", "w19 w18")], "item_id string, text string")
    texts = [(1, f"a {passage} b"), (2, "short, ITEM!"), (3, "lonely words lonely words"), (4, None), (5, ""),
             (6, " ".join(f"w{i}" for i in range(12)))]
    docs = make_docs(texts)
    for size in (1, 1_000_000):
        found = contamination.find_benchmark(docs, items, block_words=size)
        got = {r["doc_id"]: (r["n"], r["found"]["items"]) for r in
               found.select("doc_id", "found", contamination.hit_words(found["found"]).alias("n")).collect()}
        assert got == {1: (20, ["10"]), 2: (2, ["9"]), 3: (4, []), 4: (0, []), 5: (0, []), 6: (0, [])}
    assert contamination.find_benchmark(docs, items.limit(0)).count() == 6
