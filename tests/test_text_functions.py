"""Hand-worked cases of the cleaning, token and pair-feature functions."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from pairlab.functions import features as pf
from pairlab.functions import labels as lb
from pairlab.functions import text as tx


def rows(spark, data, schema="a string, b string"):
    return spark.createDataFrame(data, schema)


def test_stop_word_list_is_sparks(spark):
    assert list(tx.ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_letters_path(spark):
    df = rows(spark, [("The cat sat.", "The cat sat."), ("go go go", "go go go"), ("Red, cat", "Big, dog"),
                      (None, ""), ("123", "café")])
    a, b = tx.fill_empty_text("a", tx.EMPTY_SENTENCE), tx.fill_empty_text("b", tx.EMPTY_SENTENCE)
    out = df.select(a.alias("ca"), b.alias("cb")).select(
        "ca", "cb", tx.tokenize("ca").alias("ta"), tx.tokenize("cb").alias("tb")).select(
        "ta", "tb", pf.text_length("ca").alias("la"), pf.text_length("cb").alias("lb"),
        pf.token_overlap("ta", "tb").alias("i"), pf.overlap_dice("ta", "tb").alias("dice"),
        pf.edit_distance("ca", "cb").alias("ed")).collect()
    got = [(r.ta, r.tb, r.la, r.lb, r.i, round(r.dice, 6), r.ed) for r in out]
    assert got == [
        (["the", "cat", "sat"], ["the", "cat", "sat"], 12, 12, 3, 1.0, 0),
        (["go", "go", "go"], ["go", "go", "go"], 8, 8, 1, 0.333333, 0),
        (["red", "", "cat"], ["big", "", "dog"], 8, 8, 1, 0.333333, 6),
        (["empty_sentence"], ["empty_sentence"], 14, 14, 1, 1.0, 0),
        ([], ["caf"], 3, 4, 0, 0.0, 3),
    ]


def test_punctuation_path(spark):
    df = rows(spark, [("go go go", "go go go"), ("They did not go", "They never go!"),
                      ("It doesn't fit", "It fits"), (None, "?!"), ("Café 42", "the")])
    v = df.select(tx.clean_punctuation("a").alias("ca"), tx.clean_punctuation("b").alias("cb"))
    v = v.select("ca", "cb", tx.remove_stopwords(tx.tokenize("ca")).alias("fa"),
                 tx.remove_stopwords(tx.tokenize("cb")).alias("fb"))
    out = v.select("fa", "fb", pf.length_diff_signed("ca", "cb").alias("d"),
                   pf.overlap_jaccard_bag("fa", "fb").alias("bag"), pf.overlap_jaccard_set("fa", "fb").alias("set"),
                   pf.has_negation("fa").alias("na"), pf.has_negation("fb").alias("nb")).collect()
    got = [(r.fa, r.fb, r.d, round(r.bag, 6), round(r.set, 6), r.na, r.nb) for r in out]
    assert got == [
        (["go", "go", "go"], ["go", "go", "go"], 0, 0.2, 1.0, 0, 0),
        (["go"], ["never", "go"], 2, 0.5, 0.5, 0, 1),
        (["doesn", "fit"], ["fits"], 7, 0.0, 0.0, 0, 0),
        ([""], [""], 0, 1.0, 1.0, 0, 0),
        (["café", "42"], [], 4, 0.0, 0.0, 0, 0),
    ]


# Made-up strings for the test: odd white space, case and symbols.
ODD_TEXTS = ["", "   ", " a b", "a  b  ", "A\tB\nC\x0bD\x0cE\rF", "Ünïcode — 😀 字", "x", "  lead", "trail  "]


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_tokenize_agrees_with_spark_tokenizer(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    ours = df.select(tx.tokenize("t").alias("x")).first().x
    theirs = Tokenizer(inputCol="t", outputCol="x").transform(df).first().x
    assert ours == theirs


def test_stopwords_agree_with_remover(spark):
    df = spark.createDataFrame([(["The", "cat", "", "IS", "not", "here", "don't"],)], "t array<string>")
    ours = df.select(tx.remove_stopwords("t").alias("x")).first().x
    theirs = StopWordsRemover(inputCol="t", outputCol="x").transform(df).first().x
    assert ours == theirs == ["cat", ""]


def test_ngrams_short_lists(spark):
    df = spark.createDataFrame([(["a"],), ([],), (["a", "", "b"],)], "t array<string>")
    assert [r.g for r in df.select(tx.ngrams("t").alias("g")).collect()] == [[], [], ["a ", " b"]]


def test_clean_punctuation_laws(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS + ["Hi, there!!  (ok)", "\x1cA\x1fB"]], "t string")
    out = df.select(tx.clean_punctuation("t").alias("c"), tx.clean_punctuation(tx.clean_punctuation("t")).alias("cc"),
                    tx.clean_punctuation(F.upper("t")).alias("u")).collect()
    for r in out:
        assert r.c == r.cc
        assert not r.c.startswith(" ") and not r.c.endswith(" ") and "  " not in r.c
        assert not any(ch in r.c for ch in "!,()")
    assert out[-1].c == "a b"


def test_labels(spark):
    df = spark.createDataFrame([("entailment", "1"), ("contradiction", " 1"), ("neutral", None),
                                ("Entailment", "yes"), (None, "2"), ("-", "1.0")], "g string, d string")
    out = df.select(lb.encode_nli_label("g").alias("n"), lb.encode_binary_label("d").alias("b"),
                    lb.decode_nli_label(lb.encode_nli_label("g")).alias("name")).collect()
    assert [r.n for r in out] == [0.0, 1.0, 2.0, 2.0, 2.0, 2.0]
    assert [r.b for r in out] == [1.0, 1.0, 0.0, None, 2.0, 1.0]
    assert out[0].name == "entailment"


def test_keyed_unit_matches_md5_rule(spark):
    import hashlib

    df = spark.createDataFrame([(1000000000017,), (8000000000001,)], "k bigint")
    got = [r.u for r in df.select(lb.keyed_unit("k", 42).alias("u")).collect()]
    want = [int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) / 2 ** 32 for k in (1000000000017, 8000000000001)]
    assert got == pytest.approx(want)


def test_lemmatize_keeps_order_and_unknown_tokens(spark):
    from pairlab.operators import lemmatize as lm

    # Made-up lexicon for the test: a repeated row, a capitalised variant, two lemmas and a NULL one.
    lexicon = spark.createDataFrame([("is", "be"), ("is", "be"), ("Is", "BE"), ("cats", "cat"), ("cats", "cats"),
                                     ("ran", None)], "form string, lemma string")
    rows = spark.createDataFrame([(1, ["is", "cats", "", "ran", "Is"]), (2, []), (3, None)],
                                 "k int, t array<string>")
    got = {r.k: r.lemmas for r in lm.lemmatize(rows, "k", "t", lexicon).collect()}
    assert got == {1: ["be", "cat", "", "ran", "BE"], 2: [], 3: []}


def test_binary_labels_need_decimal_numbers(spark):
    flags = ["1", " 0 ", "1.0", "2", "-1e1", ".5", "1d", "1f", "NaN", "inf", "yes", "", None]
    df = spark.createDataFrame(list(enumerate(flags)), "k int, f string")
    got = [r.y for r in df.orderBy("k").select(lb.encode_binary_label("f").alias("y")).collect()]
    assert got == [1.0, 0.0, 1.0, 2.0, -10.0, 0.5, None, None, None, None, None, None, 0.0]


def test_long_blank_runs_are_tokenized_in_linear_time(spark):
    import time

    from pairlab.functions.text import clean_letters, tokenize

    df = spark.createDataFrame([("字" * 100_000 + "a",)], "t string")
    start = time.time()
    assert df.select(tokenize(clean_letters("t"), drop_empty=True).alias("x")).first().x == ["a"]
    assert time.time() - start < 5


def test_select_model_prefers_named_model_on_ties(spark):
    from pairlab.operators.metrics import select_model

    df = spark.createDataFrame([("nli_softmax", 0.0, 0.0), ("nli_softmax", 1.0, 0.0),
                                ("nli_forest", 0.0, 0.0), ("nli_forest", 1.0, 2.0)],
                               "model string, label double, prediction double")
    chosen = {r.model: r.chosen for r in select_model(df, preferred="nli_forest").collect()}
    assert chosen == {"nli_softmax": False, "nli_forest": True}
