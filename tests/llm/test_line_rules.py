from __future__ import annotations

import random
import re
from collections import Counter

from pairlab.llm import line_rules


def brute(text):
    """The counts by regular expressions and plain loops."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    again = {i + j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_counts_equal_brute_force():
    chance = random.Random(2)
    texts = [None, "", " \n\t", "a", "é ü #1", "x " * 30, "a b c d e f g h " * 2, "a b c d e f g h", "\n\na\n a\na\r\na\r\n"]
    texts += ["".join(chance.choice(["a", "b", " ", " ", "\n", "é", "|", " ", "\x1c"]) for _ in range(n)) for n in range(0, 600, 7)]
    for text in texts:
        assert line_rules.describe(None if text is None else text.encode())[:5] == brute(text), repr(text)


def page(i, words=40):
    return " ".join(f"word{i}x{chr(97 + j % 26)}{'z' * (j // 26)}" for j in range(words))


def test_lines_of_many_documents_go(spark, make_docs):
    rows = [(i, f"Site map: home | news {i:02d}\n{page(i)}", "menu") for i in range(30)]
    rows += [(100 + i, f"site map  HOME, news {i:02d}\n" + page(100 + i, 3) + "\nNow read on. " + "And more of the same for all of you here, as every day of each week.", "menu")
             for i in range(30)]
    rows += [(200, rows[0][1], "other"), (201, None, "menu"), (202, "", None), (203, page(5), None)]
    rows += [(300, page(300), "copies")] * 50
    docs = make_docs(rows).selectExpr("*", "1 as same", "2 as removed")
    judged = {r.doc_id: r for r in line_rules.judge(docs).collect()}
    assert all(judged[i].kept and judged[i].n_removed == 6 for i in range(30))
    assert all(not judged[100 + i].kept and not judged[100 + i].base_failed for i in range(30))
    assert judged[200].kept and judged[200].n_removed == 0
    assert judged[201].base_failed and judged[202].base_failed and judged[203].kept and judged[300].kept
    good = line_rules.keep_good(docs).collect()
    assert len(good) == 30 + 2 + 50 and good[0].asDict().keys() == dict.fromkeys(docs.columns).keys()
    assert {r.text for r in good if r.doc_id < 30} == {page(i) for i in range(30)}
    assert line_rules.judge(docs.limit(0)).collect() == [] and line_rules.keep_good(docs.limit(0)).collect() == []
