"""Licence scans with a positional index of rare words.

Each licence notice is a template: a list of words, of which one key phrase must stand in the
text exactly.  The index holds, for each template, the two words of its key phrase that are
rarest over all documents, with their places in the template.  A document's own rare licence
words are looked up there; the starts that they imply are intersected, and only at those starts
are the key phrase and the share of agreeing words checked.  Every place of a key phrase holds
its rarest words at their places, so none is missed.  The key phrase alone gives the label; the
words around it differ between notices, and their agreement only sets the score.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlab.llm.common import rows_of, utf8, words_of

# Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of common licence notices: label, key phrase, notice.
NOTICES = (
    ("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    ("gpl-3.0", "gnu general public license version 3", "licensed under the gnu general public license version 3"),
    ("gpl-2.0", "gnu general public license version 2", "licensed under the gnu general public license version 2"),
    ("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license"),
    ("agpl", "gnu affero general public license", "under the terms of the gnu affero general public license"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa"),
    ("cc-by-nd", "cc by nd", "licensed under cc by nd"),
    ("cc0", "cc0 1 0 universal", "licensed under cc0 1 0 universal"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    ("mpl-2.0", "mozilla public license v 2 0", "subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2.0", "mozilla public license 2 0", "subject to the terms of the mozilla public license 2 0"),
    ("mpl-2.0", "mozilla public license version 2 0", "subject to the terms of the mozilla public license version 2 0"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that "
     "the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software",
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
     "granted"),
    ("unlicense", "free and unencumbered software released into the public domain",
     "this is free and unencumbered software released into the public domain"),
)


class Template(NamedTuple):
    label: str
    base: bool
    words: tuple[bytes, ...]
    key: slice


def templates() -> list[Template]:
    found = []
    for phrase, label in PHRASES.items():
        words = tuple(words_of(phrase.encode()))
        found.append(Template(label, True, words, slice(0, len(words))))
    for label, phrase, notice in NOTICES:
        key, words = words_of(phrase.encode()), words_of(notice.encode())
        at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        found.append(Template(label, False, tuple(words), slice(at, at + len(key))))
    return found


def word_rarity(docs: DataFrame, text: str, vocabulary: frozenset[bytes]) -> dict[bytes, float]:
    """Inverse document frequency, over all documents, of each word of a fixed vocabulary."""

    def count(batches):
        for batch in batches:
            found = Counter()
            for value in batch.column(0).to_pylist():
                found.update(vocabulary.intersection(words_of(value)))
            yield pa.record_batch([pa.array([*found, None], pa.binary()),
                                   pa.array([*found.values(), batch.num_rows], pa.int64())], ["word", "n"])

    counted = docs.select(utf8(text)).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    seen = {None if w is None else bytes(w): n for w, n in counted.collect()}
    rows = seen.get(None, 0)
    return {w: math.log((rows + 1) / (seen.get(w, 0) + 1)) for w in vocabulary}


def scan_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Licences named in each row's whole text.

    Returns ``key``, ``n_words``, ``places`` (starts, in words from 0, of every base phrase, in
    order), ``base_labels`` and ``labels`` (distinct, sorted; the latter with those of notices whose
    key phrase stands in the text) and ``score`` (the best agreement of a notice's words, 0 if
    nothing is found).  NULL and empty texts have no words; repeated rows each give a row; an empty table
    gives none.
    """
    known = templates()
    rarity = word_rarity(docs, text, frozenset(w for t in known for w in t.words[t.key]))
    postings: list[tuple[Template, list[tuple[bytes, int]]]] = []
    for t in known:
        places = {w: i for i, w in reversed(list(enumerate(t.words))) if t.key.start <= i < t.key.stop}
        rare = sorted(places, key=lambda w: (-rarity[w], w))[:2]
        postings.append((t, [(w, places[w]) for w in rare]))
    indexed = frozenset(w for _, rare in postings for w, _ in rare)

    def starts(where: dict[bytes, list[int]], rare: list[tuple[bytes, int]]) -> set[int]:
        implied = [{p - i for p in where.get(w, ())} for w, i in rare]
        return set.intersection(*implied)

    def scan(batches):
        for batch in batches:
            out = []
            for row, value in rows_of([batch]):
                words = words_of(value)
                where: dict[bytes, list[int]] = {}
                if len(indexed.intersection(words)) > 1:
                    for i, w in enumerate(words):
                        if w in indexed:
                            where.setdefault(w, []).append(i)
                places, base, labels, score = [], set(), set(), 0.0
                for t, rare in postings if where else ():
                    for s in starts(where, rare):
                        a, b = s + t.key.start, s + t.key.stop
                        if a < 0 or tuple(words[a:b]) != t.words[t.key]:
                            continue
                        same = sum(0 <= s + i < len(words) and words[s + i] == w for i, w in enumerate(t.words))
                        if t.base:
                            places.append(s)
                            base.add(t.label)
                        labels.add(t.label)
                        score = max(score, same / len(t.words))
                out.append((row, len(words), sorted(places), sorted(base), sorted(labels), score))
            columns = list(zip(*out)) if out else [[]] * 6
            kinds = [batch.column(0).type, pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()),
                     pa.list_(pa.string()), pa.float64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  [key, "n_words", "places", "base_labels", "labels", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, utf8(text)).mapInArrow(
        scan, f"`{key}` {kind}, n_words long, places array<long>, base_labels array<string>, "
              "labels array<string>, score double")
