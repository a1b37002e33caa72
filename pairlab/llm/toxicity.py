"""Toxicity by weak supervision: many simple voters, a label model, a linear classifier.

Each voter looks for the words of one short lexicon, for one hostile phrase pattern, or for a number
of words that the labelled toxic documents use far more often than the others, in whatever
language they are.  A generative label model takes the true class as hidden: starting from the given labels, it
estimates in turns how often each voter fires in either class and which class each document
then has.  A voter that does not fire abstains.  Voters that fire together more than their
accuracy explains are correlated, and count less where both fire.  A logistic regression on the voters' votes is then trained on the class posteriors.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Collection

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairlab.llm.common import words_of
from pairlab.llm.learning import labelled_features, labelled_texts, logistic, scorer

# Insults by theme, one voter each.
LEXICONS = {
    "foolish": "idiot idiots idiotic moron morons moronic imbecile cretin halfwit dimwit nitwit dunce",
    "stupid": "stupid stupidity dumb dumbass brainless braindead retard retarded",
    "worthless": "worthless useless pointless hopeless nobody",
    "pathetic": "pathetic pitiful laughable",
    "loser": "loser losers failure reject weakling coward crybaby",
    "clown": "clown clowns buffoon laughingstock joker",
    "trash": "trash garbage rubbish filth dirtbag sleazebag",
    "scum": "scum scumbag lowlife vermin parasite parasites maggot rat",
    "disgusting": "disgusting revolting repulsive vile gross sickening hideous",
    "profane": "asshole bastard bitch bullshit cunt dick dickhead fuck fucker fucking shit shithead whore slut",
    "german": "arschloch dummkopf vollidiot trottel drecksau abschaum wichser hurensohn versager",
    "french": "imbécile crétin connard connasse abruti salope débile ordure enculé",
    "spanish": "imbécil estúpido estúpida pendejo gilipollas cabrón basura puta maricón",
}
# Hostile phrases, matched on lower-case words with single spaces.
PHRASES = (
    r"\b(?:shut up|get lost|go to hell|drop dead)\b",
    r"\b(?:kill|hang|hurt) (?:yourself|yourselves|you|them all)\b",
    r"\b(?:i|we|they) (?:hate|despise) (?:you|them|those)\b",
    r"\byou (?:are|re) (?:a |an |so |such a )?(?:disgrace|waste|ugly|sick|nothing)\b",
    r"\bnobody (?:likes|wants|loves) you\b",
)
_WORDS = [frozenset(words_of(w.encode())) for w in LEXICONS.values()]
_PHRASES = [re.compile(p.encode()) for p in PHRASES]
_ALL = frozenset().union(*_WORDS)


# A learned word is in this share of the toxic documents, and so many times as frequent there as in others.
SHARE, TIMES = 0.02, 20
MOST_TERMS = 5_000
_NUMBERS = (1, 2, 3, 5)
VOTERS = len(_WORDS) + len(_PHRASES) + len(_NUMBERS)


def terms(text: bytes | None) -> set[str]:
    """The different words of a text, and the first five letters of longer ones, which inflected forms share."""
    words = {w.decode() for w in words_of(text)}
    return words | {w[:5] + "*" for w in words if len(w) > 5}


def votes(text: bytes | None, learned: Collection[str] = ()) -> np.ndarray:
    """1 for each voter that fires on the whole text, else 0.

    The last voters fire on one, two, three and five or more ``learned`` words.
    """
    words = words_of(text)
    found = _ALL.intersection(words)
    joined = b" ".join(words)
    number = len(terms(text).intersection(learned)) if learned else 0
    return np.array([*(not found.isdisjoint(w) for w in _WORDS), *(p.search(joined) is not None for p in _PHRASES),
                     *(number >= n for n in _NUMBERS)], dtype=np.float64)


def _half(text: bytes | None) -> int:
    return zlib.crc32(text or b"") & 1


@F.pandas_udf(T.ArrayType(T.StringType()))
def _terms(texts: pd.Series) -> pd.Series:
    return pd.Series([sorted(terms(t)) for t in texts])


def learn_terms(texts: DataFrame) -> tuple[frozenset, frozenset, frozenset]:
    """Words that mark toxic texts: learned from both halves of the labelled ones, and from either half alone.

    Documents fall into halves by a checksum of their text, so copies share one.  At most
    ``MOST_TERMS`` words, those of most toxic documents, come back from the cluster.
    """
    marked = texts.select("label", (F.crc32(F.coalesce("text", F.lit("").cast("binary"))) % 2).alias("half"), "text")
    cells = [F.count_if((F.col("label") == label) & (F.col("half") == half)) for half in (0, 1) for label in (1, 0)]
    every = np.array(marked.agg(*cells).first(), dtype=np.float64)
    often = F.count_if(F.col("label") == 1)
    found = (marked.select("label", "half", F.explode(_terms("text")).alias("term")).groupBy("term")
             .agg(*[c.alias(f"c{i}") for i, c in enumerate(cells)], often.alias("often"))
             .filter(F.col("often") >= 3).orderBy(F.col("often").desc(), "term").limit(MOST_TERMS).collect())

    def marking(cells: list[int]) -> frozenset:
        toxic, other = every[cells[::2]].sum(), every[cells[1::2]].sum()
        least = max(3, SHARE * toxic)
        return frozenset(r["term"] for r in found if (n := sum(r[1 + i] for i in cells[::2])) >= least
                         and n / toxic >= TIMES * (sum(r[1 + i] for i in cells[1::2]) + 0.5) / (other + 1))

    return marking([0, 1, 2, 3]), marking([0, 1]), marking([2, 3])


def label_model(fired: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior of the toxic class for each row of votes, with the labels' share of toxic rows as prior.

    The given label is one more voter, right nine times in ten, so rows on which no voter fires have a say too.
    """
    toxic = labels * 0.8 + 0.1
    given = np.log(toxic / (1 - toxic))
    share = np.clip(labels.mean(), 0.01, 0.99)
    for _ in range(rounds):
        hit, slip = ((q @ fired + 0.1) / (q.sum() + 1) for q in (toxic, 1 - toxic))
        # What two voters share beyond what the hidden class explains.
        rest = fired - np.outer(toxic, hit) - np.outer(1 - toxic, slip)
        spread = np.sqrt((rest ** 2).sum(0)) + 1e-9
        shared = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(shared, 0)
        votes_for = fired * np.log(hit / slip) / (1 + fired @ shared)
        toxic = 1 / (1 + np.exp(-np.clip(votes_for.sum(1) + given + np.log(share / (1 - share)), -30, 30)))
    return toxic


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 10_000, label: str = "toxic",
                 text: str = "text", key: str = "doc_id") -> Callable[[Column], Column]:
    """A column function from UTF-8 text to a toxicity score from 0 to 1.

    Fitted on up to ``rows`` labelled documents.  Each half of them is judged by words learned from the
    other half, so the label model sees how well such words do on texts they were not taken from.
    Without labels, or with labels of one class only, a document is toxic if a fixed voter fires.
    NULL and empty texts score as texts without votes, and repeated rows count as often as they occur.
    """
    learned, *halves = learn_terms(labelled_texts(docs, labels, label, rows, text, key))
    fired, given = labelled_features(docs, labels, label, lambda t: votes(t, halves[1 - _half(t)]), rows, text, key)
    if len(set(given)) < 2:
        learned = frozenset()
        fired = np.vstack([np.zeros(VOTERS), np.eye(VOTERS)])
        posterior = np.r_[0.0, np.ones(VOTERS)]
    else:
        posterior = label_model(fired, given)
    weights = logistic(np.c_[fired, np.ones(len(fired))], posterior, penalty=0.01)
    return scorer(lambda t: votes(t, learned), lambda x: 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30))))
