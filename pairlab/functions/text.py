"""Text cleaning and tokenisation as native Spark column expressions.

Every function here maps ``Column -> Column`` and compiles to built-in
Catalyst expressions (regular expressions, ``split``, higher-order array
functions), so cleaning runs inside whole-stage code generation with no
Python worker in the data path.

Two cleaning styles exist because the classifiers were designed around them:

* *letters* (:func:`clean_letters`): every character that is not an ASCII
  letter or ASCII white space becomes one space, then lower case.  Length is
  preserved, so runs of spaces appear and tokenisation yields empty tokens.
* *punctuation* (:func:`clean_punctuation`): lower case, ASCII punctuation to
  spaces, white-space runs collapsed, trimmed.  Digits and non-ASCII letters
  survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairlab.functions._col import as_col

# Spark's default English stop-word list (StopWordsRemover.loadDefaultStopWords
# ("english")), 181 words in Spark's own order.
ENGLISH_STOP_WORDS: tuple[str, ...] = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she",
    "her", "hers", "herself", "it", "its", "itself", "they", "them", "their",
    "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being",
    "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of",
    "at", "by", "for", "with", "about", "against", "between", "into",
    "through", "during", "before", "after", "above", "below", "to", "from",
    "up", "down", "in", "out", "on", "off", "over", "under", "again",
    "further", "then", "once", "here", "there", "when", "where", "why", "how",
    "all", "any", "both", "each", "few", "more", "most", "other", "some",
    "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too",
    "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd",
    "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's",
    "we're", "they're", "i've", "we've", "you've", "they've", "isn't",
    "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't",
    "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't",
    "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's",
    "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)

# Sentinels that stand in for missing text on the letters-only path.
EMPTY_QUESTION = "empty_question"
EMPTY_SENTENCE = "empty_sentence"

# Java regular expressions used by the cleaners.
NOT_LETTER_OR_ASCII_SPACE = r"[^a-zA-Z\s]"
ASCII_PUNCTUATION = r"\p{Punct}"
WHITE_SPACE_RUN = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]+"

# White space that separates tokens.
ASCII_SPACE = " \t\n\x0b\f\r"


def clean_letters(text) -> Column:
    """Replace each non-letter, non-ASCII-space character by a space, lower-case.

    NULL stays NULL and the length in characters is kept (no trimming).
    """
    return F.lower(F.regexp_replace(as_col(text), NOT_LETTER_OR_ASCII_SPACE, " "))


def fill_empty_text(text, sentinel: str, cleaner=clean_letters) -> Column:
    """Substitute ``sentinel`` for NULL or zero-length raw text, else clean it.

    The sentinel itself is not cleaned; blank (all-space) text is cleaned,
    not replaced.
    """
    c = as_col(text)
    return F.when(c.isNull() | (F.length(c) == 0), F.lit(sentinel)).otherwise(cleaner(c))


def clean_punctuation(text, keep: str = "") -> Column:
    """NULL to ``''``, lower case, ASCII punctuation but ``keep`` to spaces, collapse, trim."""
    c = F.lower(F.coalesce(as_col(text), F.lit("")))
    c = F.regexp_replace(c, f"[{ASCII_PUNCTUATION}&&[^{keep}]]" if keep else ASCII_PUNCTUATION, " ")
    c = F.regexp_replace(c, WHITE_SPACE_RUN, " ")
    return F.trim(c)


def combine_text(a, b) -> Column:
    """Join two cleaned views with exactly one space, even if a side is empty."""
    return F.concat(as_col(a), F.lit(" "), as_col(b))


def tokenize(text, drop_empty: bool = False) -> Column:
    """Split on each ASCII white-space character, like Spark's ``Tokenizer``.

    Lower-cases first.  Leading and inner empty tokens are kept, trailing ones
    dropped: ``''`` gives ``['']`` and all-blank text gives ``[]``.  NULL gives
    NULL.  ``drop_empty=True`` removes every empty token.
    """
    c = F.lower(as_col(text))
    stripped = F.rtrim(c, F.lit(ASCII_SPACE))
    tokens = (
        F.when(c.isNull(), F.lit(None))
        .when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, r"\s"))
    )
    if drop_empty:
        tokens = F.filter(tokens, lambda t: t != "")
    return tokens


def remove_stopwords(tokens, words=ENGLISH_STOP_WORDS) -> Column:
    """Drop tokens that equal a stop word, ignoring case; keep order and repeats."""
    stop = list(words)
    return F.filter(as_col(tokens), lambda t: ~F.lower(t).isin(stop))


def ngrams(tokens, n: int = 2) -> Column:
    """Space-joined runs of ``n`` adjacent tokens; fewer than ``n`` give ``[]``."""
    t = as_col(tokens)
    grams = F.transform(
        F.sequence(F.lit(0), F.size(t) - n),
        lambda i: F.concat_ws(" ", *[F.get(t, i + k) for k in range(n)]),
    )
    return F.when(t.isNull(), F.lit(None)).when(F.size(t) < n, F.array().cast("array<string>")).otherwise(grams)
