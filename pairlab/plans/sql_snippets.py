"""DuckDB expressions that restate the text rules, for reference SQL checks.

Each query module keeps, next to its Spark code, a plain SQL statement that
says what the query returns; tests run that statement in DuckDB over the
same Parquet tables and compare.  These helpers spell the shared rules
(cleaning, tokens, stop words, latest rows) once in DuckDB's dialect.

Dialect notes: DuckDB's ``\\s`` omits the vertical tab, so ASCII white space
is spelled out; ``regexp_replace`` needs the ``'g'`` flag to replace all.
"""

from __future__ import annotations

from pairlab.functions.features import NEGATION_WORDS
from pairlab.functions.text import ENGLISH_STOP_WORDS

ASCII_WS = r"[ \t\n\x0B\f\r]"


def sql_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


STOP_LIST = sql_list(ENGLISH_STOP_WORDS)
NEGATION_LIST = sql_list(NEGATION_WORDS)


def letters(x: str) -> str:
    return rf"lower(regexp_replace({x}, '[^a-zA-Z \t\n\x0B\f\r]', ' ', 'g'))"


def filled(x: str, sentinel: str) -> str:
    return f"CASE WHEN {x} IS NULL OR length({x}) = 0 THEN '{sentinel}' ELSE {letters(x)} END"


def punctuation(x: str) -> str:
    inner = f"regexp_replace(lower(coalesce({x}, '')), '[[:punct:]]', ' ', 'g')"
    return rf"trim(regexp_replace({inner}, '[\s\x0B\x1c-\x1f\x{{85}}\p{{Z}}]+', ' ', 'g'), ' ')"


def tokens(c: str) -> str:
    stripped = f"regexp_replace({c}, '{ASCII_WS}+$', '')"
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} = '' THEN [''] "
            f"WHEN {stripped} = '' THEN []::VARCHAR[] "
            f"ELSE regexp_split_to_array({stripped}, '{ASCII_WS}') END")


def no_stopwords(t: str) -> str:
    return f"list_filter({t}, lambda w: NOT list_contains({STOP_LIST}, lower(w)))"


def overlap(a: str, b: str) -> str:
    return f"len(list_intersect({a}, {b}))"


def negated(t: str) -> str:
    return f"CASE WHEN len(list_intersect(coalesce({t}, []::VARCHAR[]), {NEGATION_LIST})) > 0 THEN 1 ELSE 0 END"


CURRENT_PAIRS = """current_pairs AS (
  SELECT * FROM question_pairs
  QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY ingested_at DESC) = 1
)"""


def current_scores(task: str, require: str | None) -> str:
    cond = f"task = '{task}'" + (f" AND {require} IS NOT NULL" if require else "")
    return f"""current_scores AS (
  SELECT * FROM pair_scores WHERE {cond}
  QUALIFY row_number() OVER (PARTITION BY pair_id, model ORDER BY scored_at DESC, score_id DESC) = 1
)"""


# Stored duplicate scores joined to the current labelled pair, as the
# evaluation queries read them.
SCORED_DUPLICATES = f"""{CURRENT_PAIRS},
{current_scores('duplicate', 'probability')},
scored AS (
  SELECT s.model, s.split, s.pair_id, s.prediction, s.probability[2] AS score,
         CASE WHEN p.is_duplicate IS NULL THEN CAST(0 AS DOUBLE) ELSE TRY_CAST(trim(p.is_duplicate) AS DOUBLE) END AS label
  FROM current_scores s JOIN current_pairs p USING (pair_id)
),
labelled AS (SELECT * FROM scored WHERE label IN (0.0, 1.0))"""

# Stored three-way scores joined to their pair, with the encoded gold label.
SCORED_NLI = f"""{current_scores('nli3', 'prediction')},
labelled AS (
  SELECT s.model, s.split, s.pair_id, s.prediction, n.genre,
         CAST(CASE WHEN n.gold_label = 'entailment' THEN 0 WHEN n.gold_label = 'contradiction' THEN 1
              ELSE 2 END AS DOUBLE) AS label
  FROM current_scores s JOIN nli_pairs n USING (pair_id)
)"""
