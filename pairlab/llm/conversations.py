"""Faults in conversations, and their cheapest repair into a regular order of roles.

A regular conversation is empty, or is an optional system message and then pairs of a user's and
an assistant's message.  Each row of a conversation is kept (K), given the role of the user or of
the assistant (R) or deleted (D), and empty messages may be inserted anywhere (I).

The cheapest repair is a shortest path through a graph of rows and grammar states.  The weight of
a path is one integer: its high digits are the cost, its low digits the letters of the edits in
order, one digit each.  Every row has room for the same number of letters, and room that is left
over is zero, so the smallest integer is the cheapest repair and, of equally cheap ones, the one
whose letters come first in the alphabet.  The letters of a finished block of rows are replaced by
one digit, their rank among those of the other states, which keeps integers short in conversations
of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairlab.llm.common import rows_of, saved

SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# Grammar states: nothing yet, after the system message, after a user's, after an assistant's.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_REGULAR = (0, 3)
_DIGIT = {"D": 1, "I": 2, "K": 3, "R": 4}
_LETTER = {d: letter for letter, d in _DIGIT.items()}
_ROOM = 3   # two inserted messages and the row's own letter; three in a row would hold a needless pair
_BITS = 3 * _ROOM
_BLOCK = 32


def _digits(letters: str) -> int:
    return sum(_DIGIT[letter] << 3 * (_ROOM - 1 - i) for i, letter in enumerate(letters))


def _inserted(state: int) -> Iterator[tuple[str, int, int]]:
    """Letters, cost and new state of no, one or two messages inserted at ``state``."""
    letters, cost = "", 0
    for _ in range(_ROOM):
        yield letters, cost, state
        state = _NEXT.get((state, "u")) or _NEXT[state, "a"]
        letters, cost = letters + "I", cost + INSERT


@lru_cache
def _edges(initial: str, doomed: bool, truncated: bool) -> list[tuple[int, int, int, int]]:
    """The lightest way over one row from each state to each other: ``from, to, cost, digits``."""
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for start in range(4):
        for letters, cost, state in _inserted(start):
            ways = [("D", DELETE, state)]
            if not doomed:
                late = TRUNCATED if truncated else 0
                ways += [("K", late, _NEXT.get((state, initial)))]
                ways += [("R", late + REROLE, _NEXT.get((state, role))) for role in "ua"]
            for letter, more, to in ways:
                if to is not None:
                    weight = (cost + more, _digits(letters + letter))
                    best[start, to] = min(weight, best.get((start, to), weight))
    return [(*ends, *weight) for ends, weight in best.items()]


def cheapest_edits(rows: list[tuple[str, bool, bool]]) -> str:
    """The letters of the cheapest repair of rows given as role initial, must go, truncated."""
    low = (1 << 3 + _BITS * _BLOCK) - 1
    weights: dict[int, int] = {0: 0}
    order, history = [0], []

    def close() -> None:
        """Ends a block: the letters of each state give way to their rank."""
        nonlocal order, weights
        history.append((order, {state: w & low for state, w in weights.items()}))
        order = sorted(weights, key=lambda state: weights[state] & low)
        weights = {state: (weights[state] & ~low) | rank << _BITS * _BLOCK for rank, state in enumerate(order)}

    for i, row in enumerate(rows):
        if i and i % _BLOCK == 0:
            close()
        shift = _BITS * (_BLOCK - 1 - i % _BLOCK)
        after: dict[int, int] = {}
        for start, to, cost, digits in _edges(*row):
            if start in weights:
                weight = weights[start] + (cost << 3 + _BITS * _BLOCK) + (digits << shift)
                if to not in after or weight < after[to]:
                    after[to] = weight
        weights = after
    close()
    ends = [(weights[start] + (cost << 3 + _BITS * _BLOCK) + _digits(letters), start, letters)
            for start in weights for letters, cost, state in _inserted(start) if state in _REGULAR]
    _, state, last = min(ends)
    parts = [last]
    for order, found in reversed(history):
        digits = found[state] & ((1 << _BITS * _BLOCK) - 1)
        places = range(3 * (_ROOM * _BLOCK - 1), -1, -3)
        parts.append("".join(_LETTER[d] for p in places if (d := digits >> p & 7)))
        state = order[found[state] >> _BITS * _BLOCK]
    return "".join(reversed(parts))


def _edited(rows: list[tuple], letters: str) -> Iterator[tuple]:
    """For each edit: the row it is for, its letter, its cost and the role that it gives, if any."""
    state, left = 0, iter(rows)
    for letter in letters:
        row, initial, _, truncated = next(left) if letter != "I" else (None, None, False, False)
        given = None
        if letter in "RI":
            initial = "a" if state == 2 else "u"
            given = "assistant" if state == 2 else "user"
        if letter != "D":
            state = _NEXT[state, initial]
        cost = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[letter]
        yield row, letter, cost + (TRUNCATED if truncated and letter != "D" else 0), given


def _conversations(rows: Iterator[tuple]) -> Iterator[tuple[object, list[tuple]]]:
    """Rows of equal first value that follow one another, without that value."""
    now, held = None, []
    for key, *row in rows:
        if held and key != now:
            yield now, held
            held = []
        now = key
        held.append(tuple(row))
    if held:
        yield now, held


def find_faults(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """Every row as ``conversation, turn, role, text`` with its place ``at`` and its first ``fault``.

    Rows stand by turn (NULL first), equal turns by role and text.  Faults are ``blank`` (no text but
    white space, or NULL), ``duplicate`` (role and text of an earlier row) and ``truncated`` (no mark
    ``.!?`` at the end).  ``breaks`` tells that the role may not follow that of the row before, and
    ``new_turn`` that the turn is a number not seen before.  NULL is a conversation of its own, and
    a NULL role or text equals another.  Other columns are left out.
    """
    own = rows.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                      F.col(text).alias("text")).repartition("conversation")
    same = Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    order = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_first(), "role", "text", "nth")
    end = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE)), F.lit(1))
    fault = (F.when(end == "", "blank").when(F.col("nth") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated"))
    initial = F.left(F.coalesce("role", F.lit("")), F.lit(1))
    before = F.lag(initial).over(order)
    found = (own.withColumn("nth", F.row_number().over(same))
             .withColumn("breaks", before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au"))
             .withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)))
             .select("conversation", "turn", "role", "text", fault.alias("fault"), "breaks", "new_turn",
                     F.monotonically_increasing_id().alias("at")))
    return saved(found, "faults")


def _in_order(df: DataFrame, by: str, *columns: str | Column) -> DataFrame:
    return df.select("conversation", by, *columns).repartition("conversation").sortWithinPartitions("conversation", by)


def repair(faulty: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation that :func:`find_faults` describes, one per row.

    ``conversation, step`` (from 0), ``edit`` (K, R, D or I), ``cost``, and the ``role`` and ``text``
    that the message has after it; for a deleted one, those that it had.  The repaired conversation is
    all of this but the deleted messages.  Only role initials and faults of one conversation are
    held in memory at a time, never its texts.
    """
    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        names = ["conversation", "step", "at", "edit", "cost", "given"]

        def batch() -> pa.RecordBatch:
            kinds = [kind, pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

        def rows() -> Iterator[tuple]:
            nonlocal kind
            for b in batches:
                kind = b.schema.field(0).type
                yield from rows_of([b])

        kind = None
        for key, held in _conversations(rows()):
            for step, edit in enumerate(_edited(held, cheapest_edits([row[1:] for row in held]))):
                out.append((key, step, *edit))
                if len(out) == 10_000:
                    yield batch()
                    out.clear()
        if out:
            yield batch()

    narrow = _in_order(faulty, "at", F.left(F.coalesce("role", F.lit("")), F.lit(1)).alias("initial"),
                       F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)).alias("doomed"),
                       F.col("fault").eqNullSafe("truncated").alias("truncated"))
    key = faulty.schema["conversation"].dataType.simpleString()
    made = narrow.mapInArrow(edits, f"conversation {key}, step long, at long, edit string, cost long, given string")
    return made.join(faulty.select("at", "role", "text"), "at", "left").select(
        "conversation", "step", "edit", "cost", F.coalesce("given", "role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))


def digests(messages: DataFrame) -> DataFrame:
    """``conversation, cost, audit`` (the edits' letters) and ``repaired_sha256`` of repaired messages.

    The hash is that of the lines ``role:text`` of the messages that are not deleted.  Texts pass by
    in order and are hashed one at a time, since a hash of a whole conversation needs its order.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, now, cost, letters, digest = None, None, 0, [], None

        def row() -> pa.RecordBatch:
            return pa.record_batch([pa.array([now], kind), pa.array([cost]), pa.array(["".join(letters)]),
                                    pa.array([digest.hexdigest()])], ["conversation", "cost", "audit", "repaired_sha256"])

        for batch in batches:
            kind = batch.schema.field(0).type
            for key, step, edit, price, line in rows_of([batch]):
                if step == 0:
                    if digest is not None:
                        yield row()
                    now, cost, letters, digest, mark = key, 0, [], hashlib.sha256(), b""
                cost += price
                letters.append(edit)
                if edit != "D":
                    digest.update(mark + line)
                    mark = b"\n"
        if digest is not None:
            yield row()

    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit(""))).cast("binary")
    key = messages.schema["conversation"].dataType.simpleString()
    return _in_order(messages, "step", "edit", "cost", F.when(F.col("edit") != "D", line).alias("line")).mapInArrow(
        hashed, f"conversation {key}, cost long, audit string, repaired_sha256 string")


def review(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """One row per conversation: missing turns, faults by kind, and what its cheapest repair is.

    ``gaps`` counts the turn numbers missing between the first and the last one, ``illegal`` the rows
    whose role may not follow the one before.  An empty table gives no rows.
    """
    faulty = find_faults(rows, conversation, turn, role, text)
    count = lambda c: F.count_if(c).cast("long")
    counts = faulty.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        count(F.col("breaks")).alias("illegal"))
    found = digests(repair(faulty)).withColumnRenamed("conversation", "of")
    return counts.join(found, F.col("conversation").eqNullSafe(F.col("of"))).select(
        F.col("conversation").alias(conversation), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        "repaired_sha256")
