"""Near-duplicate groups of documents, with ProbMinHash signatures over weighted word shingles.

Texts with the same words are one class from the start.  For every class, each distinct shingle
is a Poisson process whose rate is the shingle's weight: its arrivals fall on random places of the
signature, and each place keeps the shingle that arrives there first.  Arrivals are drawn only
until none can be first any more.  Two signatures agree at a place with the probability Jaccard
of the shingle weights.

Signatures are cut into bands, and classes that share a band are candidates.  A shared band
never lists its pairs: its members are compared with two of them, the pivots.  A pair is linked if the exact Jaccard similarity of its shingle
sets is high enough.  Bands whose members are still in different groups are drawn again with other
pivots, without those that have been compared, until a draw finds no further link.

What then still shares a band across groups is settled exactly.  Similar sets must share one of
their rarest shingles, so only texts that do are compared; a template that many texts share is
common, and brings none of them together.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairlab.llm.common import free_name, mixed, saved, shingle_hashes, utf8, words_of
from pairlab.llm.components import components

BANDS, ROWS = 24, 5
# Shingles are counted by remainder, so that the counts fit in memory at every size of the table.
REMAINDERS = 1 << 20


def signature(shingles: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` places, the hash of the shingle that arrives there first."""
    first, at = np.full(size, np.inf), np.zeros(size, np.uint64)
    time, live, turn = np.zeros(len(shingles)), np.arange(len(shingles)), 0
    while len(live):
        turns = max(1, -(-2 * size // len(live)))
        seeds = mixed(shingles[live][:, None] + np.arange(turn + 1, turn + turns + 1, dtype=np.uint64)
                      * np.uint64(0xD1B54A32D192ED03))
        gaps = -np.log(((seeds >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weights[live][:, None]
        when = time[live][:, None] + np.cumsum(gaps, axis=1)
        place = (mixed(seeds + np.uint64(1)) % np.uint64(size)).astype(np.int64)
        order = np.argsort(-when, axis=None, kind="stable")  # the earliest arrival is written last
        where = place.ravel()[order]
        best, who = np.full(size, np.inf), np.zeros(size, np.uint64)
        best[where] = when.ravel()[order]
        who[where] = np.repeat(shingles[live], turns)[order]
        sooner = best < first
        first[sooner], at[sooner] = best[sooner], who[sooner]
        time[live] = when[:, -1]
        live = live[time[live] < first.max()]
        turn += turns
    return at


def describe(text: bytes | None) -> tuple[bytes | None, int, list[int] | None]:
    """A digest of the text's words, its number of distinct shingles, and its band keys."""
    shingles, counts = np.unique(shingle_hashes(text), return_counts=True)
    if not len(shingles):
        return None, 0, None
    places = signature(shingles, 1 + np.log(counts), BANDS * ROWS).reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        keys = mixed(keys * np.uint64(0xD1B54A32D192ED03) + places[:, i])
    digest = hashlib.blake2b(b" ".join(words_of(text)), digest_size=16).digest()
    return digest, len(shingles), keys.view(np.int64).tolist()


_DESCRIPTION = T.StructType().add("same", T.BinaryType()).add("n", T.IntegerType()).add("bands", T.ArrayType(T.LongType()))


@F.pandas_udf(_DESCRIPTION)
def _described(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([describe(t) for t in texts], columns=["same", "n", "bands"])


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _shingle_set(texts: pd.Series) -> pd.Series:
    return pd.Series([np.unique(shingle_hashes(t).astype(np.uint32)).view(np.int32) for t in texts])


def _first_pairs(bands: DataFrame, least: float) -> DataFrame:
    """Pairs that settle large groups cheaply, where set sizes allow the similarity.

    A text has the same rank in all its bands, and of the pivots of all its bands it is compared
    with the first and the last only.
    """
    member = F.struct(F.xxhash64("id").alias("h"), "id", "n")
    pivots = bands.groupBy("band").agg(F.min(member).alias("p"), F.max(member).alias("q")).filter("p.id <> q.id")
    met = bands.join(pivots, "band").groupBy("id", "n").agg(F.min("p").alias("p"), F.max("q").alias("q"))
    return (met.select("id", "n", F.explode(F.array("p", "q")).alias("p")).filter(F.col("p.id") != F.col("id"))
            .filter(F.least("n", "p.n") >= least * F.greatest("n", "p.n"))
            .select(F.greatest("id", "p.id").alias("a"), F.least("id", "p.id").alias("b")).distinct())


def _drawn(bands: DataFrame, groups: DataFrame, draw: int) -> DataFrame:
    """Members of the bands that hold several groups, each with its group and the band's two pivots.

    A member has the same rank in all its bands, so bands of the same members share their pivots.
    """
    placed = bands.join(groups, "id")
    member = F.struct(F.xxhash64("id", F.lit(draw)).alias("h"), "id", "n", "component")
    pivots = placed.groupBy("band").agg(
        F.min(member).alias("p"), F.max(member).alias("q"), F.min("component").alias("x"), F.max("component").alias("y"))
    return saved(placed.join(pivots.filter("x <> y").drop("x", "y"), "band"), "drawn")


def _open_pairs(drawn: DataFrame, least: float) -> DataFrame:
    """Members with pivots of other groups, as ``a``, ``b`` and their groups ``ca``, ``cb``.

    Members that are in the pivots' group already are left out first, and the others meet each pivot
    once, however many bands they share with it.
    """
    one, other = F.struct("id", "component"), F.struct("p.id", "p.component")
    fits = lambda p: (p["component"] != F.col("component")) & (F.least("n", p["n"]) >= least * F.greatest("n", p["n"]))
    bare = lambda p: F.struct(p["id"].alias("id"), p["component"].alias("component"))
    met = (drawn.select("id", "component", F.transform(F.filter(F.array("p", "q"), fits), bare).alias("pivots"))
           .filter(F.size("pivots") > 0).groupBy("id", "component").agg(F.array_distinct(F.flatten(F.collect_set("pivots"))).alias("pivots")))
    return (met.select("id", "component", F.explode("pivots").alias("p"))
            .select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).distinct()
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("a.component").alias("ca"), F.col("b.component").alias("cb")))


def _unsettled(drawn: DataFrame) -> DataFrame:
    """Members, with their groups, that share a band with another group and were not its pivots."""
    rest = drawn.filter("id <> p.id and id <> q.id")
    several = rest.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x <> y")
    return rest.join(several.select("band"), "band").select("id", "component").distinct()


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """How often the shingles of each remainder occur in the sets ``s``."""
    def count(batches):
        seen = np.zeros(REMAINDERS, np.int64)
        for batch in batches:
            found = batch.column(0).flatten().to_numpy(zero_copy_only=False).view(np.uint32)
            seen += np.bincount(found % REMAINDERS, minlength=REMAINDERS)
        at = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(at, pa.int64()), pa.array(seen[at], pa.int64())], ["at", "c"])

    counted = sets.select("s").mapInArrow(count, "at long, c long").groupBy("at").agg(F.sum("c").alias("c")).toArrow()
    counts = np.zeros(REMAINDERS, np.uint64)
    counts[counted["at"].to_numpy()] = np.minimum(counted["c"].to_numpy(), (1 << 32) - 1)
    return counts


def _rarest(sets: DataFrame, least: float) -> DataFrame:
    """The rarest shingles of each set, one per row.

    All sets are put in one order, rare shingles first.  ``rest`` is the number of shingles from
    this one on.  The first shingle that two similar sets share leaves enough of both to share, so
    it is among these in both, and in the smaller set it is ``early``.
    """
    counts = _shingle_counts(sets)
    early = 2 * least / (1 + least)

    def rarest(batches):
        for batch in batches:
            s = batch.column("s")
            data, sizes = s.flatten().to_numpy(zero_copy_only=False).view(np.uint32), s.value_lengths().to_numpy()
            found, rest, stop = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
            for n in sizes:
                one = data[stop:stop + n].astype(np.uint64)
                stop += n
                order = np.sort((counts[one % np.uint64(REMAINDERS)] << np.uint64(32)) | one)
                found.append(order[:n - math.ceil(least * n - 1e-6) + 1])
                rest.append(n - np.arange(len(found[-1])))
            owner = pa.array(np.repeat(np.arange(len(sizes)), [len(f) for f in found[1:]]), pa.int64())
            left, n = np.concatenate(rest), sizes[owner.to_numpy()]
            yield pa.record_batch(
                [batch.column("id").take(owner), batch.column("component").take(owner), pa.array(n, pa.int32()),
                 pa.array(np.concatenate(found).astype(np.uint32).view(np.int32)), pa.array(left, pa.int32()),
                 pa.array(left >= early * n - 1e-6)], ["id", "component", "n", "shingle", "rest", "early"])

    kind = sets.schema["id"].dataType.simpleString()
    return sets.select("id", "component", "s").mapInArrow(
        rarest, f"id {kind}, component {kind}, n int, shingle int, rest int, early boolean")


def _rare_pairs(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """All pairs of ``members`` of different groups that can be similar enough, by a shared rare shingle.

    Members of the group that is most frequent at a shingle are joined only with those of others.
    """
    rare = saved(_rarest(saved(sets.join(members, "id"), "unsettled"), least), "rare")
    by_group = rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("c"), F.max("early").alias("early"))
    met = (by_group.groupBy("shingle").agg(F.max(F.struct("c", "component")).alias("most"), F.count(F.lit(1)).alias("groups"),
                                           F.max("early").alias("any")).filter("groups > 1 and any"))
    rare = saved(rare.join(met.select("shingle", F.col("most.component").alias("most")), "shingle")
                 .withColumn("other", F.col("component") != F.col("most")).drop("most"), "met")
    small = rare.filter("early").select("shingle", *[F.col(c).alias(f"{c}_") for c in ("id", "component", "n", "rest", "other")])
    both = small.filter("other_").join(rare, "shingle").union(small.filter("not other_").join(rare.filter("other"), "shingle"))
    enough = (1 + least) * F.least("rest", "rest_") + 1e-6 >= least * (F.col("n") + F.col("n_"))
    one, two = F.struct("id", "component"), F.struct(F.col("id_").alias("id"), F.col("component_").alias("component"))
    return (both.filter((F.col("component") != F.col("component_")) & (F.col("n_") <= F.col("n")) & enough)
            .select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b")).distinct()
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("a.component").alias("ca"), F.col("b.component").alias("cb")))


def _linked(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("s").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("s").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.filter(shared >= least * (F.size("x") + F.size("y") - shared)).select(pairs.columns)


def _renamed(groups: DataFrame, merged: DataFrame) -> DataFrame:
    """``groups`` (``id``, ``component``) after some of its components were merged."""
    return saved(groups.join(merged.toDF("component", "into"), "component", "left")
                 .select("id", F.coalesce("into", "component").alias("component")), "groups")


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", least: float = 0.8) -> DataFrame:
    """``key`` and ``group_id``, the smallest key among its near duplicates, for every row.

    Documents are near duplicates if the Jaccard similarity of their sets of five-word shingles is
    ``least`` or more, or if a chain of such pairs joins them.  A text without words (NULL, empty
    or signs only) is in no group but its own; so is a row without a key, whose ``group_id`` is NULL.
    Repeated rows fall into one group.
    """
    rows = saved(docs.select(F.col(key).alias("key"), _described(utf8(text)).alias("d")).select("key", "d.*"), "signatures")
    classes = (rows.filter("same is not null and key is not null").groupBy("same")
               .agg(F.min("key").alias("id"), F.any_value("n").alias("n"), F.any_value("bands").alias("bands")))
    classes = saved(classes, "classes")
    bands = classes.select("id", "n", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("c")).filter("c > 1").select("band")
    bands = saved(bands.join(shared, "band"), "bands")
    near = bands.select("id").distinct()
    sets = saved(docs.select(F.col(key).alias("id"), utf8(text).alias("text")).join(near, "id", "left_semi")
                 .select("id", _shingle_set("text").alias("s")), "shingles")
    links = saved(_linked(_first_pairs(bands, least), sets, least), "links")
    groups = _renamed(near.select("id", F.col("id").alias("component")), components(links))
    draw = 0
    while True:
        draw += 1
        drawn = _drawn(bands, groups, draw)
        more = saved(_linked(_open_pairs(drawn, least), sets, least).select("ca", "cb").distinct(), "links")
        if more.isEmpty():
            break
        groups = _renamed(groups, components(more))
        # The pivots have met every member of their band, so they take no part in its later draws.
        bands = drawn.filter("id <> p.id and id <> q.id").select("id", "n", "band")
    last = _linked(_rare_pairs(_unsettled(drawn), sets, least), sets, least).select("ca", "cb").distinct()
    groups = _renamed(groups, components(last))
    names = classes.select("same", "id").join(groups, "id", "left").select(
        "same", F.coalesce("component", "id").alias("group_id"))
    return rows.select("key", "same").join(names, "same", "left").select(
        F.col("key").alias(key), F.when(F.col("key").isNotNull(), F.coalesce("group_id", "key")).alias("group_id"))


def keep_one(docs: DataFrame, text: str = "text", key: str = "doc_id", least: float = 0.8) -> DataFrame:
    """``docs`` with the document of the smallest key of each near-duplicate group.

    Rows without a key stay.  Of rows that repeat a kept key, one stays.
    """
    own = free_name(docs, "kept")
    groups = near_duplicate_groups(docs, text, key, least)
    kept = saved(groups.filter(F.col(key) == F.col("group_id")).groupBy(F.col(key).alias(own))
                 .agg(F.count(F.lit(1)).alias("n")), "kept")
    single = docs.join(kept.filter("n = 1"), F.col(key) == F.col(own), "left_semi")
    repeated = docs.join(kept.filter("n > 1"), F.col(key) == F.col(own), "left_semi").dropDuplicates([key])
    return single.union(repeated).union(docs.filter(F.col(key).isNull()))
