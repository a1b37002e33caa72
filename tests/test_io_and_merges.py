"""Landed-line parsing, CSV round trips, merges of deliveries and the resumable daily load."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from pairlab.operators.latest import latest_by_key, merge_latest
from pairlab.plans.data_jobs import days_table, load_by_day, snapshot_paths, upsert
from pairlab.sources import writers as wr

# Made-up landed file for the test: BOM header, CR line ends, a short row, an
# extra field, a blank line, an unclosed quote and non-numeric labels.
LINES = [
    ("f1", 1, "\ufeffindex\tsentence1\tsentence2\tlabel\r"),
    ("f1", 2, "1\tA cat.\tA dog.\t0\r"),
    ("f1", 3, "2\t\"unclosed quote\tsecond\t1\r"),
    ("f1", 4, "3\tshort row\r"),
    ("f1", 5, "\r"),
    ("f1", 6, "4\tx\ty\tyes\r"),
    ("f1", 7, "5\t\t  padded  \t\r"),
    ("f1", 8, "6\ta\tb\t1\textra\r"),
    ("f1", 8, "6\ta\tb\t1\textra\r"),
    ("f1", 9, "x7\ta\tb\t1\r"),
]


def test_csv_round_trip_keeps_odd_text(spark):
    # Made-up text for the test: tabs, quotes, newlines, padding, empty and NULL.
    data = [(1, "a\tb", 'say "hi"', 1.0, "[0.874,0.126]"), (2, "line\nbreak", "  padded ", 0.0, None),
            (3, "", None, 1.0, "[0.5,0.5]"), (4, "back\\slash", "comma, here\r\n", 0.0, "[1.0,0.0]")]
    df = spark.createDataFrame(data, "id long, q1 string, q2 string, prediction double, probability string")
    path = os.path.join(tempfile.mkdtemp(), "out")
    wr.write_csv(df, path)
    back = wr.read_csv(spark, path, schema=df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_array_json_shortest_form(spark):
    df = spark.createDataFrame([([0.874, 0.126],), (None,), ([1.0, 0.0, 0.001],)], "p array<double>")
    assert [r.j for r in df.select(wr.array_json("p").alias("j")).collect()] == \
        ["[0.874,0.126]", None, "[1.0,0.0,0.001]"]


def _deliveries(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(1, "a", "0", t), (1, "a", "1", t + dt.timedelta(days=3)), (1, "a", "1", t + dt.timedelta(days=3)),
            (2, "b", None, t + dt.timedelta(hours=5)), (3, "c", "1", t + dt.timedelta(days=1)),
            (3, "c", "0", t + dt.timedelta(days=1, hours=2))]
    rows += [(1, "a", "1", t + dt.timedelta(days=3))] * 50
    return spark.createDataFrame(rows, "pair_id long, q string, is_duplicate string, ingested_at timestamp_ntz")


def test_latest_by_key_and_merge_laws(spark):
    df = _deliveries(spark)
    latest = {r.pair_id: r.is_duplicate for r in latest_by_key(df, ["pair_id"], ["ingested_at"]).collect()}
    assert latest == {1: "1", 2: None, 3: "0"}
    first, second = df.filter(F.col("pair_id") != 3), df.filter(F.col("pair_id") == 3)
    merged = merge_latest(merge_latest(None, second, ["pair_id"], ["ingested_at"]), first, ["pair_id"], ["ingested_at"])
    again = merge_latest(merged, df, ["pair_id"], ["ingested_at"])
    assert sorted(merged.collect()) == sorted(again.collect()) == sorted(
        latest_by_key(df, ["pair_id"], ["ingested_at"]).collect())


def test_upsert_rerun_changes_nothing(spark):
    target = os.path.join(tempfile.mkdtemp(), "target")
    df = _deliveries(spark)
    p1 = upsert(spark, df, target)
    p2 = upsert(spark, df, target)
    assert snapshot_paths(spark, target) == [p1, p2] or len(snapshot_paths(spark, target)) == 2
    assert sorted(spark.read.parquet(p1).collect()) == sorted(spark.read.parquet(p2).collect())


def test_daily_load_resumes_after_stops(spark):
    df = _deliveries(spark)
    full = sorted(latest_by_key(df, ["pair_id"], ["ingested_at"]).collect())
    target = os.path.join(tempfile.mkdtemp(), "by_day")
    for day in (1, 2):  # after each stop, the table holds the finished days
        assert load_by_day(spark, df, target, stop_after=1, compact_every=1) is None
        so_far = df.filter(F.col("ingested_at") < dt.datetime(2026, 1, 1 + day))
        assert sorted(days_table(spark, target).read().select(*df.columns).collect()) == sorted(
            latest_by_key(so_far, ["pair_id"], ["ingested_at"]).collect())
    current = load_by_day(spark, df, target)
    assert sorted(spark.read.parquet(current).select(*df.columns).collect()) == full
    again = load_by_day(spark, df, target)
    assert sorted(spark.read.parquet(again).select(*df.columns).collect()) == full
    empty = load_by_day(spark, df.limit(0), os.path.join(tempfile.mkdtemp(), "empty"))
    assert spark.read.parquet(empty).columns == df.columns


def test_shared_folder_falls_back_to_the_context_checkpoint_folder(spark):
    from pairlab import session

    class NoSetting:
        def get(self, key, default=None):
            return default

    class SessionWithoutSetting:
        conf = NoSetting()
        sparkContext = spark.sparkContext

    expected = spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")
    assert session.shared_dir(SessionWithoutSetting()) == expected


def test_paths_without_scheme_are_looked_up_in_the_default_file_system(spark, tmp_path):
    from pairlab import session

    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    (tmp_path / "current").mkdir()
    conf.set("fs.viewfs.mounttable.shared.link./tables", f"file://{tmp_path}")
    conf.set("fs.defaultFS", "viewfs://shared")
    try:
        assert session.path_exists(spark, "/tables/current") and not session.path_exists(spark, "/tables/other")
    finally:
        conf.set("fs.defaultFS", before)
