"""The chat history table: typed rows, redeliveries, repeated and partial loads."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tesserae.plans import history

# Made-up feed lines for the test: arrival, value.
LINES = [
    ("2026-03-02 23:59:59", '{"type":"message","user":"U1","text":"a","ts":"1772495999.000001"}'),
    ("2026-03-03 00:00:01", '{"type":"message","user":"U1","text":"a","ts":"1772495999.000001"}'),
    ("2026-03-03 00:00:02", '{"type":"hello"}'),
    ("2026-03-03 00:00:03", '{"type":"hello"}'),
    ("2026-03-03 00:00:04", '{"type":"reaction_added","event_ts":"1772496004.5"}'),
    ("2026-03-04 10:00:00", '{"type":"message","text":5.10,"ts":"soon"}'),
    ("2026-03-04 10:00:01", "{broken"),
    ("2026-03-04 10:00:02", "  "),
]


def feed(spark, numbers):
    rows = [(i, "f", LINES[i][0], "C1", LINES[i][1]) for i in numbers]
    made = spark.createDataFrame(rows, "recv_id long, landing_file string, at string, source_key string, value string")
    return made.select("recv_id", "landing_file", F.col("at").cast("timestamp_ntz").alias("arrived_at"), "source_key", "value")


def test_first_arrivals_and_events_without_a_time_stay(spark, workdir):
    found = history.load_history(feed(spark, range(8)), f"{workdir}/h", f"{workdir}/q").orderBy("recv_id").collect()
    assert [(r["recv_id"], str(r["day"]), r["type"], r["text"]) for r in found] == [
        (0, "2026-03-02", "message", "a"), (2, "2026-03-03", "hello", None), (3, "2026-03-03", "hello", None),
        (4, "2026-03-03", "reaction_added", None), (5, "2026-03-04", "message", "5.10")]
    at = {r["recv_id"]: r["us"] for r in spark.read.parquet(f"{workdir}/h").select("recv_id", F.unix_micros("happened_at").alias("us")).collect()}
    assert at == {0: 1772495999000001, 2: None, 3: None, 4: 1772496004500000, 5: None}
    assert [r["value"] for r in spark.read.parquet(f"{workdir}/q").collect()] == ["{broken"]
    days = {name for name in os.listdir(f"{workdir}/h".removeprefix("file:")) if name.startswith("day=")}
    assert days == {"day=2026-03-02", "day=2026-03-03", "day=2026-03-04"}


def test_repeated_and_overlapping_loads_store_no_row_twice(spark, workdir):
    paths = f"{workdir}/h", f"{workdir}/q"
    want = sorted(map(str, history.load_history(feed(spark, range(8)), f"{workdir}/h1", f"{workdir}/q1").collect()))
    for part in (range(1), range(1, 3), range(2, 7), range(8), range(8)):
        found = history.load_history(feed(spark, part), *paths)
    assert sorted(map(str, found.collect())) == want
    assert spark.read.parquet(paths[1]).count() == 1


def test_an_empty_feed_gives_an_empty_table(spark, workdir):
    assert history.load_history(feed(spark, []).limit(0), f"{workdir}/h", f"{workdir}/q").count() == 0
