"""Parsing raw chat lines: fields, corrupt flags and the message filter."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tesserae.operators import events as evo
from tesserae.plans import chat
from tesserae.streaming.pipelines import channel_minute_totals

# Made-up raw feed lines for the test, covering the odd shapes a feed delivers.
CASES = [
    ('{"type":"message","text":"hi"}', "message", "hi", False, True),
    ('{"type":"message","text":5}', "message", "5", False, True),
    ('{"type":"message"}', "message", None, False, False),
    ('{"type":"message","text":null}', "message", None, False, False),
    ('{"type":"message","text":""}', "message", "", False, True),
    ('{"type":"Message","text":"x"}', "Message", "x", False, False),
    ('{"ok":true,"text":"ack"}', None, "ack", False, False),
    ('{"type":"message","subtype":"message_changed","message":{"text":"n"}}', "message", None,
     False, False),
    ('{bad', None, None, True, False),
    ('[1]', None, None, True, False),
    ('[{"type":"message","text":"x"}]', None, None, True, False),
    ("null", None, None, True, False),
    ("true", None, None, True, False),
    ("42", None, None, True, False),
    ('"message"', None, None, True, False),
    ("", None, None, False, False),
    ("   ", None, None, False, False),
    ("\t", None, None, False, False),
    ("\u00a0\u2003", None, None, False, False),
    ('  {"type":"message","text":"padded"}\r', "message", "padded", False, True),
    ('{"type":"message","text":"x"} trailing', None, None, True, False),
    ('{"type":"message","text":"x"}{"type":"hello"}', None, None, True, False),
    ('{"type":"message","text":"x"},{"type":"hello"}', None, None, True, False),
    ("{'type':'message','text':'x'}", None, None, True, False),
    ('{"type":"message","text":NaN}', None, None, True, False),
    ('{"type":"message","text":"cut","item":{"a":1}', None, None, True, False),
    ('{"type":"message","text":"x"}] [{"a":1}', None, None, True, False),
    ('{"type":"message","text":"x"}} {"a":{"b":1}', None, None, True, False),
    ('{"type":"message","text":"x","files":[{"a":1}]}', "message", "x", False, True),
    ('{"type":"message","text":5.10}', "message", "5.10", False, True),
    ('{"type":"message","text" : -1e3 }', "message", "-1e3", False, True),
    ('{"type":"message","text":5-3}', None, None, True, False),
    ('{"type":"message","text":007}', None, None, True, False),
    ('{"type":"message","text":"say \\"text\\":5.10, yes"}', "message", 'say "text":5.10, yes', False, True),
    ('{"text":7,"type":5}', "5", "7", False, False),
    ('{"type":true}', "true", None, False, False),
    ('{"type":{"a":1.50}}', '{"a":1.5}', None, False, False),
    ('{"type":"[odd]"}', "[odd]", None, False, False),
    ('{"type":"message","text":"caf\\u00e9 \\ud83d\\ude00"}', "message", "café 😀", False, True),
]


def _feed(spark):
    return spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)],
                                 "recv_id long, value string")


def test_parse_events_fields_and_corrupt_flag(spark):
    rows = {r["recv_id"]: r for r in evo.parse_events(
        _feed(spark), keep=("recv_id",), fields=("type", "text")).collect()}
    for i, (_, typ, text, corrupt, _) in enumerate(CASES):
        assert (rows[i]["type"], rows[i]["text"], rows[i]["corrupt"]) == (typ, text, corrupt), i


def test_messages_keep_only_scorable_lines(spark):
    got = sorted(r["recv_id"] for r in evo.messages(_feed(spark), keep=("recv_id",)).collect())
    assert got == [i for i, c in enumerate(CASES) if c[4]]


def test_corrupt_events_copy_rows_unchanged(spark):
    got = evo.corrupt_events(_feed(spark)).orderBy("recv_id").collect()
    assert [r["value"] for r in got] == [c[0] for c in CASES if c[3]]


def test_event_type_counts(spark):
    got = {r["event_type"]: r["events"] for r in evo.event_type_counts(_feed(spark)).collect()}
    assert got == {"message": 12, "Message": 1, "[odd]": 1, None: 4}


def test_channel_minutes_use_message_time(spark):
    # Made-up messages: two in the same minute, one late, one with an unreadable ts.
    lines = ['{"type":"message","channel":"C1","text":"a","ts":"1772409739.712345"}',
             '{"type":"message","channel":"C1","text":"b","ts":"1772409730.000001"}',
             '{"type":"message","channel":"C1","text":"c","ts":"1772400000.5"}',
             '{"type":"message","channel":"C1","text":"d","ts":"soon"}',
             '{"type":"message","text":"e","ts":"1772409739.1"}']
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {(r["channel"], r["minute"].isoformat()): r["messages"]
           for r in channel_minute_totals(df).collect()}
    assert got == {("C1", "2026-03-02T00:02:00"): 2, ("C1", "2026-03-01T21:20:00"): 1}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_delays_do_not_depend_on_the_session_time_zone(spark, workdir, zone):
    # Made-up messages: the second arrives ten minutes late, the third is the first one again.
    line = '{"type":"message","channel":"C1","text":"a","ts":"1773018000.0"}'
    late = '{"type":"message","channel":"C1","text":"b","ts":"1773018001.0"}'
    rows = [(1, "2026-03-09 01:00:00", line), (2, "2026-03-09 01:10:01", late), (3, "2026-03-09 09:00:00", line)]
    feed = spark.createDataFrame(rows, "recv_id long, at string, value string")
    feed.select("recv_id", F.col("at").cast("timestamp_ntz").alias("arrived_at"), "value").write.parquet(f"{workdir}/chat_events.parquet")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        again = chat.redelivered_lines(spark, workdir).collect()
        lateness = chat.message_lateness(spark, workdir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in again] == [(3, 1, 28_800.0)]
    assert [tuple(r) for r in lateness] == [("C1", date(2026, 3, 9), 3, 2, 28_800.0)]
