"""Archive and scoring streams: batches, restarts and what the sinks guarantee."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tesserae.operators import clustering as cl
from tesserae.plans import streams
from tesserae.sources.events import event_stream
from tesserae.streaming import pipelines as pl
from tesserae.streaming import sinks as sk


def _land(path: str, name: str, lines: list[str]) -> None:
    local = path.removeprefix("file:")
    os.makedirs(local, exist_ok=True)
    tmp = os.path.join(local, f".{name}.tmp")
    with open(tmp, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))
    os.rename(tmp, os.path.join(local, name))


def _archive(spark, landing, work, prefix, previews=None):
    emit = (lambda bid, rows: previews.append((bid, [r[0] for r in rows]))) if previews is not None \
        else (lambda bid, rows: None)
    q = pl.archive_stream(event_stream(spark, landing, 1), f"{work}/cp", prefix,
                          available_now=True, emit=emit)
    streams.finish(q)


def test_archive_stores_each_batch(spark, workdir):
    landing, prefix = f"{workdir}/landing", f"{workdir}/out/batch"
    _land(landing, "ev-1.jsonl", ["b", "c"])
    previews = []
    _archive(spark, landing, workdir, prefix, previews)
    got = pl.read_archive(spark, prefix).collect()
    assert sorted((r["batch_id"], r["value"]) for r in got) == [(0, "b"), (0, "c")]
    assert previews == [(0, ["b", "c"])]


def test_empty_batch_gives_empty_readable_folder(spark, workdir):
    prefix = f"{workdir}/out/batch"
    sk.batch_text_sink(prefix)(spark.createDataFrame([], "value string"), 3)
    assert spark.read.text(f"{prefix}-3").count() == 0


def test_without_prefix_nothing_is_written(spark, workdir):
    landing = f"{workdir}/landing"
    _land(landing, "ev-1.jsonl", ["b", "c"])
    previews = []
    _archive(spark, landing, workdir, None, previews)
    assert previews == [(0, ["b", "c"])]
    assert not os.path.exists(f"{workdir}/out".removeprefix("file:"))


def test_restart_neither_loses_nor_repeats(spark, workdir):
    landing, prefix = f"{workdir}/landing", f"{workdir}/out/batch"
    _land(landing, "ev-1.jsonl", ["a", "", "  ", "{bad"])
    _archive(spark, landing, workdir, prefix)
    _land(landing, "ev-2.jsonl", ["x", "a"])
    _archive(spark, landing, workdir, prefix)
    got = sorted(r["value"] for r in pl.read_archive(spark, prefix).collect())
    assert got == sorted(["a", "", "  ", "{bad", "x", "a"])


def test_late_messages_join_sessions_and_an_exact_half_hour_still_connects(spark, workdir):
    def said(user, *times):
        # Made-up messages.
        return [f'{{"type":"message","user":"{user}","channel":"C{t % 2}","ts":"{t}.000001","text":"t"}}' for t in times]

    landing = f"{workdir}/landing"

    def sessions(work):
        found = streams.stream_user_sessions(spark, landing, f"{workdir}/{work}", max_files_per_trigger=1)
        return sorted(found.selectExpr("user", "unix_micros(started_at)", "unix_micros(ended_at)", "messages").collect())

    _land(landing, "ev-1.jsonl", [*said("A", 3600, 0, 0), *said("B", 0, 1801), '{"type":"message","text":"t","ts":"1"}'])
    assert sessions("one") == [("A", 1, 1, 2), ("A", 3600000001, 3600000001, 1), ("B", 1, 1, 1), ("B", 1801000001, 1801000001, 1)]
    _land(landing, "ev-2.jsonl", said("A", 1800))
    want = [("A", 1, 3600000001, 4), ("B", 1, 1, 1), ("B", 1801000001, 1801000001, 1)]
    assert sessions("one") == sessions("one") == sessions("two") == want


def test_fresh_checkpoint_refuses_used_prefix(spark, workdir):
    landing, prefix = f"{workdir}/landing", f"{workdir}/out/batch"
    _land(landing, "ev-1.jsonl", ["a"])
    _archive(spark, landing, workdir, prefix)
    with pytest.raises(ValueError):
        pl.archive_stream(event_stream(spark, landing), f"{workdir}/other-cp", prefix,
                          available_now=True)


# Made-up chat events for the scoring tests.
EVENTS = ['{"type":"message","text":"ab"}', '{"type":"message","text":"abab"}',
          '{"type":"message","text":""}', '{"type":"presence_change"}', "{bad", "",
          '{"type":"message","text":"hi, there"}', '{"type":"message","text":"ab"}']


def _model():
    c0 = [0.0] * 1000
    c0[105] = 1.0
    c1 = [0.0] * 1000
    c1[135] = 5.0
    return cl.CentreModel((tuple(c0), tuple(c1)), (0, 1))


def test_stream_scoring_equals_batch_scoring(spark, workdir):
    landing = f"{workdir}/landing"
    _land(landing, "ev-1.jsonl", EVENTS[:4])
    _land(landing, "ev-2.jsonl", EVENTS[4:])
    model_path = f"{workdir}/model"
    cl.model_save(spark, _model(), model_path)
    streamed = streams.chat_live_scoring(spark, landing, model_path, f"{workdir}/s",
                                         max_files_per_trigger=1, emit=lambda b, r: None)
    batch = pl.scored_messages(spark.createDataFrame([(v,) for v in EVENTS], "value string"),
                               _model())
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    assert streamed.count() == 5


def test_prediction_lines_are_unescaped_pairs(spark, workdir):
    landing = f"{workdir}/landing"
    _land(landing, "ev-1.jsonl", EVENTS)
    model_path = f"{workdir}/model"
    cl.model_save(spark, _model(), model_path)
    lines = streams.prediction_text_lines(spark, landing, model_path, f"{workdir}/p",
                                          emit=lambda b, r: None)
    assert "(hi, there,0)" in {r["line"] for r in lines.collect()}
    text_out = spark.read.text(f"{workdir}/p/predictions/batch-*")
    assert text_out.where(F.col("value") == "(ab,0)").count() == 2


def test_running_counts_survive_restart(spark, workdir):
    landing = f"{workdir}/landing"
    _land(landing, "ev-1.jsonl", EVENTS[:4])
    first = streams.stream_event_type_counts(spark, landing, f"{workdir}/c")
    assert {r["event_type"]: r["events"] for r in first.collect()} == {
        "message": 3, "presence_change": 1}
    _land(landing, "ev-2.jsonl", EVENTS[4:])
    again = streams.stream_event_type_counts(spark, landing, f"{workdir}/c")
    assert {r["event_type"]: r["events"] for r in again.collect()} == {
        "message": 5, "presence_change": 1}


def test_dedup_keeps_smallest_receive_id(spark, workdir):
    landing = f"{workdir}/landing"
    rows = [(5, '{"type":"message","channel":"C","ts":"1.0","text":"first"}'),
            (9, '{"type":"message","channel":"C","ts":"1.0","text":"again"}'),
            (3, '{"type":"message","channel":"D","ts":"1.0","text":"other"}'),
            (7, '{"type":"message","text":"no channel"}'),
            (8, '{"type":"message","text":"no channel"}')]
    spark.createDataFrame(rows[:2], "recv_id long, value string").write.parquet(f"{landing}/a")
    spark.createDataFrame(rows[2:], "recv_id long, value string").write.parquet(f"{landing}/b")
    got = streams.stream_message_dedup(spark, f"{landing}/*", f"{workdir}/d")
    assert sorted(r["recv_id"] for r in got.collect()) == [3, 5, 7, 8]


@pytest.mark.parametrize("job", [streams.stream_event_type_counts, streams.stream_cluster_counts,
                                 streams.stream_channel_minute_counts, streams.stream_message_dedup, streams.stream_user_sessions,
                                 streams.chat_archive_stream, streams.chat_live_scoring])
def test_a_crash_after_the_output_was_written_loses_and_repeats_nothing(spark, workdir, monkeypatch, job):
    landing, model_path = f"{workdir}/landing", f"{workdir}/model"
    # Made-up messages with all fields.
    events = [f'{{"type":"message","channel":"C{i % 2}","user":"U{i % 2}","ts":"{i % 3}.5","text":"t{i}"}}' for i in range(6)]
    if job is streams.stream_message_dedup:
        spark.createDataFrame(list(enumerate(events)), "recv_id long, value string").write.parquet(landing)
    else:
        _land(landing, "ev-1.jsonl", events)
    cl.model_save(spark, _model(), model_path)
    args = [landing, model_path] if job in (streams.stream_cluster_counts, streams.chat_live_scoring) else [landing]
    want = Counter(job(spark, *args, f"{workdir}/whole").collect())

    start = pl._start

    def crashing(df, fn, *rest, **options):
        def write_then_die(batch, batch_id):
            fn(batch, batch_id)
            raise RuntimeError("killed")
        return start(df, write_then_die, *rest, **options)

    with monkeypatch.context() as patch:
        patch.setattr(pl, "_start", crashing)
        with pytest.raises(Exception, match="killed"):
            job(spark, *args, f"{workdir}/crashed")
    assert Counter(job(spark, *args, f"{workdir}/crashed").collect()) == want


def test_late_messages_join_sessions_and_an_exact_half_hour_still_connects(spark, workdir):
    def said(user, *times):
        # Made-up messages.
        return [f'{{"type":"message","user":"{user}","channel":"C{t % 2}","ts":"{t}.000001","text":"t"}}' for t in times]

    landing = f"{workdir}/landing"

    def sessions(work):
        found = streams.stream_user_sessions(spark, landing, f"{workdir}/{work}", max_files_per_trigger=1)
        return sorted(found.selectExpr("user", "unix_micros(started_at)", "unix_micros(ended_at)", "messages").collect())

    _land(landing, "ev-1.jsonl", [*said("A", 3600, 0, 0), *said("B", 0, 1801), '{"type":"message","text":"t","ts":"1"}'])
    assert sessions("one") == [("A", 1, 1, 2), ("A", 3600000001, 3600000001, 1), ("B", 1, 1, 1), ("B", 1801000001, 1801000001, 1)]
    _land(landing, "ev-2.jsonl", said("A", 1800))
    want = [("A", 1, 3600000001, 4), ("B", 1, 1, 1), ("B", 1801000001, 1801000001, 1)]
    assert sessions("one") == sessions("one") == sessions("two") == want


def test_fresh_checkpoint_refuses_used_update_log(spark, workdir):
    landing = f"{workdir}/landing"
    _land(landing, "ev-1.jsonl", EVENTS)
    streams.stream_event_type_counts(spark, landing, f"{workdir}/c")
    with pytest.raises(ValueError, match="already holds output"):
        pl.running_aggregate(pl.event_type_totals(event_stream(spark, landing)), f"{workdir}/c/updates",
                             f"{workdir}/other", available_now=True)
