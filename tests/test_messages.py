"""The current chat messages: edits, deletions, order of loads and repeated lines."""

from __future__ import annotations

from itertools import permutations

from tesserae.plans import messages

# Made-up feed lines for the test.
LINES = [
    '{"type":"message","channel":"C","user":"U1","text":"first","ts":"1.0"}',
    '{"type":"message","subtype":"message_changed","channel":"C","message":{"user":"U1","text":"tenth","ts":"1.0"},"ts":"10.0"}',
    '{"type":"message","subtype":"message_changed","channel":"C","message":{"user":"U1","text":"ninth","ts":"1.0"},"ts":"9.0"}',
    '{"type":"message","subtype":"message_deleted","channel":"C","deleted_ts":"2.0","ts":"3.0"}',
    '{"type":"message","channel":"C","user":"U2","text":"gone","ts":"2.0"}',
    '{"type":"message","channel":"D","text":5.10,"ts":"2.0"}',
    '{"type":"message","channel":"D","text":"same time, later","ts":"2.0"}',
    '{"type":"message","subtype":"message_changed","channel":"E","message":{"text":1e3,"ts":"4.0"}}',
    '{"type":"message","subtype":"message_changed","channel":"E","message":"odd","ts":"5.0"}',
    '{"type":"message","user":"U1","text":"no channel","ts":"1.0"}',
    '{"type":"message","channel":"C","user":"U1","ts":"7.0"}',
    '{"type":"hello","channel":"C","text":"x","ts":"8.0"}', "{broken", "",
]
CURRENT = {("C", "1.0", "U1", "tenth", True), ("D", "2.0", None, "5.10", False), ("E", "4.0", None, "1e3", True)}


def feed(spark, numbers):
    return spark.createDataFrame([(i, LINES[i]) for i in numbers], "recv_id long, value string")


def test_loads_in_any_order_give_what_one_load_gives(spark, workdir):
    assert sorted(messages.update_messages(feed(spark, range(14)), f"{workdir}/all").collect()) == sorted(CURRENT)
    for n, order in enumerate(permutations([range(0, 2), range(2, 5), range(4, 14)])):
        for part in order:
            found = messages.update_messages(feed(spark, part), f"{workdir}/{n}")
        assert set(map(tuple, found.collect())) == CURRENT and found.count() == len(CURRENT)


def test_an_empty_feed_gives_an_empty_table(spark, workdir):
    assert messages.update_messages(feed(spark, [0]).limit(0), workdir).count() == 0
