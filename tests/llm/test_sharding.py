from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from tesserae.llm import sharding


def dealt(docs, shards=8):
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    return sharding.shard(docs, F.xxhash64("text"), size, shards).collect()


def check(found, shards=8):
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    for places in slots.values():
        assert sorted(places) == list(range(len(places)))
    return [sizes[s] for s in range(shards)]


def test_shards_have_near_equal_bytes_and_equal_texts_stay_together(documents, prose):
    rows = [(i, prose(i % 900, 5 + i % 40)) for i in range(1000)] + [(None, "no key"), (2000, None), (2001, ""), (5, prose(5, 10))]
    found = dealt(documents(rows))
    assert len(found) == len(rows)
    sizes = check(found)
    assert max(sizes) - min(sizes) < 0.05 * sum(sizes) / 8 + 1000
    shards = defaultdict(set)
    for r in found:
        shards[r["row"]["text"]].add(r["shard"])
        assert r["row"]["size"] == 8
    assert all(len(s) == 1 for s in shards.values())


def test_a_text_with_half_of_all_rows_is_spread(documents, prose):
    rows = [(i, "the same short text" if i % 2 else prose(i, 3)) for i in range(2000)]
    sizes = check(dealt(documents(rows)))
    assert max(sizes) < 1.05 * min(sizes)


def test_few_rows(documents):
    assert dealt(documents([])) == []
    assert [(r["slot"], r["size"]) for r in dealt(documents([(1, None)]))] == [(0, 1)]
