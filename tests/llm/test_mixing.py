from __future__ import annotations

from collections import Counter, defaultdict

from tesserae.llm import mixing


def plan(docs, **options):
    return [(r["row"], r["size"], r["source_size"], r["target"], r["shards"]) for r in mixing.planned(docs, **options).collect()]


def sources(prose):
    """One source with most rows, some small ones, one without a name, odd texts and a repeated row."""
    rows = [(i, prose(i, 20 + i % 50), "hot") for i in range(300)]
    rows += [(1000 + i, prose(i, 30), f"s{i % 4}") for i in range(120)]
    rows += [(2000 + i, prose(i, 10), None) for i in range(40)] + [(3000, None, "s1"), (3001, "", "s1"), (None, "no key here", "s2")]
    return rows + [rows[0]]


def test_each_source_comes_near_its_target(documents, prose):
    found = plan(documents(sources(prose)))
    assert len(found) == 464
    taken, size, target = Counter(), Counter(), {}
    for row, words, source_size, goal, shards in found:
        assert words == len((row["text"] or "").split()) and len(shards) <= 2
        taken[row["source"]] += words * len(shards)
        size[row["source"]] += words
        target[row["source"]] = goal
        assert row["id"] == 7 and row["size"] == 8
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    for source, goal in target.items():
        assert goal <= 2 * size[source] + 1e-9
        assert abs(taken[source] - goal) <= 80
    # By code point with null last, weights 3, 1, 2 in turn: those below their limit share alike.
    weight = dict(zip(sorted(s for s in target if s) + [None], (3, 1, 2, 3, 1, 2)))
    rates = {round(goal / weight[s], 6) for s, goal in target.items() if goal < 2 * size[s] - 1e-6}
    assert len(rates) == 1


def test_shards_get_equal_numbers_of_blocks_and_reruns_agree(documents, prose):
    docs = documents(sources(prose))
    first, again = (sorted(((r["doc_id"] or -1), s) for r, _, _, _, s in plan(docs)) for _ in range(2))
    assert first == again
    words = defaultdict(int)
    for _, size, _, _, shards in plan(docs):
        for shard in shards:
            words[shard] += size
    assert set(words) == set(range(8))
    assert max(words.values()) < 2 * min(words.values())


def test_the_mixture_has_the_planned_rows(documents, prose):
    docs = documents(sources(prose))
    want = Counter()
    for row, _, _, _, shards in plan(docs):
        want[row["doc_id"]] += len(shards)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == +want


def test_tables_without_rows_or_words(documents):
    assert plan(documents([])) == []
    assert [len(s) for *_, s in plan(documents([(1, None), (2, "")]))] == [0, 0]
