from __future__ import annotations

import random

from tesserae.llm.components import components


def test_components_match_a_plain_union_find(spark):
    pick = random.Random(3)
    links = [(pick.randrange(200), pick.randrange(200)) for _ in range(120)] + [(i, i + 1) for i in range(300, 340)] + [(5, 5)]
    root = {n: n for pair in links for n in pair}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: find(n) for n in root if find(n) != n}


def test_no_links_give_no_groups(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
