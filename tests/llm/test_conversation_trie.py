from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tesserae.llm import conversation_trie as ct

CLASHING = "conv string, place string, node int, depth int, row int"


def plain_tree(talks):
    """The same tree, built node by node. ``talks`` maps ids to tuples of (role, text)."""
    number, members, ends = {(None, None): 0}, defaultdict(list), defaultdict(list)
    for conv, turns in sorted(talks.items()):
        node = 0
        members[node].append(conv)
        for turn in turns:
            node = number.setdefault((node, turn), len(number))
            members[node].append(conv)
        ends[node].append(str(conv))
    above = {node: (parent, turn) for (parent, turn), node in number.items()}
    children = Counter(parent for parent, _ in number)
    depth, leaves, saved = {None: -1}, Counter(), Counter()
    for node, (parent, turn) in above.items():
        depth[node] = depth[parent] + 1
        at = node
        while at is not None:
            leaves[at] += not children[node]
            saved[at] += (len(members[node]) - 1) * len(turn[1] if turn else "")
            at = above[at][0]
    return sorted(
        (members[n][0], depth[n], members[p][0] if n else None, len(members[n]), children[n], leaves[n], saved[n], sha256(",".join(ends[n]).encode()).hexdigest())
        for n, (p, _) in above.items() if talks)


@pytest.fixture()
def talks():
    """Made-up conversations: random turns, a long one, copies of it that stop early, and one without turns."""
    pick = random.Random(5)
    made = {i: tuple((pick.choice(["user", ""]), pick.choice(["", "yes", "no, thanks"])) for _ in range(pick.randint(1, 6))) for i in range(80)}
    long = tuple(("user", f"step {n}") for n in range(1500))
    return made | {200: long, 201: long[:700], 202: long[:700], -3: ()}


def tree(spark, talks, **options):
    rows = [(c, n, *turn, "own", "own", 1, 2, 3) for c, turns in talks.items() for n, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, text string, {CLASHING}")
    convs = spark.createDataFrame([(c,) for c in talks], "conv long")
    return sorted(map(tuple, ct.prefix_tree(ct.numbered(turns), convs, **options).collect()))


@pytest.mark.parametrize("component_nodes", [ct.COMPONENT_NODES, 300])
def test_tree_equals_one_built_node_by_node(spark, talks, component_nodes):
    assert tree(spark, talks, component_nodes=component_nodes) == plain_tree(talks)


def test_components_split_down_to_single_nodes(spark, talks):
    few = {c: t for c, t in talks.items() if c < 12}
    assert tree(spark, few, component_nodes=1) == plain_tree(few)


def test_nothing_gives_no_nodes(spark):
    assert tree(spark, {}) == []


def test_turns_are_numbered_in_order(spark):
    rows = [(1, 5, "b", "x"), (1, None, None, "first"), (1, 5, "a", None), (1, 5, "a", None), (2, 9, "a", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert sorted(map(tuple, ct.numbered(turns).collect())) == [
        (1, 1, "", "first"), (1, 2, "a", ""), (1, 3, "a", ""), (1, 4, "b", "x"), (2, 1, "a", "y")]
