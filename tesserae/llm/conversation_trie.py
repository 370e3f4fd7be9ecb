"""The tree of shared beginnings of conversations, with totals for every subtree.

Each distinct sequence of first turns is a node. Conversations that begin alike
share nodes, so a node tells how often its beginning occurs and what could be
saved by handling it once.

Subtree totals come from a centroid decomposition of the tree. A component that is
too large for one task is split at its centroid, the deepest node with more than
half of the component's weight below it. The parts hang below the centroid and
above it. What the centroid's subtree holds is added to the nodes on its path to
the top; these are just the other nodes with more than half of the weight below.
Every split halves the weight, so few rounds are needed, however long the
conversations are. A component that is small enough is summed in one pass from
its deepest nodes upwards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tesserae.llm.words import packed, stored

#: Nodes that one task sums up at a time.
COMPONENT_NODES = 50_000
#: Turns of a conversation that one task takes at a time.
BLOCK_TURNS = 1024


def root_node() -> Column:
    """The node of the empty beginning."""
    return F.struct(*(F.lit(0).cast("long").alias(x) for x in "ab"))


def numbered(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv``, ``place``, ``role``, ``text``: the turns of each conversation numbered from 1 by ``turn``.

    A null turn comes first. Turns of equal number are put in order by role and
    text, and repeated rows are turns of their own. A null role or text becomes
    empty. Turns are sorted in ranges, so that a very long conversation is spread
    over many tasks.
    """
    row = F.col("row")
    rows = packed(turns).select(
        row[conv].alias("conv"), row[turn].alias("turn"), *(F.coalesce(row[c], F.lit("")).alias(to) for c, to in ((role, "role"), (text, "text"))))
    order = ["conv", "turn", "role", "text"]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "turns")
    ranged = ranged.withColumn("place", F.row_number().over(Window.partitionBy("part", "conv").orderBy(*order)))
    sizes = ranged.groupBy("part", "conv").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # Only conversations that go on in another range have a row here.
    before = sizes.select("part", "conv", earlier.alias("before")).where("before > 0")
    return ranged.join(before, ["part", "conv"], "left").select(
        "conv", (F.col("place") + F.coalesce("before", F.lit(0))).alias("place"), "role", "text")


def visits(turns: DataFrame) -> DataFrame:
    """For each turn (conv, place, role, text) the ``node`` that it leads to, that node's
    ``parent`` and the length of the text (``chars``).

    A node is known by 128 bits: the combined hashes of its turns, each hashed
    with its place.
    """
    hashed = turns.select("conv", F.col("place").cast("long").alias("depth"), F.length("text").alias("chars"),
                          *(F.xxhash64(F.lit(i), "place", "role", "text").alias(name) for i, name in enumerate("ab")))
    hashed = hashed.withColumn("block", F.floor(F.col("depth") / BLOCK_TURNS))
    inside = Window.partitionBy("conv", "block").orderBy("depth")
    blocks = hashed.groupBy("conv", "block").agg(*(F.bit_xor(x).alias(x) for x in "ab"))
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("conv", "block", *(F.bit_xor(x).over(earlier).alias(f"{x}_before") for x in "ab")).where("a_before is not null")
    found = hashed.select("*", *(F.bit_xor(x).over(inside).alias(f"{x}_sum") for x in "ab")).join(before, ["conv", "block"], "left")
    sums = {x: F.col(f"{x}_sum").bitwiseXOR(F.coalesce(f"{x}_before", F.lit(0))) for x in "ab"}
    return found.select("conv", "depth", "chars", F.struct(*(s.alias(x) for x, s in sums.items())).alias("node"),
                        F.struct(*(s.bitwiseXOR(F.col(x)).alias(x) for x, s in sums.items())).alias("parent"))


def digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids, in ascending order, of the conversations (``conv``) that end at each ``node``."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, None
        for batch in batches:
            done = []
            for a, b, conv in zip(batch.a, batch.b, batch.conv):
                if now != (a, b):
                    if state:
                        done.append((*now, state.hexdigest()))
                    now, state = (a, b), sha256(str(conv).encode())
                else:
                    state.update(f",{conv}".encode())
            yield pd.DataFrame(done, columns=["a", "b", "digest"])
        if state:
            yield pd.DataFrame([(*now, state.hexdigest())], columns=["a", "b", "digest"])

    # Ids flow through one by one, so a node where very many conversations end needs no memory.
    ordered = ends.select("node.a", "node.b", "conv").repartition("a", "b").sortWithinPartitions("a", "b", "conv")
    return ordered.mapInPandas(digest, "a long, b long, digest string").select(F.struct("a", "b").alias("node"), "digest")


def summed(component: DataFrame, values: list[str]) -> DataFrame:
    """Totals of ``values`` below every node of components (``top``) that are summed in one task each."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top, waiting = None, defaultdict(lambda: [0] * len(values))
        for batch in batches:
            totals = []
            for where, node, parent, own in zip(zip(batch.top_a, batch.top_b), zip(batch.a, batch.b), zip(batch.parent_a, batch.parent_b), batch[values].to_numpy().tolist()):
                if where != top:
                    top = where
                    waiting.clear()
                # The nodes below came before, as they are deeper.
                total = [x + y for x, y in zip(own, waiting.pop(node, [0] * len(values)))]
                waiting[parent] = [x + y for x, y in zip(total, waiting[parent])]
                totals.append(total)
            yield pd.concat([batch[["a", "b"]], pd.DataFrame(totals, columns=values, dtype="int64")], axis=1)

    # The root has no parent. Any number does, as nothing comes after it.
    parent = F.coalesce("parent", root_node())
    flat = component.select("top.a", "top.b", "node.a", "node.b", parent["a"], parent["b"], "depth", *values).toDF(
        "top_a", "top_b", "a", "b", "parent_a", "parent_b", "depth", *values)
    ordered = flat.repartition("top_a", "top_b").sortWithinPartitions("top_a", "top_b", F.desc("depth"))
    found = ordered.mapInPandas(add, f"a long, b long, {', '.join(f'{v} long' for v in values)}")
    return found.select(F.struct("a", "b").alias("node"), *values)


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str], component_nodes: int = COMPONENT_NODES) -> DataFrame:
    """The sums of ``values`` over the subtree of every node: ``node``, ``values``.

    ``nodes`` has ``node``, ``parent``, ``depth``, ``weight`` (any number above 0
    of each node, summed over its subtree), ``conv`` (a conversation through the
    node) and ``values``; ``paths`` has the ``node`` and its ``parent`` for each
    ``conv`` and ``depth``.
    """
    more = [f"{v}_below" for v in values]
    columns = ["top", "node", "parent", "depth", "weight", "conv", *values, *more]
    rest = nodes.select(root_node().alias("top"), "node", "parent", "depth", "weight", "conv", *values, *(F.lit(0).cast("long").alias(m) for m in more))
    small, done = [], []
    while True:
        sizes = rest.groupBy("top").agg(F.count("*").alias("n"), F.max("weight").alias("whole"))
        sized = stored(rest.join(sizes, "top"), "trie-components")
        small.append(sized.where(F.col("n") <= component_nodes).select(columns))
        large = sized.where(F.col("n") > component_nodes)
        if large.isEmpty():
            break
        heavy = F.col("weight") * 2 > F.col("whole")
        centre = large.where(heavy).groupBy("top").agg(F.max_by(F.struct("node", "depth", "weight"), "depth").alias("centre"))
        steps = paths.select("conv", F.col("depth").alias("step"), F.col("node").alias("child"), F.col("parent").alias("over"))
        # A node lies below the centroid if its path goes through it.
        split = large.join(centre, "top").withColumn("step", F.when(F.col("depth") > F.col("centre.depth"), F.col("centre.depth") + 1))
        split = split.join(steps, ["conv", "step"], "left").withColumn("is_centre", F.col("node") == F.col("centre.node"))
        split = split.withColumn("below", F.coalesce(F.col("over") == F.col("centre.node"), F.lit(False)))
        split = stored(split.select(*columns, "whole", "centre", "is_centre", "below", "child"), "trie-split")
        totals = stored(split.where("below or is_centre").groupBy("top").agg(*(F.sum(v).alias(f"{v}_sum") for v in values)), "trie-centroids")
        done.append(split.where("is_centre").join(totals, "top").select("node", *((F.col(f"{v}_sum") + F.col(m)).alias(v) for v, m in zip(values, more))))
        over = heavy & ~F.col("is_centre")
        rest = split.where("not is_centre").join(totals, "top").select(
            F.when(F.col("below"), F.col("child")).otherwise(F.col("top")).alias("top"), "node", "parent", "depth",
            (F.col("weight") - F.when(over, F.col("centre.weight")).otherwise(0)).alias("weight"), "conv", *values,
            *((F.col(m) + F.when(over, F.col(f"{v}_sum")).otherwise(0)).alias(m) for v, m in zip(values, more)))
    parts = reduce(DataFrame.union, small)
    inside = summed(parts, values).join(parts.select("node", *more), "node")
    return reduce(DataFrame.union, done, inside.select("node", *((F.col(v) + F.col(m)).alias(v) for v, m in zip(values, more))))


def prefix_tree(turns: DataFrame, conversations: DataFrame, component_nodes: int = COMPONENT_NODES) -> DataFrame:
    """One row for every distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv``, ``place`` (from 1, without gaps), ``role`` and ``text``, none of
    them null; ``conversations`` has every ``conv``, also those without turns.
    Returns ``conv_id`` (the smallest member's), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children in
    the subtree), ``saved_tokens`` (characters of repeated turns in the
    subtree) and ``ends_sha256`` (a digest of the members that end here).
    Without conversations there are no rows.
    """
    paths = stored(visits(turns), "trie-visits")
    convs = conversations.select("conv").distinct()
    last = paths.groupBy("conv").agg(F.max("depth").alias("length"), F.max_by("node", "depth").alias("node"))
    ends = stored(convs.join(last, "conv", "left").select("conv", F.coalesce("length", F.lit(0)).alias("length"), F.coalesce("node", root_node()).alias("node")), "trie-ends")
    roots = ends.select("conv", F.lit(0).cast("long").alias("depth"), F.lit(0).alias("chars"), root_node().alias("node"), F.lit(None).cast("struct<a: long, b: long>").alias("parent"), "length")
    met = paths.join(ends.select("conv", "length"), "conv").select(roots.columns).union(roots)
    nodes = met.groupBy("node").agg(
        F.min("conv").alias("conv"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.count("*").alias("n_convs"),
        F.first("chars").alias("chars"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight"))
    nodes = stored(nodes, "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-nodes")
    valued = nodes.select("*", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    totals = subtree_totals(valued, paths, ["n_leaves", "saved_tokens"], component_nodes)
    above = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    return (
        nodes.join(totals, "node").join(above, "parent", "left").join(digests(ends), "node", "left")
        .select(F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("digest", F.lit(sha256().hexdigest())).alias("ends_sha256")))
