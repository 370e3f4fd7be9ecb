"""Connected groups of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesserae.llm.words import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest member (``root``) of the connected group of every linked ``node``.

    ``links`` has columns ``a`` and ``b``. Every round turns links towards
    smaller neighbours, first from each node to those above it and then to
    those below, until only stars are left. Each round is stored, and its
    tasks get rows that were combined before. Nodes without links, and roots
    themselves, give no row.
    """
    def smaller(edges: DataFrame) -> DataFrame:
        return edges.where("node > root").distinct()

    edges = smaller(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")))
    before = None
    while True:
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        above = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("root"))
        edges = smaller(above)
        least = edges.groupBy("node").agg(F.min("root").alias("least"))
        below = edges.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = stored(smaller(below.union(least.select("node", "least"))), "components")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            return edges
        before = state


def link_members(members: DataFrame, verify: Callable[[DataFrame], DataFrame], possible: str = "true", leaders: int = 2,
                 details: DataFrame | None = None, meet: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Groups of items that share a ``bucket`` and that ``verify`` confirms as alike.

    ``members`` has columns ``bucket`` and ``id``, each pair once; ``verify`` takes pairs
    (``a``, ``b``) and returns those that hold. Members ``x`` and ``y`` for
    which the SQL condition ``possible`` fails are no pair; it may use the
    columns that ``details`` has for each ``id``. First one member of each bucket
    meets all others, which links a large group of copies without pairing it
    up. Buckets of two are done then. For the others this is repeated with
    other members, ``leaders`` times in all. What is
    then still apart is compared pair by pair, so that every two members of a
    bucket end up in one group or have been compared. ``meet``, if given, picks
    these pairs (``id``, ``other``) instead. It takes each ``id`` with its group
    so far (``of``) and must leave out no pair of two groups that ``verify``
    would confirm. Returns the ``root`` of each ``node``, as ``components`` does.
    """
    links = groups = None
    for turn in range(leaders + 1):
        if groups is None:
            now = members.withColumn("of", F.col("id"))
        else:
            roots = groups.withColumnRenamed("node", "id")
            now = members.join(roots, "id", "left").withColumn("of", F.coalesce("root", "id"))
        leader = F.min_by(F.struct("id", "of"), F.xxhash64("id", F.lit(turn)))
        apart = now.groupBy("bucket").agg(F.min("of").alias("low"), F.max("of").alias("high"), leader.alias("leader"), F.count("*").alias("n"))
        apart = apart.where("low < high")
        if turn < leaders:
            pairs = now.join(apart, "bucket").where("of != leader.of").select("id", F.col("leader.id").alias("other"))
        elif meet:
            pairs = meet(now.join(apart.select("bucket"), "bucket").select("id", "of").distinct())
        else:
            rest = now.join(apart.select("bucket"), "bucket")
            if details is not None:
                rest = rest.join(details, "id")
            pairs = (
                rest.alias("x").join(rest.alias("y"), "bucket")
                .where(f"x.id < y.id and x.of != y.of and {possible}").select("x.id", F.col("y.id").alias("other"))
            )
        pairs = pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
        found = stored(verify(pairs), "links")
        links = found if links is None else links.union(found)
        groups = components(links)
        if turn == 0:
            members = stored(members.join(apart.where("n > 2").select("bucket"), "bucket"), "links-open")
    return groups
