"""Mixing sources to target weights, with exact quotas for every output shard.

Each source gets a target in words. The documents of a source stand in a fixed
random order; the mix takes whole passes over them and then a beginning of that
order, up to the document that comes nearest to the target. The order is cut
into blocks of about equal words. A tree of multivariate hypergeometric draws
splits the taken blocks of all sources among the output shards: a node deals the
blocks it holds to its two halves as if they were drawn from one urn. So every
shard gets its exact number of blocks, a fair share of every source, and no
block that another shard has. Rows are then shuffled inside their shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tesserae.llm.words import packed, stored, word_count

#: Places in the random order of a source.
PLACES = 1 << 62
#: Equal stretches of that order for which words are summed to find where a source's draw ends.
BINS = 4096
#: Blocks into which one pass over all sources is cut, about.
BLOCKS = 4096


def sized(docs: DataFrame, source: str, text: str) -> DataFrame:
    """Rows of ``docs`` with their source, words and place in the source's random order."""
    return packed(docs).select(
        "row",
        F.col("row")[source].alias("source"),
        word_count(F.col("row")[text]).alias("size"),
        F.shiftrightunsigned(F.xxhash64("row"), 2).alias("place"),
    )


def targets(sizes: DataFrame, weights: tuple, share: float, most: float) -> DataFrame:
    """Words to take from each source (source, source_size).

    Targets are in proportion to the weights and add up to ``share`` of all
    words. One that exceeds ``most`` times its source stops there, and the
    others take over the excess. There is one row for each source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    upto, rest = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything, whole = Window.partitionBy(), by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pick = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1).cast("int"))
    # The rate at which all sources from this one on share what those before it leave.
    rate = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(upto), F.lit(0))) / F.sum("weight").over(rest)
    return (
        sizes.withColumn("weight", pick.cast("double"))
        .withColumn("room", most * F.col("source_size"))
        .withColumn("rate", rate)
        .withColumn("rate", F.first(F.when(F.col("rate") * F.col("weight") <= F.col("room"), F.col("rate")), True).over(whole))
        .withColumn("target", F.least(F.col("room"), F.coalesce(F.col("rate") * F.col("weight"), F.col("room"))))
        .select("source", "source_size", "target")
    )


def draw_ends(rows: DataFrame, weights: tuple, share: float, most: float) -> DataFrame:
    """Per source: its target, the whole passes, and the last place of the partial pass (-1: none)."""
    width = PLACES // BINS
    bins = rows.groupBy("source", F.expr(f"place div {width}").alias("bin")).agg(F.sum("size").alias("words"))
    bins = stored(bins, "mixing-bins")
    goals = targets(bins.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    goals = goals.withColumn("passes", passes.cast("int")).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("source_size"))
    goals = stored(goals, "mixing-targets")

    order = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    edge = (
        bins.withColumn("before", F.sum("words").over(order) - F.col("words"))
        .join(goals.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words")))
        .select("of", "bin", "before", "rest")
    )
    edge = stored(edge, "mixing-edges")
    # Only the rows of one bin of each source are put in order.
    within = Window.partitionBy("of").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    last = (
        rows.select("source", "size", "place")
        .join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.expr(f"place div {width}") == F.col("bin")))
        .withColumn("middle", F.col("before") + F.sum("size").over(within) - F.col("size") / 2)
        .groupBy("of", "bin")
        .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("place"))).alias("place"))
        .select("of", F.coalesce("place", F.col("bin") * width - 1).alias("last"))
    )
    return (
        goals.join(last, F.col("source").eqNullSafe(F.col("of")), "left")
        .select("source", "source_size", "target", "passes", F.coalesce("last", F.lit(-1)).alias("last"))
    )


def chance(*keys: Column) -> Column:
    """A number from 0 up to 1 that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def halved(quotas: Column, room: Column, node: Column) -> Column:
    """How many blocks of each source go left when ``room`` of all blocks are drawn without return.

    Every block goes left with the chance that the room still left has among
    the blocks not yet dealt, which is one multivariate hypergeometric draw.
    """

    def deal(state, quota, source):
        return F.aggregate(
            F.when(quota > 0, F.sequence(F.lit(1).cast("long"), quota)).otherwise(F.array().cast("array<long>")),
            state,
            lambda s, i: F.when(
                chance(node, source, i) * s["blocks"] < s["room"],
                F.struct((s["room"] - 1).alias("room"), (s["blocks"] - 1).alias("blocks")),
            ).otherwise(F.struct(s["room"].alias("room"), (s["blocks"] - 1).alias("blocks"))),
        )

    start = F.struct(
        F.struct(room.alias("room"), F.aggregate(quotas, F.lit(0).cast("long"), lambda a, q: a + q).alias("blocks")).alias("urn"),
        F.array().cast("array<long>").alias("left"),
    )

    def step(state, quota):
        urn = deal(state["urn"], quota, F.size(state["left"]))
        return F.struct(urn.alias("urn"), F.concat(state["left"], F.array(state["urn"]["room"] - urn["room"])).alias("left"))

    return F.aggregate(quotas, start, step)["left"]


def split_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """Split ``quotas`` (source, blocks) among shards: per source, the shards of its blocks in order."""
    one = quotas.agg(F.sort_array(F.collect_list(F.struct("source", "blocks"))).alias("of"))
    nodes = one.select(
        F.lit(0).alias("low"), F.lit(shards).alias("high"), F.col("of.source").alias("sources"), F.col("of.blocks").alias("quotas"),
        F.aggregate("of.blocks", F.lit(0).cast("long"), lambda a, q: a + q).alias("all"))

    def until(shard: Column) -> Column:
        return F.floor(F.col("all") * shard / shards)

    for _ in range((shards - 1).bit_length()):
        middle = F.expr("(low + high) div 2").cast("int")
        left = F.when(
            F.col("high") - F.col("low") > 1,
            halved(F.col("quotas"), until(middle) - until(F.col("low")), F.col("low") * shards + F.col("high")),
        )
        nodes = nodes.withColumns({"middle": middle, "left": left}).select(
            "sources", "all",
            F.explode(F.when(F.col("left").isNull(), F.array(F.struct("low", "high", "quotas"))).otherwise(F.array(
                F.struct("low", F.col("middle").alias("high"), F.col("left").alias("quotas")),
                F.struct(F.col("middle").alias("low"), "high", F.zip_with("quotas", "left", lambda q, x: q - x).alias("quotas")),
            ))).alias("node"),
        ).select("sources", "all", "node.*")
    dealt = nodes.select("low", F.explode(F.arrays_zip("sources", "quotas")).alias("of"))
    runs = F.sort_array(F.collect_list(F.struct("low", "of.quotas")))
    return dealt.groupBy(F.col("of.sources").alias("source")).agg(
        F.flatten(F.transform(runs, lambda r: F.array_repeat(r["low"], r["quotas"].cast("int")))).alias("dealt"))


def draw_plan(rows: DataFrame, weights: tuple, share: float, most: float, shards: int) -> DataFrame:
    """One row per source: target, where its draw ends, and the shard of each block of each pass."""
    ends = stored(draw_ends(rows, weights, share, most), "mixing-ends")
    total = F.greatest(F.sum("source_size").over(Window.partitionBy()), F.lit(1))
    cuts = ends.withColumn("cuts", F.greatest(F.lit(1), F.round(BLOCKS * F.col("source_size") / total)).cast("long"))
    taken = F.col("passes") * F.col("cuts") + F.when(F.col("last") < 0, 0).otherwise(block_of(F.col("last"), F.col("cuts")) + 1)
    cuts = stored(cuts.withColumn("blocks", taken.cast("long")), "mixing-blocks")
    dealt = split_quotas(cuts.select("source", "blocks"), shards).withColumnRenamed("source", "of")
    # The blocks of a source are permuted before they meet the shards that they were dealt to.
    order = F.array_sort(F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda b: F.struct(F.xxhash64("source", b).alias("at"), b.alias("block"))))
    shard_of = F.transform(
        F.array_sort(F.zip_with(order, "dealt", lambda o, s: F.struct(o["block"].alias("block"), s.alias("shard")))),
        lambda x: x["shard"])
    return cuts.join(dealt, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("of"), "source_size", "target", "passes", "last", "cuts",
        F.when(F.col("blocks") > 0, shard_of).alias("shard_of"))


def block_of(place: Column, cuts: Column) -> Column:
    """The block, from 0, of a place in a source's order that is cut into ``cuts`` blocks."""
    return F.least(F.floor(place / F.lit(float(PLACES)) * cuts), cuts - 1).cast("int")


def planned(docs: DataFrame, source: str = "source", text: str = "text", weights: tuple = (3, 1, 2),
            share: float = 1.5, most: float = 2.0, shards: int = 8) -> DataFrame:
    """Each row of ``docs`` once, with the shards that take it.

    Returns struct ``row``, ``source_size``, ``target`` (both of its source,
    in words), ``size``, ``place`` and ``shards``: one entry for each time that
    the mix takes the row, so at most ``ceil(most)`` entries. Sources by code
    point, null last, have the weights in turn. Null texts have no words. Equal
    rows are taken alike. An empty table gives no rows.
    """
    rows = sized(docs, source, text)
    plan = stored(draw_plan(rows, weights, share, most, shards), "mixing-plan")
    block = block_of(F.col("place"), F.col("cuts"))
    copies = F.col("passes") + (F.col("place") <= F.col("last")).cast("int")
    # One row per source: Spark broadcasts the plan while it is small and joins by source beyond.
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumns({"block": block, "copies": copies}).select(
        "row", "source_size", "target", "size", "place", "block",
        F.when(F.col("copies") > 0, F.transform(
            F.sequence(F.lit(0), F.col("copies") - 1),
            lambda c: F.get("shard_of", (c * F.col("cuts") + F.col("block")).cast("int")))
        ).otherwise(F.array().cast("array<int>")).alias("shards"),
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: the taken rows of ``docs``, repeats included, in shuffled order.

    ``options`` are those of ``planned``. The result has the columns of
    ``docs``; its partitions hold whole blocks, shard by shard.
    """
    taken = planned(docs, **options).select("row", "place", "block", F.posexplode("shards").alias("copy", "shard"))
    return (
        taken.repartition("shard", "copy", "block")
        .sortWithinPartitions("shard", F.xxhash64("place", "copy"))
        .select("row.*")
    )
