"""Approximate nearest neighbours by shifted space-filling curves.

Vectors are projected to a few dimensions, each time others, and put in order
along a Hilbert curve through a shifted grid. Near vectors often stand near each
other on at least one of the curves. Spark sorts each curve by ranges of its key
and cuts it into blocks; a query is compared with the blocks around its own
place on every curve, and the distances to the original vectors decide.

How far to look depends on the data. A bounded sample of the queries is compared
with all vectors, and the windows are made as wide as it takes to find the share
``RECALL`` of their true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tesserae.llm.words import stored

CURVES, CURVE_DIMENSIONS, CURVE_BITS = 8, 8, 7
BLOCK_ROWS = 4096
#: Share of the true neighbours that the windows are made for.
RECALL = 0.95
#: Queries that are compared with all vectors to find the width of the windows, at most.
SAMPLE_QUERIES = 256
#: Vectors from which the grid is measured, at most.
SAMPLE_VECTORS = 2_000
#: Queries compared at a time.
AT_ONCE = 128


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of grid cells (one row each, coordinates below ``2**bits``)."""
    x = cells.T.astype(np.int64)
    # Undo the turns of the curve from the coarsest level down.
    for level in reversed(range(1, bits)):
        low = (1 << level) - 1
        for axis in x:
            inside = (axis >> level) & 1 == 1
            swap = np.where(inside, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(inside, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros_like(x[0])
    for level in range(1, bits):
        turned ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turned
    key = np.zeros_like(turned)
    for level in reversed(range(bits)):
        for axis in x:
            key = (key << 1) | ((axis >> level) & 1)
    return key


@dataclass
class Curves:
    """Projections (vector dimensions x curves x curve dimensions) and the grid of each curve."""

    axes: np.ndarray
    low: np.ndarray
    cell: np.ndarray

    @classmethod
    def through(cls, vectors: np.ndarray) -> Curves:
        """Curves for vectors like these, which only set the place and scale of the grids."""
        size = vectors.shape[1]
        own, random = min(CURVE_DIMENSIONS, size), np.random.default_rng(0)
        per_turn = size // own
        turns = [np.linalg.qr(random.normal(size=(size, size)))[0][:, : per_turn * own] for _ in range(-(-CURVES // per_turn))]
        axes = np.concatenate(turns, 1)[:, : CURVES * own].reshape(size, CURVES, own)
        found = np.tensordot(vectors, axes, 1)
        spread = np.maximum(found.std(0), 1e-12)
        # Eight deviations, shifted by up to one of them.
        low = found.mean(0) - spread * (3.5 + random.uniform(size=spread.shape))
        return cls(axes, low, 8 * spread / (1 << CURVE_BITS))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """The place of each vector on each curve."""
        cells = np.clip((np.tensordot(vectors, self.axes, 1) - self.low) / self.cell, 0, (1 << CURVE_BITS) - 1).astype(np.int64)
        return np.stack([hilbert_keys(cells[:, i], CURVE_BITS) for i in range(CURVES)], 1)


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def closest(asked: np.ndarray, held: np.ndarray, first_id: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each row of ``asked``: its number, the rows of ``held`` nearest to it, at most ``most``, and their distances.

    Products give a quick estimate; those that can be among the nearest are
    measured exactly. Ties go to the smaller ``first_id``.
    """
    lengths = (held**2).sum(1)
    for start in range(0, len(asked), AT_ONCE):
        some = asked[start : start + AT_ONCE]
        rough = lengths - 2 * some @ held.T
        if len(held) > most:
            margin = 1e-12 * (lengths.max() + (some**2).sum(1))
            limit = np.partition(rough, most - 1, axis=1)[:, most - 1] + margin
        else:
            limit = np.full(len(some), np.inf)
        for i, vector in enumerate(some):
            near = np.flatnonzero(rough[i] <= limit[i])
            distance = np.sqrt(((held[near] - vector) ** 2).sum(1))
            order = np.lexsort((first_id[near], distance))[:most]
            yield start + i, near[order], distance[order]


def usable(rows: DataFrame, key: Column, vector: Column, is_query: Column) -> DataFrame:
    """Rows (id, vector, asks, node) that can be compared; ``node`` names equal vectors."""
    rows = rows.select(key.alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    node = F.concat(F.hex(F.xxhash64("vector")), F.lit("-"), F.hex(F.xxhash64(F.lit("again"), "vector")))
    return rows.where(F.size("vector") == (usual["size"] if usual else 0)).withColumn("node", node)


def distinct_vectors(rows: DataFrame, most: int) -> DataFrame:
    """One row for equal vectors: ``node``, ``vector``, ``asks``, and the ``most`` smallest ids that have it."""
    first = Window.partitionBy("node").orderBy("id")
    ids = (
        rows.select("node", "id").withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= most)
        .groupBy("node").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    return rows.groupBy("node").agg(F.first("vector").alias("vector"), F.bool_or("asks").alias("asks")).join(ids, "node")


def on_curves(vectors: DataFrame, curves: Curves) -> DataFrame:
    """Each vector once per ``curve``, with its ``rank`` there from 0."""

    def keys(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(curves.keys(matrix(vectors)))) if len(vectors) else pd.Series([], dtype=object)

    order = ["curve", "place", "node"]
    placed = vectors.select("*", F.posexplode(F.pandas_udf(keys, "array<long>")("vector")).alias("curve", "place"))
    # Ranges in order, sorted inside: the id holds the number of the range and the place in it.
    placed = placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    placed = stored(placed, "vectors-curves").withColumn("range", F.shiftright("at", 33))
    # Curves may meet inside a range, so ranks count from the first place that a curve has there.
    ranges = placed.groupBy("curve", "range").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    upto = Window.partitionBy("curve").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranges.withColumn("before", F.sum("n").over(upto) - F.col("n"))
    # There are only as many ranges as shuffle partitions.
    return placed.join(F.broadcast(ranges), ["curve", "range"]).select(
        "curve", (F.col("before") + F.col("at") - F.col("first")).alias("rank"), "node", "ids", "vector", "asks")


def window_width(vectors: DataFrame, ranked: DataFrame, k: int) -> int:
    """Ranks to look ahead and back for the share ``RECALL`` of the true neighbours of sampled queries."""
    sample = vectors.where("asks").orderBy(F.xxhash64("node"), "node").limit(SAMPLE_QUERIES).select("node", "vector").toPandas()
    if not len(sample):
        return 0
    asked, names = matrix(sample.vector), sample.node.to_numpy()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                ids = batch.ids.map(lambda x: x[0]).to_numpy()
                for i, near, distance in closest(asked, matrix(batch.vector), ids, k + 1):
                    yield pd.DataFrame({"of": names[i], "node": batch.node.to_numpy()[near], "distance": distance})

    nearest = Window.partitionBy("of").orderBy("distance", "node")
    true = (
        vectors.mapInPandas(compare, "of string, node string, distance double").where("of != node")
        .withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= k).select("of", "node").toPandas()
    )
    # At most SAMPLE_QUERIES * (k + 1) vectors, so the driver can hold their ranks.
    wanted = vectors.sparkSession.createDataFrame(pd.DataFrame({"node": np.unique(np.concatenate([names, true.node]))}), "node string")
    places = ranked.join(F.broadcast(wanted), "node").select("node", "curve", "rank").toPandas().pivot(index="node", columns="curve", values="rank")
    if not len(true):
        return 0
    apart = np.abs(places.loc[true.of].to_numpy() - places.loc[true.node].to_numpy()).min(1)
    return int(np.quantile(apart, RECALL, method="higher"))


def compared(ranked: DataFrame, width: int, most: int) -> DataFrame:
    """The nearest vectors (``ids``, ``score``) to each query ``node`` in each block that its windows reach."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, held = None, []
        for batch in batches:
            for (curve, number, asks), part in batch.groupby(["curve", "block", "asks"]):
                if (curve, number) != block:
                    block, held = (curve, number), []
                if not asks:
                    held.append(part)
                if not asks or not held:  # A window may reach beyond the end of its curve.
                    continue
                held = [pd.concat(held)]
                ids = held[0].ids.to_numpy()
                first_id, nodes = np.array([x[0] for x in ids]), part.node.to_numpy()
                for i, near, distance in closest(matrix(part.vector), matrix(held[0].vector), first_id, most):
                    yield pd.DataFrame({"node": nodes[i], "ids": ids[near], "score": distance})

    def block_at(rank: Column) -> Column:
        return F.floor(rank / BLOCK_ROWS)

    blocks = F.sequence(block_at(F.greatest(F.col("rank") - width, F.lit(0))), block_at(F.col("rank") + width))
    asked = ranked.where("asks").select("curve", F.explode(blocks).alias("block"), "asks", "node", "ids", "vector")
    held = ranked.select("curve", block_at(F.col("rank")).alias("block"), F.lit(False).alias("asks"), "node", "ids", "vector")
    # A block has a bounded number of vectors; its queries follow and are taken batch by batch.
    together = held.union(asked).repartition("curve", "block").sortWithinPartitions("curve", "block", "asks")
    return together.mapInPandas(search, "node string, ids array<long>, score double")


def nearest(rows: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 10) -> DataFrame:
    """The ``k`` nearest rows found for each row of ``rows`` that ``is_query`` picks.

    Returns ``query_id``, ``rank`` from 1, the neighbour's ``key`` and
    ``score``, the Euclidean distance in double precision, nearest first and
    ties to the smaller key. A row is no neighbour of its own key. Rows without
    a key take no part, nor do vectors that are null, zero, of another length
    than most, or hold null or non-finite values. Equal rows count once; a key
    with several vectors stands at each of them. With fewer than ``k`` other
    rows all are returned, and an empty table gives no rows.
    """
    most = k + 1  # One of them may be the query itself.
    known = usable(rows, F.col(key), F.col(vector), is_query).distinct()
    vectors = stored(distinct_vectors(known, most), "vectors-distinct")
    share = F.lit(SAMPLE_VECTORS / max(vectors.count(), 1))
    sample = vectors.where(F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < share * (1 << 30)).select("vector").toPandas()
    if not len(sample):
        sample = vectors.limit(1).select("vector").toPandas()
    curves = Curves.through(matrix(sample.vector) if len(sample) else np.ones((1, 1)))
    ranked = stored(on_curves(vectors, curves), "vectors-ranked")
    found = compared(ranked, window_width(vectors, ranked, k), most)
    found = found.select("node", F.explode("ids").alias("other"), "score").distinct()
    order = Window.partitionBy("node").orderBy("score", "other")
    # Equal vectors have the same neighbours, so many copies of a query are searched once.
    found = found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= most)
    by_key = Window.partitionBy("id").orderBy("score", "other")
    return (
        known.where("asks").select("id", "node").join(found, "node").where("id != other")
        .groupBy("id", "other").agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(by_key)).where(F.col("rank") <= k)
        .select(F.col("id").alias("query_id"), "rank", F.col("other").alias(key), "score")
    )
