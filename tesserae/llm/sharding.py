"""Sharding by sampled splitters: contiguous key ranges of near equal size.

A sample of keys, drawn with chances in proportion to row sizes, gives quantile
boundaries that cut the keys into many more ranges than there are shards. A key
heavy enough to be a boundary is a range of its own and is subdivided if it is
overfull. The exact sizes of all ranges then put every row on one line of
bytes, which is cut into shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tesserae.llm.words import packed, stored

#: Keys in the sample, on average. The driver sorts them.
SAMPLE_KEYS = 50_000
RANGES_PER_SHARD = 64


def splitters(rows: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Keys that cut ``rows`` into ``ranges`` ranges of like size, by a size-weighted sample."""
    draw = F.pmod(F.xxhash64("key", "salt", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    sample = rows.where(draw < F.col("size") * (SAMPLE_KEYS / total))
    keys = np.sort(sample.select("key").toPandas()["key"].to_numpy(np.int64))
    return np.unique(keys[np.arange(1, ranges) * len(keys) // ranges] if len(keys) else keys)


def range_of(key: Column, boundaries: np.ndarray) -> Column:
    """Odd for a key that is a boundary, even for what lies between two of them."""

    def find(keys: pd.Series) -> pd.Series:
        at = keys.to_numpy(dtype=np.int64)
        return pd.Series(np.searchsorted(boundaries, at) + np.searchsorted(boundaries, at, "right"))

    return F.pandas_udf(find, "long")(key)


def shard(docs: DataFrame, key: Column, size: Column, shards: int = 8) -> DataFrame:
    """Deal out the rows of ``docs`` to shards whose total sizes are near equal.

    Returns each row as struct ``row`` beside ``size``, ``shard`` (from 0) and
    ``slot``, its place in the shard without gaps from 0. ``key`` gives a
    bigint (null counts as 0), ``size`` a positive one. Rows of one key share a
    shard unless the key is heavier than a range; then they are spread over
    neighbouring shards. Equal rows get slots of their own. An empty table
    gives no rows. The input is stored once in the session's shared folder, so
    pass only the columns that the shards shall hold.
    """
    rows = packed(docs.select("*", F.struct(F.coalesce(key, F.lit(0)).alias("key"), size.alias("size")).alias("__by")))
    names = [F.col("row")[name].alias(name) for name in docs.columns]
    rows = rows.select(
        F.struct(*names).alias("row"), "row.__by.*", F.xxhash64("row").alias("salt"))
    rows = stored(rows, "sharding")
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = shards * RANGES_PER_SHARD
    ranged = rows.withColumn("range", range_of(F.col("key"), splitters(rows, total, ranges)))

    # One row for each range, so at most twice as many as boundaries.
    heavy = {
        r["range"]: -(-r["bytes"] * ranges // total)
        for r in ranged.groupBy("range").agg(F.sum("size").alias("bytes")).collect()
        if r["range"] % 2 and r["bytes"] * ranges > total
    }
    parts = F.lit(1)
    if heavy:
        table = F.create_map(*(F.lit(x) for pair in heavy.items() for x in pair))
        parts = F.coalesce(table[F.col("range")], parts)
    ranged = ranged.withColumn("parts", parts).withColumn("part", F.pmod("salt", F.col("parts")))

    # Where each part of a range begins on the line of bytes and in the order of rows.
    begin, bytes_before, rows_before = [], 0, 0
    sums = ranged.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    for r in sorted(sums.collect()):
        begin.append((r["range"], r["part"], bytes_before, rows_before))
        bytes_before, rows_before = bytes_before + r["bytes"], rows_before + r["n"]
    begins = docs.sparkSession.createDataFrame(begin, "range long, part long, first_byte long, first_row long")

    part = Window.partitionBy("range", "part").orderBy("key", "salt")
    of_key = Window.partitionBy("range", "part", "key")
    spread = F.col("parts") > 1
    middle = F.when(spread, F.col("end") - F.col("size") / 2).otherwise(
        (F.min(F.col("end") - F.col("size")).over(of_key) + F.max("end").over(of_key)) / 2)
    placed = (
        ranged.join(F.broadcast(begins), ["range", "part"])
        .withColumn("nth", F.row_number().over(part) - 1)
        .withColumn("end", F.sum("size").over(part.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("middle", F.col("first_byte") + middle)
        .withColumn("shard", F.least(F.floor(F.col("middle") * shards / total), F.lit(shards - 1)).cast("int"))
        .withColumn("nth", F.col("first_row") + F.col("nth"))
    )
    firsts = placed.groupBy("shard").agg(F.min("nth").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "row", "size", "shard", (F.col("nth") - F.col("first")).alias("slot"))
