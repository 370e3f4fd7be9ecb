"""Relational operators: SQL over named views, distinct values, shares, samples, top-N."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def view_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword argument as a temporary view under its name and run ``query``.

    Views are session-scoped, so later queries in the session can use them too.
    Identifiers with spaces (``First Name``) need back-quotes in the query.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    """Unique combinations of ``cols`` (all columns when none are given).

    Planned as a partial hash aggregate before the shuffle and a final one
    after it, so only one row per distinct value and partition travels.
    Nulls compare equal to each other.
    """
    return (df.select(*cols) if cols else df).distinct()


def predicate_share(df: DataFrame, predicate: Column, scale: float = 1.0) -> DataFrame:
    """One row ``hits, total, share``: rows meeting ``predicate``, all rows, and
    ``scale * hits / total``.

    A null predicate counts as a miss; with no rows the share is null. One
    partial aggregate per partition, so the shuffle carries one row per task.
    """
    hit = F.coalesce(predicate, F.lit(False))
    agg = df.agg(F.count_if(hit).cast("long").alias("hits"), F.count(F.lit(1)).alias("total"))
    share = F.try_divide(F.col("hits").cast("double") * F.lit(float(scale)),
                         F.col("total").cast("double"))
    return agg.select("hits", "total", F.when(F.col("total") > 0, share).alias("share"))


def bernoulli_sample(df: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``, without replacement.

    Which rows are kept depends on the seed and on how the input is
    partitioned; use :func:`keyed_sample` for a partitioning-proof sample.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def key_hash_unit(key: Column | str) -> Column:
    """The first eight hex digits of ``md5(key as decimal text)`` over 2**32, in [0, 1)."""
    k = F.col(key) if isinstance(key, str) else key
    head = F.substring(F.md5(k.cast("string")), 1, 8)
    return F.conv(head, 16, 10).cast("long") / F.lit(float(2 ** 32))


def keyed_sample(df: DataFrame, key: str, fraction: float = 0.1) -> DataFrame:
    """Keep rows whose key hashes below ``fraction`` (see :func:`key_hash_unit`).

    The choice depends only on the key, never on order or partitioning, so
    the same rows come back on every run and at every scale. It is a plain
    filter: no shuffle.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(key_hash_unit(key) < F.lit(float(fraction)))


def top_n_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order_cols``, numbered from 1.

    Ties must be broken by ``order_cols`` themselves for a fixed answer. The
    rows are shuffled by the group keys once; each group is sorted in its
    task with spill, and the rank filter is applied as the window runs
    (Spark plans a group limit below the window).
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
