"""Approximate aggregates with bounded error, for very large tables.

Both are single-pass, mergeable sketches: each task builds a small sketch of
its rows and only the sketches are shuffled, so memory and shuffle size do not
grow with the data or with one dominant key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: Column | str, group_cols: tuple[str, ...] = (),
                    rsd: float = 0.01, alias: str = "distinct") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values, overall or per group.

    ``rsd`` is the relative standard deviation; 0.01 keeps the error well
    inside 5% with high probability.
    """
    c = F.col(col) if isinstance(col, str) else col
    est = F.approx_count_distinct(c, rsd).cast("long").alias(alias)
    if group_cols:
        return df.groupBy(*group_cols).agg(est)
    return df.agg(est)


def approx_quantiles(df: DataFrame, col: str, probabilities: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """One row per probability ``p, value``: a value of the input whose rank is
    within ``N / accuracy`` of ``p * N`` (Greenwald-Khanna summaries; nulls skipped)."""
    qs = F.percentile_approx(F.col(col), [float(p) for p in probabilities], accuracy)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return (df.agg(qs.alias("_q"))
            .select(F.inline(F.arrays_zip(probs.alias("p"), F.col("_q").alias("value")))))
