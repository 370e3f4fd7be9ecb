"""Hashed character-bigram features.

A text becomes a sparse count vector: the buckets its bigrams hash to and how
often each bucket is hit. Two bucket schemes exist:

* ``poly31``  -- over UTF-16 code units, a pair ``(a, b)`` lands in
  ``(31*a + b) mod n`` (the JVM string hash of a two-character string);
* ``murmur3`` -- the code-point bigram's UTF-8 bytes hashed with 32-bit
  MurmurHash3 (seed 42), non-negative remainder mod ``n``; this is Spark ML's
  ``HashingTF``.

Counting happens inside each row (sort, then cut into runs), so building the
sparse vectors is a narrow, shuffle-free map that works on streams too. Only
operators that emit one row per (row, bucket) explode the result.
"""

from __future__ import annotations

import uuid

from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx

POLY31 = "poly31"
MURMUR3 = "murmur3"
SCHEMES = (POLY31, MURMUR3)
DEFAULT_NUM_FEATURES = 1000


def _tmp(name: str) -> str:
    return f"__{name}_{uuid.uuid4().hex[:8]}"


def with_term_counts(df: DataFrame, text_col: str = "text", scheme: str = POLY31,
                     num_features: int = DEFAULT_NUM_FEATURES,
                     buckets_col: str = "buckets", counts_col: str = "counts") -> DataFrame:
    """Add a row's sparse bigram count vector as two aligned arrays.

    ``buckets_col`` holds the distinct buckets in ascending order and
    ``counts_col`` how many bigrams fell in each. An empty text gives two
    empty arrays; a null text gives nulls.
    """
    if scheme == POLY31:
        units, buckets, ordered, starts = (_tmp("units"), _tmp("b"), _tmp("sorted"), _tmp("starts"))
        staged = (df.withColumn(units, tx.utf16_units(text_col))
                  .withColumn(buckets, tx.poly31_buckets(units, num_features))
                  .drop(units)
                  .withColumn(ordered, F.sort_array(buckets))
                  .drop(buckets)
                  .withColumn(starts, tx.run_starts(ordered)))
        null_text = F.col(text_col).isNull()
        return (staged
                .withColumn(buckets_col, F.when(null_text, None).otherwise(
                    F.array_distinct(ordered)))
                .withColumn(counts_col, F.when(null_text, None).otherwise(
                    tx.run_lengths(starts, F.size(ordered))))
                .drop(ordered, starts))
    if scheme == MURMUR3:
        bigrams, vec = _tmp("bigrams"), _tmp("vec")
        staged = df.withColumn(bigrams, F.coalesce(tx.char_bigrams(text_col),
                                                   F.array().cast("array<string>")))
        hashed = HashingTF(inputCol=bigrams, outputCol=vec, numFeatures=num_features,
                           binary=False).transform(staged)
        sparse = F.unwrap_udt(vec)
        null_text = F.col(text_col).isNull()
        return (hashed.drop(bigrams)
                .withColumn(vec, sparse)
                .withColumn(buckets_col, F.when(null_text, None).otherwise(F.col(vec)["indices"]))
                .withColumn(counts_col, F.when(null_text, None).otherwise(
                    F.transform(F.col(vec)["values"], lambda v: v.cast("long"))))
                .drop(vec))
    raise ValueError(f"unknown bucket scheme {scheme!r}; expected one of {SCHEMES}")


def hashed_term_counts(df: DataFrame, id_cols: list[str] | str, text_col: str = "text",
                       scheme: str = POLY31, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """One row per (id, bucket) with a count above zero: ``ids..., bucket, tf``.

    Empty and null texts give no rows. Counting is done within each input
    row, so there is no shuffle.
    """
    ids = [id_cols] if isinstance(id_cols, str) else list(id_cols)
    vecs = with_term_counts(df.select(*ids, text_col), text_col, scheme, num_features,
                            "_buckets", "_counts")
    return vecs.select(*ids, F.inline(F.arrays_zip(
        F.col("_buckets").alias("bucket"), F.col("_counts").alias("tf"))))


def normalized_term_weights(df: DataFrame, id_cols: list[str] | str, text_col: str = "text",
                            scheme: str = POLY31,
                            num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """One row per (id, bucket) with ``weight = count / Euclidean length``.

    The weights of a row square-sum to one; empty texts give no rows.
    """
    ids = [id_cols] if isinstance(id_cols, str) else list(id_cols)
    vecs = with_term_counts(df.select(*ids, text_col), text_col, scheme, num_features,
                            "_buckets", "_counts")
    vecs = vecs.withColumn("_norm", F.sqrt(tx.sum_of_squares("_counts").cast("double")))
    weights = F.transform("_counts", lambda c: c.cast("double"))
    return (vecs.select(*ids, "_norm", F.inline(F.arrays_zip(
        F.col("_buckets").alias("bucket"), weights.alias("count"))))
        .select(*ids, "bucket", (F.col("count") / F.col("_norm")).alias("weight")))


def bigram_occurrences(df: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per bigram occurrence of each input row, other columns kept."""
    others = [c for c in df.columns if c != text_col]
    return df.select(*others, F.explode(tx.char_bigrams(text_col)).alias("bigram"))


def with_feature_vector(df: DataFrame, text_col: str = "text", scheme: str = POLY31,
                        num_features: int = DEFAULT_NUM_FEATURES, normalize: bool = False,
                        features_col: str = "features") -> DataFrame:
    """Add an ML ``SparseVector`` of bigram counts (optionally unit length).

    The vector is built on the JVM by a ``CountVectorizerModel`` whose
    vocabulary is the bucket numbers themselves, so bucket ``i`` is vector
    position ``i`` and no row is densified.
    """
    from pyspark.ml.feature import Normalizer

    vecs = with_term_counts(df, text_col, scheme, num_features, "_fb", "_fc")
    terms = F.flatten(F.zip_with("_fb", "_fc", lambda b, c: F.array_repeat(
        b.cast("string"), c.cast("int"))))
    vocab = [str(i) for i in range(num_features)]
    raw_col = features_col if not normalize else _tmp("raw")
    counted = CountVectorizerModel.from_vocabulary(
        vocab, inputCol="_terms", outputCol=raw_col).transform(
            vecs.withColumn("_terms", terms).drop("_fb", "_fc")).drop("_terms")
    if not normalize:
        return counted
    return Normalizer(p=2.0, inputCol=raw_col, outputCol=features_col).transform(
        counted).drop(raw_col)
