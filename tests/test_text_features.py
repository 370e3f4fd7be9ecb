"""Character bigrams and hashed bucket counts, against direct computations."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tesserae.functions import text as tx
from tesserae.operators import features as ft


def poly31_counts(text: str, n: int = 1000) -> dict[int, int]:
    """Bucket counts computed directly from the UTF-16 code units."""
    raw = text.encode("utf-16-be")
    units = [int.from_bytes(raw[i:i + 2], "big") for i in range(0, len(raw), 2)]
    if len(units) == 1:
        return {units[0] % n: 1}
    return dict(Counter((31 * a + b) % n for a, b in zip(units, units[1:])))


def code_point_bigrams(text: str) -> list[str]:
    if len(text) == 1:
        return [text]
    return [text[i:i + 2] for i in range(len(text) - 1)]


EDGE_TEXTS = ["", "a", "ab", "abab", "a\nb", "😀ab", "AB", "Йн", "a😀", "😀",
              "﻿line\r", "  padded  ", "ΑΒΓ δ", "x\ty"]


def _frame(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")


def test_char_bigrams_edge_cases(spark):
    df = _frame(spark, EDGE_TEXTS + [None])
    got = {r["id"]: r["b"] for r in df.select("id", tx.char_bigrams("text").alias("b")).collect()}
    for i, t in enumerate(EDGE_TEXTS):
        assert got[i] == code_point_bigrams(t), t
    assert got[len(EDGE_TEXTS)] is None


def test_poly31_known_buckets(spark):
    df = _frame(spark, ["a", "ab", "abab", "a\nb", "😀ab", "AB", "Йн"])
    vecs = ft.with_term_counts(df, "text").orderBy("id").collect()
    got = [dict(zip(r["buckets"], r["counts"])) for r in vecs]
    assert got == [{97: 1}, {105: 1}, {105: 2, 135: 1}, {17: 1, 408: 1},
                   {899: 1, 889: 1, 105: 1}, {81: 1}, {604: 1}]


def test_empty_and_null_text(spark):
    df = _frame(spark, ["", None])
    rows = ft.with_term_counts(df, "text").orderBy("id").collect()
    assert rows[0]["buckets"] == [] and rows[0]["counts"] == []
    assert rows[1]["buckets"] is None and rows[1]["counts"] is None
    assert ft.hashed_term_counts(df, "id").count() == 0


def test_murmur3_matches_spark_hashing(spark):
    df = _frame(spark, ["ab"])
    row = ft.with_term_counts(df, "text", scheme=ft.MURMUR3).collect()[0]
    assert dict(zip(row["buckets"], row["counts"])) == {919: 1}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)),
                        max_size=40), min_size=1, max_size=20))
def test_poly31_counts_match_direct_computation(spark, texts):
    df = _frame(spark, texts)
    got = {r["id"]: dict(zip(r["buckets"], r["counts"]))
           for r in ft.with_term_counts(df, "text").collect()}
    for i, t in enumerate(texts):
        assert got[i] == (poly31_counts(t) if t else {}), repr(t)


def test_term_count_rows_sum_to_terms(spark):
    texts = ["hello world", "😀😀a", "zz", "q"]
    counts = ft.hashed_term_counts(_frame(spark, texts), "id", "text").groupBy("id").agg(
        F.sum("tf").alias("n")).orderBy("id").collect()
    assert [r["n"] for r in counts] == [10, 4, 1, 1]


def test_normalized_weights_have_unit_length(spark):
    df = _frame(spark, ["abcabcabc", "x", ""])
    w = ft.normalized_term_weights(df, "id", "text").groupBy("id").agg(
        F.sum(F.col("weight") * F.col("weight")).alias("s")).collect()
    assert len(w) == 2
    for r in w:
        assert r["s"] == pytest.approx(1.0)


def test_feature_vectors_are_sparse_counts(spark):
    df = _frame(spark, ["abab"])
    v = ft.with_feature_vector(df, "text").collect()[0]["features"]
    assert v.size == 1000 and dict(zip(v.indices, v.values)) == {105: 2.0, 135: 1.0}
    n = ft.with_feature_vector(df, "text", normalize=True).collect()[0]["features"]
    assert float(n.dot(n)) == pytest.approx(1.0)
