"""Views, distinct values, shares, samples and per-group top-N."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tesserae.operators import relational as rel


def test_view_sql_quotes_spaced_names(spark):
    df = spark.createDataFrame([(2013, "ANNA"), (2013, "ANNA"), (2014, "BO")],
                               "Year int, `First Name` string")
    got = rel.view_sql(spark, "SELECT DISTINCT `First Name` FROM names", names=df)
    assert sorted(r[0] for r in got.collect()) == ["ANNA", "BO"]


def test_distinct_values_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a")], "k int, v string")
    assert rel.distinct_values(df).count() == 2
    assert rel.distinct_values(df, "k").count() == 1


def test_predicate_share_counts_null_as_miss(spark):
    df = spark.createDataFrame([(1,), (200,), (None,), (150,)], "n int")
    row = rel.predicate_share(df, F.col("n") > 100).collect()[0]
    assert (row["hits"], row["total"], row["share"]) == (2, 4, 0.5)
    scaled = rel.predicate_share(df, F.col("n") > 100, scale=4.0).collect()[0]
    assert scaled["share"] == 2.0


def test_predicate_share_of_no_rows_is_null(spark):
    df = spark.createDataFrame([], "n int")
    row = rel.predicate_share(df, F.col("n") > 1).collect()[0]
    assert (row["hits"], row["total"], row["share"]) == (0, 0, None)


def test_keyed_sample_matches_md5_rule_and_ignores_partitioning(spark):
    ids = list(range(1, 2001))
    expected = {i for i in ids
                if int(hashlib.md5(str(i).encode()).hexdigest()[:8], 16) / 2 ** 32 < 0.1}
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    for parts in (1, 7):
        got = {r["id"] for r in rel.keyed_sample(df.repartition(parts), "id", 0.1).collect()}
        assert got == expected


def test_bernoulli_sample_is_a_subset_near_the_fraction(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    got = rel.bernoulli_sample(df, 0.1, seed=7)
    n = got.count()
    assert abs(n - 2000) <= 4 * (20000 * 0.1 * 0.9) ** 0.5 + 1
    assert got.select("k").distinct().count() == n


def test_top_n_per_group_breaks_ties_by_order(spark):
    df = spark.createDataFrame([(1, "B", 5), (1, "A", 5), (1, "C", 9), (2, "Z", 1)],
                               "g int, name string, total long")
    got = rel.top_n_per_group(df, ["g"], [F.col("total").desc(), F.col("name")], 2)
    assert sorted((r["g"], r["rank"], r["name"]) for r in got.collect()) == [
        (1, 1, "C"), (1, 2, "A"), (2, 1, "Z")]
