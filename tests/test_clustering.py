"""Scoring with stored centres, training, and model storage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tesserae.operators import clustering as cl
from tesserae.operators import features as ft

N = ft.DEFAULT_NUM_FEATURES


def centre(**weights: float) -> tuple[float, ...]:
    c = [0.0] * N
    for k, v in weights.items():
        c[int(k[1:])] = v
    return tuple(c)


def _texts(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")


def test_nearest_centre_and_ties_to_lowest_id(spark):
    # "ab" -> bucket 105, "abab" -> {105: 2, 135: 1}
    model = cl.CentreModel((centre(b105=1.0), centre(b135=5.0), centre(b105=1.0)), (0, 1, 2))
    got = {r["id"]: r["cluster"] for r in
           cl.assign_clusters(_texts(spark, ["ab", "abab", "", None]), model, keep=("id",))
           .collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: None}


def test_empty_text_goes_to_centre_nearest_origin(spark):
    model = cl.CentreModel((centre(b1=3.0), centre(b2=1.0)), (4, 9))
    got = cl.assign_clusters(_texts(spark, [""]), model, keep=("id",)).collect()[0]
    assert got["cluster"] == 9


def test_cost_is_sum_of_squared_distances(spark):
    model = cl.CentreModel((centre(b105=1.0), centre(b97=2.0)), (0, 1))
    # "ab": x={105:1} -> 0 to centre 0; "a": x={97:1} -> 1 to centre 1; "": 1 to centre 0
    row = cl.clustering_cost(_texts(spark, ["ab", "a", ""]), model).collect()[0]
    assert (row["lines"], row["cost"]) == (3, 2.0)


def test_normalized_scoring_scales_vectors(spark):
    model = cl.CentreModel((centre(b105=1.0), centre(b105=0.1, b135=0.1)), (0, 1),
                           normalized=True)
    got = cl.assign_clusters(_texts(spark, ["abababab"]), model, keep=("id",)).collect()
    assert got[0]["cluster"] == 0


def test_training_separates_two_scripts(spark):
    latin = ["the quick brown fox jumps", "a lazy dog sleeps here", "quick brown dogs run"] * 10
    cyrillic = ["быстрая лиса прыгает", "ленивая собака спит", "лиса и собака бегут"] * 10
    df = _texts(spark, latin + cyrillic)
    model = cl.kmeans_train(df, "text", k=2, normalize=True)
    labels = cl.assign_clusters(df, model, keep=("id",)).orderBy("id").collect()
    left = {r["cluster"] for r in labels[:30]}
    right = {r["cluster"] for r in labels[30:]}
    assert len(left) == 1 and len(right) == 1 and left != right


def test_training_rejects_bad_input(spark):
    df = _texts(spark, ["a", "b"])
    with pytest.raises(ValueError):
        cl.kmeans_train(df, "text", k=1)
    with pytest.raises(ValueError):
        cl.kmeans_train(df.where(F.lit(False)), "text", k=2)


def test_save_load_roundtrip_and_versions(spark, workdir):
    old = cl.CentreModel((centre(b1=1.0), centre(b2=2.0)), (0, 1))
    new = cl.CentreModel((centre(b3=0.5), centre(b4=0.25), centre(b5=1.5)), (2, 5, 7),
                         scheme=ft.MURMUR3, normalized=True)
    path = f"{workdir}/model"
    assert cl.model_save(spark, old, path) == 1
    assert cl.model_save(spark, new, path) == 2
    assert cl.model_load(spark, path) == new


def test_save_refuses_foreign_path_and_keeps_old_model_on_failure(spark, workdir, monkeypatch):
    foreign = f"{workdir}/not-a-model"
    spark.range(1).write.parquet(foreign)
    model = cl.CentreModel((centre(b1=1.0), centre(b2=1.0)), (0, 1))
    with pytest.raises(ValueError):
        cl.model_save(spark, model, foreign)
    path = f"{workdir}/model"

    def breaks(self, spark):
        """Centres whose write fails in the task."""
        return spark.range(1).select(F.raise_error(F.lit("disk full")).alias("cluster"))

    for stored in (False, True):
        with monkeypatch.context() as patch:
            patch.setattr(cl.CentreModel, "centres_frame", breaks)
            with pytest.raises(Exception, match="disk full"):
                cl.model_save(spark, model, path)
        if stored:
            assert cl.model_load(spark, path) == model
        cl.model_save(spark, model, path)
    assert cl.model_load(spark, path) == model


def test_train_or_load(spark, workdir):
    with pytest.raises(ValueError):
        cl.train_or_load(spark, None, None)
    model = cl.CentreModel((centre(b1=1.0), centre(b2=1.0)), (0, 1))
    path = f"{workdir}/model"
    cl.model_save(spark, model, path)
    assert cl.train_or_load(spark, None, path, k=9) == model
    df = _texts(spark, ["aaaa", "bbbb", "aaab", "bbba"])
    trained = cl.train_or_load(spark, df, path, k=2, restarts=1)
    assert cl.model_load(spark, path) == trained


def test_explode_centres_rebuilds_centre(spark):
    df = spark.createDataFrame([(1, 0, [0.0, 2.5, 0.0, 1.0])],
                               "model_id long, cluster int, center array<double>")
    got = sorted((r["bucket"], r["value"]) for r in cl.explode_centres(df).collect())
    assert got == [(1, 2.5), (3, 1.0)]


def test_rows_are_drawn_for_seeding_where_they_are(spark):
    vectors = ft.with_feature_vector(_texts(spark, [f"text {i}" for i in range(200)]).repartition(4), "text").select("features")
    sample = cl._seeding_sample(vectors, 42)
    plan = sample._jdf.queryExecution().executedPlan().toString()
    assert "Coalesce" not in plan and "SinglePartition" in plan
    assert sample.rdd.getNumPartitions() == 1 and sample.count() == 200


def test_texts_are_scored_in_batches_as_one_by_one(spark):
    texts = _texts(spark, ["", "a", "ab", "abab", "x😀y\n\x00z", "ab" * 3000, None, "the cat sat on the mat", "﻿ño"])
    centres = tuple(tuple((31 * i * k % 97) / 970 for i in range(N)) for k in (3, 5, 3))
    for normalized in (False, True):
        model = cl.CentreModel(centres, (2, 7, 1), normalized=normalized)
        found = cl.with_clusters(texts, model, distance_col="distance")
        assert "ArrowEvalPython" in found._jdf.queryExecution().executedPlan().toString()
        each = cl.with_clusters_of_each(texts, {0: model}, keep=("id",)).select("id", "cluster", "distance").collect()
        assert sorted(found.where("text is not null").select("id", "cluster", "distance").collect()) == sorted(each)
        assert found.where("text is null and cluster is null").count() == 1


def test_training_deals_out_an_input_of_one_part(spark, monkeypatch):
    monkeypatch.setattr(cl, "VECTORS_TOGETHER", 50)
    held = []
    sample = cl._seeding_sample
    monkeypatch.setattr(cl, "_seeding_sample", lambda vectors, seed: held.append(
        vectors.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()) or sample(vectors, seed))
    lines = spark.createDataFrame([("ab" * (i % 7) + "cd" * (i % 3),) for i in range(400)], "text string").coalesce(1)
    model = cl.kmeans_train(lines, k=2, restarts=1)
    assert model.k == 2
    assert sum(held[0]) == 400 and max(held[0]) <= 60
