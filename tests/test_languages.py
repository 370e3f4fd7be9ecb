"""Clusters named after languages, the channel report, and models of several sizes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tesserae.operators import clustering as cl
from tesserae.plans import corpus


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_one_pass_labels_like_each_model_alone(spark, small):
    lines = corpus.corpus(spark, small, "line_id", "text")
    models = cl.kmeans_fits(lines, [2, 5], restarts=1)
    together = cl.with_clusters_of_each(lines, models, keep=("line_id",))
    for k, model in models.items():
        alone = cl.with_clusters(lines, model, distance_col="distance").select("line_id", "cluster", "distance")
        assert together.where(F.col("model") == k).drop("model").exceptAll(alone).count() == 0
