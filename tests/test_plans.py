"""Ready-made jobs against reference SQL on DuckDB, over the small and odd table sets."""

from __future__ import annotations

import os

import duckdb
import pytest

from tesserae.plans import corpus, messages, models

TABLES = ("chat_events", "corpus_lines", "name_counts", "name_files", "model_centers")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _table_sets(root: str) -> list[str]:
    sets = [os.path.join(root, "sf0.001"), os.path.join(root, "odd")]
    return [s for s in sets if os.path.exists(os.path.join(s, "chat_events.parquet"))]


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for folder in _table_sets(data_dir):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
        cons[folder] = con
    return cons


def test_tied_model_never_uses_the_duplicate_centre(spark, data_dir):
    labels = models.assign_clusters_tied_model(spark, os.path.join(data_dir, "sf0.001"))
    assert labels.where("cluster = 2").count() == 0
