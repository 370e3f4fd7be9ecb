from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tesserae.llm import nearest_vectors as nv

SCHEMA = "vec_id long, embedding array<float>, node string, rank int"


def rows(vectors, first=0):
    return [(first + i, [float(x) for x in v], "own", 1) for i, v in enumerate(vectors)]


def brute(table, query, k):
    """The k nearest other keys to a row of the table, by distance and then key."""
    own = np.array(dict((r[0], r[1]) for r in table)[query], np.float32).astype(float)
    found = [(float(np.sqrt(((np.array(v, np.float32).astype(float) - own) ** 2).sum())), key) for key, v, *_ in table if key != query]
    return sorted(found)[:k]


def search(spark, table, k=10, every=10):
    found = {}
    for q, rank, key, score in nv.nearest(spark.createDataFrame(table, SCHEMA), F.col("vec_id") % every == 0, k=k).orderBy("query_id", "rank").collect():
        found.setdefault(q, []).append((score, key))
        assert rank == len(found[q])
    return found


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = nv.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_small_tables_are_searched_exactly(spark):
    table = rows(np.random.default_rng(1).normal(size=(300, 12)))
    found = search(spark, table)
    assert len(found) == 30
    for query, near in found.items():
        want = brute(table, query, 10)
        assert [key for _, key in near] == [key for _, key in want]
        assert np.allclose([s for s, _ in near], [s for s, _ in want], rtol=0, atol=1e-12)


@pytest.mark.parametrize("clusters", [1, 40])
def test_windows_find_nine_tenths_of_the_neighbours(spark, clusters, monkeypatch):
    monkeypatch.setattr(nv, "BLOCK_ROWS", 64)
    random = np.random.default_rng(2)
    centres = random.normal(size=(clusters, 24)) * 3
    table = rows(centres[random.integers(0, clusters, 3000)] + random.normal(size=(3000, 24)))
    found = search(spark, table, every=50)
    hits = sum(len({key for _, key in near} & {key for _, key in brute(table, q, 10)}) for q, near in found.items())
    assert hits >= 0.9 * 10 * 60


def test_odd_vectors_take_no_part_and_copies_tie_by_key(spark):
    table = rows([[1, 0, 0]] * 40 + [[0, 1, 0]] * 2 + [[0.5, 0.5, 0]])
    odd = [(100, None), (110, []), (120, [0.0, 0.0, 0.0]), (130, [1.0, None, 0.0]), (140, [float("nan"), 0.0, 1.0]), (150, [float("inf"), 0.0, 1.0]), (160, [1.0, 2.0]), (None, [1.0, 0.0, 0.0])]
    found = search(spark, table + [(k, v, "own", 1) for k, v in odd] + table[:3])
    assert set(found) == {0, 10, 20, 30, 40}
    assert found[0] == [(0.0, k) for k in range(1, 11)]
    assert found[20] == [(0.0, k) for k in range(10)]
    assert [k for _, k in found[40]] == [41, 42, *range(8)]


def test_fewer_rows_than_asked_for(spark):
    assert search(spark, []) == {}
    assert search(spark, rows([[1, 2]])) == {}
    assert [k for _, k in search(spark, rows([[1, 2], [3, 4], [1, 3]]))[0]] == [2, 1]
