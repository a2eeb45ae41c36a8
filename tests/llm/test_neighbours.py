"""Nearest vectors against brute force."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from whitespark.llm import neighbours


def brute_force(ids, vectors, queries, k):
    found = {}
    for q in queries:
        scores = (vectors * vectors[ids.index(q)]).sum(1)
        found[q] = [(ids[i], scores[i]) for i in sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i])) if ids[i] != q][:k]
    return found


def by_query(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        assert r["rank"] == len(found[r.query_id]) + 1
        found[r.query_id].append((r.vec_id, r.score))
    return found


def test_visiting_all_cells_is_exact(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VISITED_SHARE", 1.0)
    random = np.random.default_rng(2)
    vectors = random.normal(size=(300, 6)).round(2)
    vectors[50:150] = vectors[3]  # many equal vectors
    odd = [(900, None), (901, [0.0] * 6), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [1.0] * 3), (None, [1.0] * 6)]
    # Every tenth vector stands there five times.
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors) for _ in range(1 if i % 10 else 5)]
    table = spark.createDataFrame(rows + [(*o, 1, "x") for o in odd] * 2,
                                  "vec_id long, embedding array<double>, rank int, cell string")
    got = by_query(neighbours.nearest(table, F.col("vec_id") % 10 == 0, 7).collect())
    assert got == brute_force(list(range(300)), vectors, range(0, 300, 10), 7)
    few = by_query(neighbours.nearest(table.where("vec_id < 3"), F.col("vec_id") == 0, 7).collect())
    assert few == brute_force([0, 1, 2], vectors[:3], [0], 7)
    assert neighbours.nearest(table.limit(0), F.lit(True), 7).count() == 0


@pytest.mark.parametrize("size", [600, 6000])
def test_recall_beyond_the_visited_cells(spark, monkeypatch, size):
    monkeypatch.setattr(neighbours, "ROWS_PER_BLOCK", 700)
    vectors = np.random.default_rng(4).normal(size=(size, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = by_query(neighbours.nearest(table, F.col("vec_id") % 50 == 0, 10).collect())
    expected = brute_force(list(range(size)), vectors, range(0, size, 50), 10)
    hits = sum(len({v for v, _ in got[q]} & {v for v, _ in expected[q]}) for q in expected)
    assert hits >= 0.9 * 10 * len(expected)


def test_cells_are_visited_by_summed_distance():
    vectors = np.random.default_rng(5).normal(size=(500, 8))
    index = neighbours.MultiIndex(vectors, 5)
    index.rows[:] = np.bincount(index.cells(vectors), minlength=25)
    query = vectors[0]
    sums = (-index.books[0] @ query[:4])[:, None] + (-index.books[1] @ query[4:])[None]
    visited = index.visit(query, 500)
    assert len(visited) == (index.rows > 0).sum() and np.all(np.diff(sums.ravel()[visited]) >= 0)
