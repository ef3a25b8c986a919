"""Highest inner products against brute force. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from pyspark.sql import functions as F

from lodestar.llm import best_matches as bm

ROW = "vec_id long, vector array<int>, is_query boolean"


def expected(rows, k):
    found = []
    for i, (query_id, x, asks) in enumerate(rows):
        if asks and x:
            scores = [(-int(np.dot(np.array(x, object), np.array(y, object))), vec_id)
                      for j, (vec_id, y, _) in enumerate(rows) if j != i and y and len(y) == len(x)]
            found += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def clustered(seed, n, clusters=8, dim=6):
    random = np.random.default_rng(seed)
    centers = random.integers(-300, 300, (clusters, dim))
    return (centers[random.integers(0, clusters, n)] + random.integers(-4, 5, (n, dim))).tolist()


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(bm, "TASK_QUERIES", 20)
    monkeypatch.setattr(bm, "TASK_ROWS", 60)
    monkeypatch.setattr(bm, "PIVOT_QUERIES", 8)
    vectors = clustered(1, 400) + [[5, 5, 5, 5, 5, 5]] * 90
    rows = [(i, v, i % 4 == 0) for i, v in enumerate(vectors)]
    rows += [(900, None, True), (901, [1, 2], True), (902, [3, 4], False), (903, [2 ** 30, 1], True), (904, [7], True), (907, [], True),
             (8, [9, 9, 9, 9, 9, 9], True), (905, [1, 1, 1, 1, 1, 1], None), (906, [2 ** 30, 2 ** 29], False)]
    found = bm.best_matches(spark.createDataFrame(rows, ROW), 7).collect()
    assert sorted(map(tuple, found)) == expected(rows, 7)


def test_empty_table_and_no_queries(spark):
    assert bm.best_matches(spark.createDataFrame([], ROW)).collect() == []
    assert bm.best_matches(spark.createDataFrame([(1, [1], False), (2, [2], False)], ROW)).collect() == []


def test_clusters_need_few_rows_of_others():
    centers = np.array([[1000.0, 0], [0, 1000.0], [-1000.0, 0]])
    cells = bm.pd.DataFrame({"cell": range(3), "n": 50, "radius": 5.0, "longest": 1005.0, "queries": 5000, "reach": 5.0})
    nearest = bm.pd.DataFrame([(c, 1.0, 1000.0) for c in range(3) for _ in range(4)], columns=["cell", "away", "length"])
    plan = bm.needed(cells, nearest, {2: centers}, 3)
    assert sorted(zip(plan["cell"], plan["members"].map(tuple))) == [(0, (0,)), (1, (1,)), (2, (2,))]


@pytest.mark.parametrize("value, result", [([0.5, -0.01], [32, -1]), ([], []), ([None, 1.0], None), (None, None),
                                           ([float("nan")], None), ([float("inf")], None), ([1e300], None)])
def test_scaling(spark, value, result):
    one = spark.createDataFrame([(value,)], "x array<double>")
    assert one.select(bm.scaled(F.col("x"), 64.0)).first()[0] == result
