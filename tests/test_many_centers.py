"""The nearest of very many centers equals the nearest of few. All points are made up."""

from __future__ import annotations

import random

import pytest

from lodestar.operators import geometry as geo


@pytest.mark.parametrize("dim", [2, 3])
def test_rings_find_the_same_centers(spark, monkeypatch, dim):
    r = random.Random(dim)

    def place():
        return [float(r.randrange(20)) for _ in range(dim)]

    # Crowded, repeated and far points; centers at equal distances and positions.
    points = [(i, place()) for i in range(200)] + [(900, [1e6] * dim), (901, [-4000.0] * dim), (902, [None] + [1.0] * (dim - 1))]
    df = spark.createDataFrame(points, "point_id long, features array<double>")
    centers = spark.createDataFrame([(i, place()) for i in range(50)], "center_id long, features array<double>")
    expected = {r.point_id: (r.center_id, r.dist) for r in geo.nearest_center(df.where("point_id <> 902"), centers, dim).collect()}
    monkeypatch.setattr(geo, "LITERAL_CENTERS", 0)
    monkeypatch.setattr(geo, "BROADCAST_CENTERS", 0)
    found = {r.point_id: (r.center_id, r.dist) for r in geo.nearest_center(df, centers, dim).collect()}
    assert found == expected | {902: (None, None)}
