"""Points packed into cells give the same weights and picks as all points compared with each other. All points are made up."""

from __future__ import annotations

import numpy as np

from lodestar.operators import cells, coverage, kcenter, kernels, solver


def test_weight_within_equals_all_distances():
    rng = np.random.default_rng(3)
    X = np.r_[np.round(rng.normal(0, 2, (900, 2))), [[1e6, -1e6]]]
    X = X[cells.nested_order(X)]
    weights = rng.integers(1, 5, len(X))
    centers, radius = X[::7], np.arange(len(X[::7])) % 4 + 0.0
    near = np.sqrt(((centers[:, None] - X[None]) ** 2).sum(axis=2)) <= radius[:, None]
    assert (cells.weight_within(X, weights, centers, radius, 500) == near @ weights).all()


def test_crowded_points_are_scored_singly_only_near_the_best(spark, monkeypatch):
    monkeypatch.setattr(solver.TileRound, "HOT_TILE_ROWS", 100)
    monkeypatch.setattr(solver.Cells, "CELLS", 256)
    asked, weights = [], solver.Cells.weights
    monkeypatch.setattr(solver.Cells, "weights", lambda self, group, *a: asked.append(len(group)) or weights(self, group, *a))
    X = np.random.default_rng(4).normal(0, 1, (6000, 2))
    points = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(X)], "ord long, features array<double>")
    found = kcenter.greedy_cover(points, 2, 0.5, 2).orderBy("center_rank").collect()
    left = np.ones(len(X), bool)
    for row in found:
        scores = np.concatenate([(np.sqrt(((some[:, None] - X[left][None]) ** 2).sum(axis=2)) <= 0.5).sum(axis=1)
                                 for some in np.array_split(X, 10)])
        assert (row.ord, row.score) == (scores.argmax(), scores.max())
        left &= np.sqrt(((X - X[row.ord]) ** 2).sum(axis=1)) > 1.5
        assert row.uncovered_after == left.sum()
    assert sum(asked) < len(found) * len(X)


def test_few_sites_are_weighed_singly(spark, monkeypatch):
    monkeypatch.setattr(solver.Cells, "CELLS", 256)
    asked, weights = [], solver.Cells.weights
    monkeypatch.setattr(solver.Cells, "weights", lambda self, group, *a: asked.append(len(group)) or weights(self, group, *a))
    X = np.random.default_rng(6).normal(0, 1, (4000, 2))
    sites = spark.createDataFrame([(i, x.tolist(), 1 + i % 3) for i, x in enumerate(X)], "ord long, features array<double>, weight long")
    found = coverage.greedy_sites(sites, sites.where("ord % 2 = 0"), 3, 0.5, 2)
    left = np.where(np.arange(len(X)) % 2 == 0, 1 + np.arange(len(X)) % 3, 0)
    for ord_, _, gained, rest in found:
        scores = np.concatenate([(np.sqrt(((some[:, None] - X[None]) ** 2).sum(axis=2)) <= 0.5) @ left for some in np.array_split(X, 10)])
        assert (ord_, gained) == (scores.argmax(), scores.max())
        left[np.sqrt(((X - X[ord_]) ** 2).sum(axis=1)) <= 0.5] = 0
        assert rest == left.sum()
    assert len(found) == 3 and 0 < sum(asked) < 3 * len(X)
    assert coverage.greedy_sites(sites.limit(0), sites, 3, 0.5, 2) == coverage.greedy_sites(sites, sites.limit(0), 3, 0.5, 2) == []


def test_radii_that_leave_too_much_are_passed_over_without_picks(spark, monkeypatch):
    monkeypatch.setattr(solver.TileRound, "HOT_TILE_ROWS", 100)
    picked, pick = [], solver.CellRound.pick
    monkeypatch.setattr(solver.CellRound, "pick", lambda self, centers: picked.append(self) or pick(self, centers))
    rng = np.random.default_rng(8)
    X = np.r_[rng.normal(0, 1, (2400, 2)), rng.uniform(-60, 60, (60, 2))]
    points = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(X)], "ord long, features array<double>")
    found = kcenter.kcenter_outliers(points, 3, 9, 2, kernel_rows=100).orderBy("center_rank").collect()
    _, radius, guesses, picks, _, _ = kernels.kcenter_outliers(X, np.ones(len(X)), 3, 9, 0.0)
    assert [(r.ord, r.final_guess, r.n_guesses) for r in found] == [(p, radius, guesses) for p in picks]
    assert guesses > 8 and len(set(map(id, picked))) <= 3


def test_no_balls_leave_less_than_the_bound():
    rng = np.random.default_rng(9)
    X, weight = rng.normal(0, 1, (60, 2)), rng.integers(1, 9, 60)
    points = np.zeros(len(X), [("weight", "i8"), ("reach", "f8"), ("mid", "f8", (2,))])
    points["weight"], points["mid"] = weight, X
    for radius in (0.1, 0.4, 0.9):
        near = np.sqrt(((X[:, None] - X[None]) ** 2).sum(axis=2)) <= radius
        least = min(weight[~(a | b)].sum() for a in near for b in near)
        after = min(weight[~(near[0] | b)].sum() for b in near)
        bound = solver.Leftover(points, radius)
        assert 0 < bound.after([], radius, 2, np.inf) <= least
        assert bound.after([X[0].tolist()], radius, 1, np.inf) <= after
