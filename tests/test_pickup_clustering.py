"""The clustering reports on pickups against plain computations on the matrix of all distances."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from lodestar.plans import clustering
from tests.conftest import sf_dir

DATA = sf_dir("sf0.001")


@pytest.fixture(scope="module")
def pickups():
    table = pd.read_parquet(f"{DATA}/pickups.parquet").dropna(subset=["lat", "lon"])
    return table.sort_values("point_id").reset_index(drop=True)


def distances(points: pd.DataFrame) -> np.ndarray:
    dx, dy = (np.subtract.outer(*[points[c].to_numpy()] * 2) for c in ("lat", "lon"))
    return np.sqrt(dx * dx + dy * dy)


def farthest(dist: np.ndarray, m: int) -> tuple[list[int], list[float]]:
    """Positions of the picks, and the radius after each."""
    picks, radii = [0], [dist[0].max()]
    while len(picks) < m and radii[-1] > 0:
        picks.append(int(dist[picks].min(axis=0).argmax()))
        radii.append(dist[picks].min(axis=0).max())
    return picks, radii


def cover(dist: np.ndarray, k: int, radius: float) -> tuple[list[int], list[int]]:
    """Positions of the picks, and how many points are uncovered after each."""
    free, picks, left = np.ones(len(dist), bool), [], []
    while len(picks) < k and free.any():
        picks.append(int(((dist <= radius) & free).sum(axis=1).argmax()))
        free &= dist[picks[-1]] > 3 * radius
        left.append(int(free.sum()))
    return picks, left


def with_outliers(dist: np.ndarray, k: int, z: int) -> tuple[list[int], float, int]:
    """Picks, final radius and number of guesses."""
    def start(among: np.ndarray) -> float:
        first = among[:k + z + 1]
        return dist[np.ix_(first, first)][np.triu_indices(len(first), 1)].min() / 2

    radius, guesses = start(np.arange(len(dist))), 1
    while True:
        picks, left = cover(dist, k, radius)
        if left[-1] <= z:
            return picks, radius, guesses
        new = (dist == 0).argmax(axis=1) == np.arange(len(dist))
        radius, guesses = 2 * radius if radius else start(np.flatnonzero(new)), guesses + 1


def test_farthest_first(spark, pickups):
    picks, radii = farthest(distances(pickups), 12)
    ids = pickups["point_id"][picks].tolist()
    rows = clustering.farthest_first(spark, DATA).orderBy("center_rank").collect()
    assert [r.point_id for r in rows] == ids
    assert rows[0].radius_before is None and [r.radius_before for r in rows[1:]] == pytest.approx(radii[:-1])
    rows = clustering.farthest_first_radius_profile(spark, DATA, 12).orderBy("k").collect()
    assert [(r.k, r.point_id) for r in rows] == list(enumerate(ids, 1))
    assert [r.radius for r in rows] == pytest.approx(radii)


def test_each_base_is_solved_alone(spark, pickups):
    first = clustering.farthest_first_per_base(spark, DATA).orderBy("center_rank").toPandas().groupby("base")
    solved = clustering.kcenter_outliers_per_base(spark, DATA).orderBy("center_rank").toPandas().groupby("base")
    reports = clustering.kcenter_report_per_base(spark, DATA).toPandas().set_index("base")
    assert len(first) == len(solved) == len(reports) == pickups["base"].nunique()
    for base, own in pickups.groupby("base"):
        dist, ids = distances(own), own["point_id"].to_numpy()
        assert first.get_group(base)["point_id"].tolist() == ids[farthest(dist, 5)[0]].tolist()
        picks, radius, guesses = with_outliers(dist, 3, 20)
        found = solved.get_group(base)
        assert found["point_id"].tolist() == ids[picks].tolist()
        assert set(found["n_guesses"]) == {guesses} and found["final_guess"].iloc[0] == pytest.approx(radius)
        # A base of 20 pickups or fewer may drop them all.
        farther = np.r_[np.zeros(21), np.sort(dist[picks].min(axis=0))]
        assert reports["objective"][base] == pytest.approx(farther[-21])


def test_cover_and_outliers(spark, pickups):
    dist, ids = distances(pickups), pickups["point_id"].to_numpy()
    picks, left = cover(dist, 10, 0.004)
    rows = clustering.greedy_cover(spark, DATA).orderBy("center_rank").collect()
    assert [(r.point_id, r.uncovered_after) for r in rows] == list(zip(ids[picks].tolist(), left))
    picks, radius, guesses = with_outliers(dist, 10, 200)
    rows = clustering.kcenter_outliers(spark, DATA).orderBy("center_rank").collect()
    assert [r.point_id for r in rows] == ids[picks].tolist()
    near = dist[picks].min(axis=0)
    objective = np.sort(near)[-201]
    report = clustering.kcenter_report(spark, DATA).first()
    assert (report.n, report.n_guesses) == (len(ids), guesses)
    assert (report.final_guess, report.objective) == pytest.approx((radius, objective))
    dropped = clustering.kcenter_outlier_points(spark, DATA).collect()
    assert {r.point_id for r in dropped} == set(ids[near > objective].tolist())
