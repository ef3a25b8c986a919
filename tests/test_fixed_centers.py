"""Jobs that keep or check the centers of a two-round solve, against plain solves of the same rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from lodestar.plans import clustering, drift, segments, trips
from tests.conftest import duck, sf_dir
from tests.plain_kcenter import coreset, exceeded_by, pairwise, solve

DATA = sf_dir("sf0.001")


def month_scores(rows: pd.DataFrame) -> list[tuple]:
    rows = rows.sort_values("point_id").assign(month=rows["pickup_ts"].dt.date.map(lambda d: d.replace(day=1)))
    base = rows[rows["month"] == rows["month"].min()]
    at = base[["lat", "lon"]].to_numpy()
    picks, weights, _ = coreset(at, base["point_id"].to_numpy() % 4, 21)
    centers = at[picks][solve(at[picks], weights, 10, 10, 0)[0]]
    rows = rows.assign(d=pairwise(rows[["lat", "lon"]].to_numpy(), centers).min(axis=1))
    limit = exceeded_by(rows["d"][base.index].to_numpy(), 10)
    return [(m, len(d), pytest.approx(exceeded_by(d.to_numpy(), 10)), int((d > limit).sum()), pytest.approx((d > limit).mean()))
            for m, d in rows.groupby("month")["d"]]


def test_months_are_scored_once_and_again_after_late_trips(spark, tmp_path):
    rows = duck(DATA).sql(trips.CLEAN_PICKUPS_SQL).to_arrow_table().to_pandas().drop(columns=["base", "repaired", "reports"])
    months = sorted({d.replace(day=1) for d in rows["pickup_ts"].dt.date})
    store = drift.CenterDrift(spark, str(tmp_path))
    early = rows[rows["pickup_ts"].dt.date < months[2]]

    def update(table):
        changed = store.update(spark.createDataFrame(table))
        assert sorted(map(tuple, store.report().collect())) == month_scores(table)
        return changed

    assert update(early) == months[:2]
    assert update(early) == []
    late = early.iloc[:1].assign(point_id=10 ** 9, pickup_ts=pd.Timestamp(months[1]) + dt.timedelta(days=3))
    assert update(pd.concat([early, late], ignore_index=True)) == months[1:2]
    assert update(pd.concat([rows, late], ignore_index=True)) == months[2:]
    assert len(list(tmp_path.glob("models/*"))) == 1


def test_drift_of_no_trips(spark, tmp_path):
    store = drift.CenterDrift(spark, str(tmp_path))
    none = spark.createDataFrame([], "point_id long, lat double, lon double, pickup_ts timestamp")
    assert store.update(none) == [] and store.report().count() == 0


def test_customer_segments(spark, tmp_path):
    habits = duck(DATA).sql("""
        SELECT customer_id, date_diff('day', max(invoice_ts)::date, (SELECT max(invoice_ts)::date FROM invoice_lines
                 WHERE quantity > 0 AND customer_id IS NOT NULL)) AS recency_days,
               count(DISTINCT invoice_no) AS orders, count(DISTINCT stock_code) AS products
        FROM invoice_lines WHERE quantity > 0 AND customer_id IS NOT NULL GROUP BY customer_id ORDER BY customer_id""").df()
    at = np.log(1 + habits[segments.HABITS].to_numpy(float)).round(4)
    picks, weights, _ = coreset(at, habits["customer_id"].to_numpy() % 8, 29)
    dist = pairwise(at, at[picks][solve(at[picks], weights, 8, 20, 0)[0]])
    found = segments.customer_segments(spark, DATA, out_dir=str(tmp_path)).toPandas().sort_values("customer_id")
    assert found[["customer_id", *segments.HABITS]].to_numpy().tolist() == habits.to_numpy().tolist()
    assert found["segment"].tolist() == (dist.argmin(axis=1) + 1).tolist()
    assert found["dist"].tolist() == pytest.approx(dist.min(axis=1).tolist())
    assert found["outlier"].tolist() == (dist.min(axis=1) > exceeded_by(dist.min(axis=1), 20)).tolist()
    assert spark.read.parquet(f"{tmp_path}/segments.parquet").count() == len(habits)


@pytest.fixture(scope="module")
def pickups():
    return pd.read_parquet(f"{DATA}/pickups.parquet").dropna(subset=["lat", "lon"]).sort_values("point_id")


def test_objective_keeps_its_bound(spark, pickups):
    at = pickups[["lat", "lon"]].to_numpy()
    found = clustering.coreset_objective_bound(spark, DATA, k=4, z=12, blocks=4).first()
    picks, weights, radius = coreset(at, pickups["point_id"].to_numpy() % 4, 17)
    centers, guess = solve(at[picks], weights, 4, 12, 2)
    centers = at[picks][centers]
    far = exceeded_by(np.repeat(pairwise(at[picks], centers).min(axis=1), weights), 12)
    objective = exceeded_by(pairwise(at, centers).min(axis=1), 12)
    assert tuple(found) == pytest.approx((len(at), len(picks), guess, radius, far, far + radius, objective))
    assert found.objective <= found.bound + 1e-12 and found.coreset_objective <= 11 * found.final_guess + 1e-12


def test_one_guess_at_a_large_radius(spark, pickups):
    dist = pairwise(*[pickups[["lat", "lon"]].to_numpy()] * 2)
    free, expected = np.ones(len(dist), bool), []
    while len(expected) < 10 and free.any():
        scores = ((dist <= 0.05005) & free).sum(axis=1)
        pick, before = int(scores.argmax()), free.sum()
        free &= dist[pick] > 3 * 0.05005
        expected.append((len(expected) + 1, *pickups.iloc[pick][["point_id", "lat", "lon"]], scores.max(), before - free.sum(), free.sum()))
    found = clustering.kcenter_outliers_large_radius(spark, DATA).orderBy("center_rank").collect()
    assert [tuple(r) for r in found] == [(*row, free.sum() <= 200) for row in expected]
