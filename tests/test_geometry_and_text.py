"""Hub, point-preparation and raw-text jobs against their DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodestar.plans import hubs, points, retail
from tests.conftest import duck, sf_dir, spark_vs_sql

CASES = [
    (hubs.nearest_hub, hubs.NEAREST_HUB_SQL),
    (hubs.pickup_hub_distances, hubs.PICKUP_HUB_DISTANCES_SQL),
    (hubs.hub_ball_join, hubs.HUB_BALLS_SQL),
    (hubs.heaviest_hub_ball, hubs.HEAVIEST_BALL_SQL),
    (hubs.uncovered_pickups, hubs.UNCOVERED_SQL),
    (hubs.hub_weights, hubs.HUB_WEIGHTS_SQL),
    (hubs.hub_objective, hubs.HUB_OBJECTIVE_SQL),
    (hubs.hub_outlier_pickups, hubs.HUB_OUTLIERS_SQL),
    (hubs.hub_coverage_profile, hubs.COVERAGE_PROFILE_SQL),
    (hubs.hub_cluster_radius, hubs.CLUSTER_RADIUS_SQL),
    (hubs.daily_hub_load, hubs.DAILY_LOAD_SQL),
    (points.validate_detector_events, points.VALIDATE_EVENTS_SQL),
    (points.split_blocks, points.SPLIT_BLOCKS_SQL),
    (points.collapse_duplicate_points, points.COLLAPSE_SQL),
    (points.pickup_density, points.PICKUP_DENSITY_SQL),
    (retail.read_transactions, retail.TYPED_EXPORT_LINES_SQL),
    (retail.transaction_line_quarantine, retail.EXPORT_QUARANTINE_SQL),
    (retail.product_popularity_job, retail.EXPORT_POPULARITY_JOB_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    spark_vs_sql(job(spark, sf_dir(sf)), sql, sf_dir(sf))


def test_every_export_line_has_one_outcome(spark):
    d = sf_dir("odd")
    good = retail.read_transactions(spark, d).select("line_id")
    bad = retail.transaction_line_quarantine(spark, d).select("line_id")
    n = duck(d).execute("SELECT count(*) FROM invoice_text").fetchall()[0][0]
    assert good.count() + bad.count() == n
    assert good.join(bad, "line_id").count() == 0


def _parse(spark, lines):
    from lodestar.sources import text
    df = spark.createDataFrame([(i, f, 1, s) for i, (f, s) in enumerate(lines)],
                               "line_id bigint, file_name string, line_no int, line string")
    return {r.line_id: (r.reason, r.features) for r in text.parse_points(df).collect()}


def test_point_line_reasons(spark):
    c, d = "points/coords-1.txt", "points/detector7d-1.txt"
    got = _parse(spark, [(c, "47.1, 8.5"), (c, "lat,lon"), (c, "   "), (c, "1e400,2"), (c, "1,2,"),
                         (c, "1,2,3"), (c, "NaN,1"), (c, "inf,2"), (c, "n/a,1"), (c, "1.5e1,-2"),
                         (d, "1,2,3,4,5,6,7"), (d, "1,2,3,4,5,6")])
    assert got[0] == (None, [47.1, 8.5])
    assert [got[i][0] for i in range(1, 10)] == ["not_number", "empty", "not_finite", "not_number",
                                                 "wrong_dimension", "not_number", "not_number",
                                                 "not_number", None]
    assert got[9][1] == [15.0, -2.0]
    assert got[10][0] is None and got[11][0] == "wrong_dimension"


def test_export_line_reasons(spark):
    from lodestar.sources import text
    # Made-up export lines covering each positional failure.
    lines = ["1,P1,T,3,2031-01-01 10:00,1.0,42,Italy\r", "no,code", "1,P2,\"A, B\",3,x,1.0,42,Italy",
             "1,P3,T, 4,x,1.0,42,Italy", "1,P4,T,3,x,1.0,42.0,Italy", "1,P5,T,-2,x,1.0,7,,extra",
             "1,P6,T,99999999999,x,1.0,7,Italy", ""]
    df = spark.createDataFrame([(i, "f", i + 1, s) for i, s in enumerate(lines)],
                               "line_id bigint, file_name string, line_no int, line string")
    got = {r.line_id: r for r in text.parse_transactions(df).collect()}
    assert got[0].reason is None and got[0].country == "Italy" and got[0].customer_id == 42
    assert [got[i].reason for i in range(1, 8)] == ["short", "bad_quantity", "bad_quantity", "bad_customer",
                                                    None, "bad_quantity", "short"]
    assert got[5].country == "" and got[5].quantity == -2


def test_approx_objective_bounds(spark):
    d = sf_dir("odd")
    z = 1000
    dist = [r.dist for r in hubs.nearest_hub(spark, d).collect()]
    row = hubs.approx_kcenter_objective(spark, d, z).first()
    n = len(dist)
    assert row.n == n
    assert row.objective_estimate in set(dist)
    assert sum(x > row.objective_estimate for x in dist) <= z + 0.001 * n
    assert sum(x >= row.objective_estimate for x in dist) >= z + 1 - 0.001 * n


def test_initial_radius_brute_force(spark):
    import numpy as np
    d = sf_dir("odd")
    rows = duck(d).execute("SELECT lat, lon FROM pickups WHERE lat IS NOT NULL AND lon IS NOT NULL "
                           "ORDER BY point_id").fetchall()
    X = np.array(rows[:31])
    D = [np.sqrt((X[i, 0] - X[j, 0]) ** 2 + (X[i, 1] - X[j, 1]) ** 2) for i in range(31) for j in range(i + 1, 31)]
    got = points.initial_radius(spark, d, 10, 20).first()
    assert got.m == 31
    assert got.initial_radius == pytest.approx(min(D) / 2, abs=1e-15)
    seen, keep = set(), []
    for r in rows:
        if r not in seen:
            seen.add(r)
            keep.append(r)
        if len(keep) == 31:
            break
    Y = np.array(keep)
    Dd = [np.sqrt((Y[i, 0] - Y[j, 0]) ** 2 + (Y[i, 1] - Y[j, 1]) ** 2) for i in range(31) for j in range(i + 1, 31)]
    assert got.distinct_radius == pytest.approx(min(Dd) / 2, abs=1e-15)
    assert got.distinct_radius > 0


def test_nearest_hub_plan_keeps_points_local(spark):
    plan = hubs.nearest_hub(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_greedy_hub_selection_brute_force(spark, sf):
    import numpy as np
    from lodestar.plans import clustering
    d = sf_dir(sf)
    con = duck(d)
    P = np.array(con.execute("SELECT lat, lon FROM pickups WHERE lat IS NOT NULL AND lon IS NOT NULL").fetchall())
    H = con.execute("SELECT hub_id, lat, lon FROM hubs ORDER BY hub_id").fetchall()
    ids = [h[0] for h in H]
    C = np.array([[h[1], h[2]] for h in H])
    D = np.sqrt((C[:, 0][:, None] - P[:, 0][None, :]) ** 2 + (C[:, 1][:, None] - P[:, 1][None, :]) ** 2)
    unc = np.ones(len(P), dtype=bool)
    chosen, expected = [], []
    while len(chosen) < 6 and unc.any():
        scores = [(-1 if i in chosen else int(((D[i] <= 0.01) & unc).sum())) for i in range(len(ids))]
        best = max(range(len(ids)), key=lambda i: (scores[i], -ids[i]))
        before = int(unc.sum())
        unc &= ~(D[best] <= 0.03)
        chosen.append(best)
        expected.append((len(chosen), ids[best], scores[best], before - int(unc.sum()), int(unc.sum())))
    got = [tuple(r) for r in clustering.greedy_hub_selection(spark, d).orderBy("pick_rank").collect()]
    assert got == expected


def test_read_lines_numbers_each_file(spark, tmp_path):
    from lodestar.sources import text
    (tmp_path / "a.txt").write_text("x1\nx2\nx3\n")
    (tmp_path / "b.txt").write_text("y1\ny2")
    got = sorted((r.file_name.rsplit("/", 1)[-1], r.line_no, r.line)
                 for r in text.read_lines(spark, str(tmp_path)).collect())
    assert got == [("a.txt", 1, "x1"), ("a.txt", 2, "x2"), ("a.txt", 3, "x3"), ("b.txt", 1, "y1"), ("b.txt", 2, "y2")]


# A made-up sample: a repeat purchase, a return, a zero quantity, mixed case and a tie.
SAMPLE = ["t1,10,x,2,x,x,1,Italy", "t2,10,x,1,x,x,1,Italy", "t3,10,x,5,x,x,2,ITALY", "t4,9,x,1,x,x,1,Italy",
          "t5,9,x,-1,x,x,3,Italy", "t6,9,x,4,x,x,4,France", "t7,A1,x,0,x,x,2,Italy", "t8,A1,x,3,x,x,4,France"]


@pytest.mark.parametrize("s,positive_only,pairs,popularity,top", [
    ("italy", False, 3, {"10": 2, "9": 1}, "10"),
    ("all", False, 7, {"10": 2, "9": 3, "A1": 2}, "9"),
    ("all", True, 5, {"10": 2, "9": 2, "A1": 1}, "10"),
    ("Spain", False, 0, {}, None),
])
def test_transaction_sample(spark, s, positive_only, pairs, popularity, top):
    from lodestar.operators import popularity as pop
    from lodestar.sources import text
    lines = spark.createDataFrame([(i, "f", i + 1, ln) for i, ln in enumerate(SAMPLE)],
                                  "line_id bigint, file_name string, line_no int, line string")
    tx = text.read_transactions(lines)
    counts = pop.dataset_counts(tx, [s], positive_only, product="product_id").first()
    assert (counts.rows, counts.pairs) == (8, pairs)
    got = {r.product_id: r.popularity for r in pop.product_popularity(tx, s, positive_only, product="product_id").collect()}
    assert got == popularity
    best = pop.top_products(pop.product_popularity(tx, s, positive_only, product="product_id"), 1, "product_id").collect()
    assert (best[0].product_id if best else None) == top
    listing = pop.popularity_listing(tx, s, positive_only, product="product_id").orderBy("position").collect()
    assert [r.product_id for r in listing] == sorted(popularity)
