"""Clustering operators on the hand-derived point sets, edge cases, brute force and
equivalence of the in-memory and distributed paths."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.operators import geometry as geo
from lodestar.operators import kcenter as kc
from lodestar.operators import solver
from lodestar.plans import clustering
from tests.conftest import sf_dir


def _clusters(anchors, strays):
    pts = []
    for ax, ay in anchors:
        for dx, dy in [(0, 0), (0.1, 0.1), (-0.1, -0.1), (0, -0.1)]:
            pts.append((round(ax + dx, 1), round(ay + dy, 1)))
    return pts + strays


SOLVER_SET = _clusters([(1, 1), (4, 1), (1, 4)], [(2, 2), (2.2, 2), (4, 4)])
CORESET_SET = _clusters([(1, 1), (10, 1), (1, 10)], [(2, 2), (2.2, 2), (50, 50), (-50, -50)])


def _df(spark, pts, block=False, weights=None):
    rows = [(i + 1, [float(x) for x in p]) + ((0,) if block else ()) + ((weights[i],) if weights else ())
            for i, p in enumerate(pts)]
    schema = "ord bigint, features array<double>" + (", block int" if block else "") + \
        (", weight bigint" if weights else "")
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("kernel_rows", [kc.SOLVER_KERNEL_ROWS, 0])
@pytest.mark.parametrize("z,initial,final,guesses,centers,objective", [
    (3, 0.05, 0.05, 1, [1, 5, 9], math.sqrt(0.02)),
    (1, 0.05, 0.8, 5, [1, 5, 9], math.sqrt(2.44)),
    (0, 0.05, 1.6, 6, [1], math.sqrt(18)),
])
def test_solver_fixture(spark, kernel_rows, z, initial, final, guesses, centers, objective):
    pts = _df(spark, SOLVER_SET)
    sol = kc.kcenter_outliers(pts, 3, z, 2, kernel_rows=kernel_rows).orderBy("center_rank").collect()
    assert [r.ord for r in sol] == centers
    assert sol[0].initial_guess == pytest.approx(initial, abs=1e-9)
    assert sol[0].final_guess == pytest.approx(final, abs=1e-9)
    assert sol[0].n_guesses == guesses
    cs = spark.createDataFrame([(r.center_rank, r.features) for r in sol], "center_id bigint, features array<double>")
    assert geo.kcenter_objective(pts, cs, z, 2).first().objective == pytest.approx(objective, abs=1e-9)


@pytest.mark.parametrize("kernel_rows", [kc.FARTHEST_FIRST_KERNEL_ROWS, 0])
def test_coreset_fixture(spark, kernel_rows):
    pts = _df(spark, CORESET_SET, block=True)
    cs = kc.weighted_coreset(pts, 3, 2, 2, kernel_rows=kernel_rows).orderBy("center_rank").collect()
    assert [r.ord for r in cs] == [1, 16, 15, 6, 10, 14]
    assert [r.weight for r in cs] == [4, 1, 1, 4, 4, 2]
    sol = kc.solve_coreset(spark.createDataFrame(cs), 3, 2, 2).orderBy("center_rank").collect()
    assert [r.ord for r in sol] == [1, 6, 10]
    assert sol[0].initial_guess == pytest.approx(math.sqrt(2.44) / 2, abs=1e-9)
    assert sol[0].n_guesses == 1


def test_duplicate_start_terminates(spark):
    # Points 0, 0, 5, 9 on a line with k = 1, z = 0: the zero radius fails, then doubling.
    pts = _df(spark, [(0.0,), (0.0,), (5.0,), (9.0,)])
    for rows in (kc.SOLVER_KERNEL_ROWS, 0):
        sol = kc.kcenter_outliers(pts, 1, 0, 1, kernel_rows=rows).collect()
        assert len(sol) == 1 and sol[0].initial_guess == 0.0
        assert sol[0].n_guesses >= 2 and sol[0].uncovered_after == 0


def test_too_few_points_and_all_equal(spark):
    few = _df(spark, [(0.0, 0.0), (3.0, 4.0)])
    sol = kc.kcenter_outliers(few, 2, 5, 2).collect()
    assert sol and sol[0].uncovered_after <= 5
    same = _df(spark, [(1.0, 1.0)] * 5)
    for rows in (kc.FARTHEST_FIRST_KERNEL_ROWS, 0):
        ff = kc.farthest_first(same, 4, 2, kernel_rows=rows).collect()
        assert [r.ord for r in ff] == [1]
    sol = kc.kcenter_outliers(same, 2, 0, 2, kernel_rows=0).collect()
    assert [r.ord for r in sol] == [1]


def test_more_blocks_than_points(spark):
    pts = _df(spark, [(0.0, 0.0), (1.0, 0.0), (0.0, 2.0)]).withColumn("block", F.col("ord").cast("int"))
    cs = kc.weighted_coreset(pts, 2, 1, 2).collect()
    assert sorted(r.block for r in cs) == [1, 2, 3] and all(r.weight == 1 for r in cs)


def test_objective_with_every_point_dropped(spark):
    pts = _df(spark, [(0.0, 0.0), (1.0, 0.0)])
    cs = spark.createDataFrame([(1, [5.0, 5.0])], "center_id bigint, features array<double>")
    assert geo.kcenter_objective(pts, cs, 5, 2).first().objective == 0.0


def test_heavy_isolated_point_is_covered(spark):
    pts = [(0.0, 0.0), (0.1, 0.0), (0.0, 0.1), (100.0, 100.0)]
    df = _df(spark, pts, weights=[1, 1, 1, 3])
    for rows in (kc.SOLVER_KERNEL_ROWS, 0):
        sol = kc.kcenter_outliers(df, 1, 2, 2, kernel_rows=rows).collect()
        assert sol[0].uncovered_after <= 2


def _brute_farthest(X, m):
    picks = [0]
    while len(picks) < m:
        d = [min(math.dist(X[i], X[p]) for p in picks) for i in range(len(X))]
        j = max(range(len(X)), key=lambda i: (d[i], -i))
        if d[j] == 0:
            break
        picks.append(j)
    return picks


def _brute_cover(X, w, k, r1, r2):
    n = len(X)
    unc = [True] * n
    picks = []
    while len(picks) < k and sum(w[i] for i in range(n) if unc[i]) > 0:
        scores = [sum(w[j] for j in range(n) if unc[j] and math.dist(X[i], X[j]) <= r1) for i in range(n)]
        best = max(range(n), key=lambda i: (scores[i], -i))
        picks.append(best)
        for j in range(n):
            if math.dist(X[best], X[j]) <= r2:
                unc[j] = False
    return picks, sum(w[i] for i in range(n) if unc[i])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_sets_match_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    # Random points on a coarse grid so equal positions and equal distances occur.
    X = np.round(rng.normal(size=(120, 2)) * 3, 0) / 2
    X[100:120] = X[0:20]
    pts = [tuple(map(float, p)) for p in X]
    df = _df(spark, pts)
    assert [r.ord - 1 for r in kc.farthest_first(df, 9, 2).orderBy("center_rank").collect()] == \
        _brute_farthest(pts, 9)
    assert [r.ord - 1 for r in kc.farthest_first(df, 9, 2, kernel_rows=0).orderBy("center_rank").collect()] == \
        _brute_farthest(pts, 9)
    w = [1] * len(pts)
    expected, _ = _brute_cover(pts, w, 4, 0.9, 2.7)
    got = kc.greedy_cover(df, 4, 0.9, 2).orderBy("center_rank").collect()
    assert [r.ord - 1 for r in got] == expected
    a = kc.kcenter_outliers(df, 4, 6, 2).orderBy("center_rank").collect()
    b = kc.kcenter_outliers(df, 4, 6, 2, kernel_rows=0).orderBy("center_rank").collect()
    assert [(r.ord, r.final_guess, r.n_guesses) for r in a] == [(r.ord, r.final_guess, r.n_guesses) for r in b]
    picks, left = _brute_cover(pts, w, 4, a[0].final_guess, 3 * a[0].final_guess)
    assert [r.ord - 1 for r in a] == picks and left <= 6


def test_grouped_paths_agree(spark):
    rng = np.random.default_rng(7)
    rows = [(int(i), [float(x), float(y)], "a" if i % 3 else "b")
            for i, (x, y) in enumerate(np.round(rng.normal(size=(90, 2)) * 4, 0) / 2)]
    df = spark.createDataFrame(rows, "ord bigint, features array<double>, base string")
    a = kc.kcenter_outliers(df, 2, 5, 2, by=["base"]).orderBy("base", "center_rank").collect()
    b = kc.kcenter_outliers(df, 2, 5, 2, by=["base"], kernel_rows=0).orderBy("base", "center_rank").collect()
    assert [(r.base, r.ord, r.final_guess) for r in a] == [(r.base, r.ord, r.final_guess) for r in b]
    f1 = kc.farthest_first(df, 4, 2, by=["base"]).orderBy("base", "center_rank").collect()
    f2 = kc.farthest_first(df, 4, 2, by=["base"], kernel_rows=0).orderBy("base", "center_rank").collect()
    assert [(r.base, r.ord, r.radius_before) for r in f1] == [(r.base, r.ord, r.radius_before) for r in f2]


def test_coreset_weights_sum_and_input_order(spark):
    rng = np.random.default_rng(3)
    rows = [(int(i), [float(x), float(y)], int(i % 4)) for i, (x, y) in enumerate(rng.normal(size=(200, 2)))]
    df = spark.createDataFrame(rows, "ord bigint, features array<double>, block int")
    cs = kc.weighted_coreset(df, 3, 4, 2).collect()
    assert sum(r.weight for r in cs) == 200 and all(r.weight >= 1 for r in cs)
    shuffled = spark.createDataFrame(rows[::-1], df.schema).repartition(5)
    cs2 = kc.weighted_coreset(shuffled, 3, 4, 2).collect()
    def key(r):
        return (r.block, r.center_rank)

    assert [(r.ord, r.weight) for r in sorted(cs, key=key)] == [(r.ord, r.weight) for r in sorted(cs2, key=key)]


def test_heaviest_ball_earliest_on_ties(spark):
    pts = _df(spark, [(0.0, 0.0), (0.0, 1.0), (5.0, 5.0), (5.0, 6.0)]).withColumnRenamed("ord", "point_id")
    cands = spark.createDataFrame([(3, [5.0, 5.5]), (1, [0.0, 0.5]), (2, [9.0, 9.0])],
                                  "center_id bigint, features array<double>")
    row = geo.heaviest_ball(cands, pts, 0.5, 2).first()
    assert (row.center_id, row.weight) == (1, 2)
    assert geo.heaviest_ball(cands, pts, 0.01, 2).first().center_id == 1


def test_two_round_operator_matches_fixture(spark):
    pts = _df(spark, CORESET_SET, block=True)
    sol = kc.kcenter_outliers_coreset(pts, 3, 2, 2).orderBy("center_rank").collect()
    assert [r.ord for r in sol] == [1, 6, 10]


def test_hot_tiles_split_gives_same_picks(spark, monkeypatch):
    monkeypatch.setattr(solver.TileRound, "HOT_TILE_ROWS", 3)
    rng = np.random.default_rng(11)
    X = np.round(rng.normal(size=(80, 2)) * 2, 0) / 2
    pts = [tuple(map(float, p)) for p in X]
    df = _df(spark, pts)
    expected, left = _brute_cover(pts, [1] * len(pts), 4, 0.9, 2.7)
    got = kc.greedy_cover(df, 4, 0.9, 2).orderBy("center_rank").collect()
    assert [r.ord - 1 for r in got] == expected
    assert got[-1].uncovered_after == left
    a = kc.kcenter_outliers(df, 3, 4, 2).orderBy("center_rank").collect()
    b = kc.kcenter_outliers(df, 3, 4, 2, kernel_rows=0).orderBy("center_rank").collect()
    assert [(r.ord, r.final_guess, r.n_guesses) for r in a] == [(r.ord, r.final_guess, r.n_guesses) for r in b]


def test_null_group_stays_beside_an_oversized_one(spark):
    rows = [(i, [float(i), 0.0], "big") for i in range(12)] + [(20 + i, [float(i), 1.0], g)
                                                               for g in ("small", None) for i in range(3)]
    points = spark.createDataFrame(rows, "ord long, features array<double>, part string")
    for bound in (5, 100):
        found = kc.farthest_first(points, 2, 2, by=["part"], kernel_rows=bound)
        assert {r.part for r in found.select("part").distinct().collect()} == {"big", "small", None}


@pytest.mark.parametrize("per_checkpoint", [2, 50])
def test_large_blocks_are_solved_together(spark, monkeypatch, per_checkpoint):
    monkeypatch.setattr(kc, "PICKS_PER_CHECKPOINT", per_checkpoint)
    rng = np.random.default_rng(5)
    spots = np.round(rng.normal(size=(300, 3)) * 3, 0) / 2
    # One block is null, one has few different points, one is small enough for a single task.
    blocks = [None if i % 3 == 0 else i % 3 if i < 280 else 7 for i in range(300)]
    rows = [(i, [float(x) for x in (spots[i % 9] if blocks[i] == 2 else spots[i])], blocks[i], 1 + i % 4)
            for i in range(300)]
    points = spark.createDataFrame(rows, "ord long, features array<double>, block int, weight long").repartition(5)
    few, many = ({(r.block, r.center_rank): (r.ord, r.features, r.radius_before, r.radius_after, r.weight)
                  for r in kc.farthest_first(points, 12, 3, by=["block"], with_weight=True, kernel_rows=n).collect()}
                 for n in (20, 1000))
    assert few == many
    for block in set(blocks):
        own = [r for r in rows if r[2] == block]
        picks = [own[i][0] for i in _brute_farthest([r[1] for r in own], 12)]
        assert [few[block, i + 1][0] for i in range(len(picks))] == picks
        assert sum(v[4] for k, v in few.items() if k[0] == block) == sum(r[3] for r in own)


@pytest.mark.parametrize("candidates", [20, 100_000])
def test_farthest_first_finds_many_picks_in_one_pass(spark, monkeypatch, candidates):
    monkeypatch.setattr(kc, "FARTHEST_CANDIDATES", candidates)
    spots = np.random.default_rng(8).normal(size=(600, 2))
    points = spark.createDataFrame([(i, x.tolist(), i % 2) for i, x in enumerate(spots)],
                                   "ord long, features array<double>, block int").persist()
    points.count()
    spark.sparkContext.setJobGroup(f"farthest-{candidates}", "passes over the points")
    found = kc.farthest_first(points, 60, 2, by=["block"], kernel_rows=0).collect()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"farthest-{candidates}"))
    spark.sparkContext.setJobGroup("other", "")
    for block in (0, 1):
        picks = [r.ord for r in sorted((r for r in found if r.block == block), key=lambda r: r.center_rank)]
        assert picks == [2 * i + block for i in _brute_farthest(spots[block::2].tolist(), 60)]
    if candidates > len(spots):
        assert jobs < 30


def test_detector_reports_equal_brute_force(spark):
    data = sf_dir("sf0.001")
    k, z = 4, 6
    rows = spark.read.parquet(f"{data}/detector_events.parquet").orderBy("event_id").collect()
    events = [r.features for r in rows if r.features is not None and len(r.features) == 7
              and all(v is not None and math.isfinite(v) for v in r.features)]
    found = {r.blocks: r for r in clustering.coreset_block_sweep(spark, data, k, z, (2, 5)).collect()}
    for blocks in (2, 5):
        coreset, weights = [], []
        for b in range(blocks):
            own = events[b::blocks]
            picks = [own[i] for i in _brute_farthest(own, k + z + 1)]
            near = [min(range(len(picks)), key=lambda p: (math.dist(x, picks[p]), p)) for x in own]
            coreset += picks
            weights += [near.count(p) for p in range(len(picks))]
        first = coreset[:k + z + 1]
        radius, guesses = min(math.dist(a, b) for i, a in enumerate(first) for b in first[:i]) / 2, 1
        while True:
            centers, left = _brute_cover(coreset, weights, k, 5 * radius, 11 * radius)
            if left <= z:
                break
            radius, guesses = 2 * radius, guesses + 1
        dists = sorted(min(math.dist(x, coreset[c]) for c in centers) for x in events)
        row = found[blocks]
        assert (row.coreset_rows, row.n_guesses) == (len(coreset), guesses)
        assert row.final_guess == pytest.approx(radius) and row.objective == pytest.approx(dists[-z - 1])
    report = clustering.detector_coreset_report(spark, data, k, z, 5).first()
    assert (report.n, report.objective) == (len(events), found[5].objective)


@pytest.mark.parametrize("dim", [2, 3])
def test_dense_tables_are_solved_from_cell_sums(spark, monkeypatch, dim):
    rng = np.random.default_rng(dim)
    X = np.r_[rng.normal(0, 0.3, (500, dim)), rng.uniform(-3, 3, (100, dim))]
    df = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(X)], "ord long, features array<double>")
    monkeypatch.setattr(solver.TileRound, "HOT_TILE_ROWS", 100)
    monkeypatch.setattr(solver.TileRound, "__init__", lambda *a: pytest.fail("a task would hold a whole dense tile"))
    monkeypatch.setattr(solver.CellRound, "POINT_PAIRS", 1_000)
    near = np.sqrt(((X[:, None] - X[None]) ** 2).sum(axis=2))
    left, expected = np.ones(len(X), bool), []
    for _ in range(2):
        score = ((near <= 0.5) & left).sum(axis=1)
        pick = int(score.argmax())
        left &= near[pick] > 1.5
        expected.append((pick, score[pick], left.sum()))
    found = kc.greedy_cover(df, 2, 0.5, dim).orderBy("center_rank").collect()
    assert [(r.ord, r.score, r.uncovered_after) for r in found] == expected


@pytest.mark.parametrize("hot", [50_000, 40])
def test_large_groups_are_solved_together(spark, monkeypatch, hot):
    """Groups with radii, numbers of guesses and ends of their own, one of them null and one all repeats."""
    monkeypatch.setattr(solver.TileRound, "HOT_TILE_ROWS", hot)
    monkeypatch.setattr(solver.CellRound, "POINT_PAIRS", 500)
    rng = np.random.default_rng(17)
    spots = {"wide": rng.normal(0, 40, (90, 2)), None: np.round(rng.normal(0, 2, (80, 2))),
             "line": np.c_[np.arange(70.0), np.zeros(70)], "one": np.ones((60, 2)), "few": rng.normal(0, 1, (20, 2))}
    rows, at = [], 0
    for name, X in spots.items():
        rows += [(at + i, x.tolist(), name, int(i % 3 + 1)) for i, x in enumerate(X)]
        at += len(X)
    points = spark.createDataFrame(rows, "ord long, features array<double>, part string, weight long").repartition(5)
    found = kc.kcenter_outliers(points, 3, 9, 2, by=["part"], kernel_rows=30).collect()
    for name in spots:
        own = [r for r in rows if r[2] == name]
        X, w = [r[1] for r in own], [r[3] for r in own]
        first = X[:13]
        radius, guesses = min(math.dist(a, b) for i, a in enumerate(first) for b in first[:i]) / 2, 1
        while True:
            picks, left = _brute_cover(X, w, 3, radius, 3 * radius)
            if left <= 9:
                break
            if radius == 0:
                first = [list(x) for x in dict.fromkeys(map(tuple, X))][:13]
                radius = min(math.dist(a, b) for i, a in enumerate(first) for b in first[:i]) / 2
            else:
                radius *= 2
            guesses += 1
        mine = sorted((r for r in found if r.part == name), key=lambda r: r.center_rank)
        assert [r.ord for r in mine] == [own[p][0] for p in picks]
        assert {r.n_guesses for r in mine} == {guesses} and mine[0].final_guess == pytest.approx(radius)
        assert mine[-1].uncovered_after == left
