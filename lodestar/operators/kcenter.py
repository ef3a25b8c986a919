"""k-center clustering with outliers: farthest-first, weighted coresets and the greedy
radius-doubling solver.

Points are rows ``(group cols..., ord long, features array<double>[, weight long])``; ``ord``
is the unique order key that decides the first point and every tie. A group whose size is
within the kernel bound is solved by a NumPy kernel in one grouped Arrow task. A larger
group, such as a hot key holding a third of the rows, is solved by distributed passes over
the whole group instead, with the same result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions.distance import coords, euclidean, euclidean_to_literal
from lodestar.operators import kernels
from lodestar.operators.cells import nearest_and_farthest, packed, unpacked
from lodestar.operators.geometry import cell_side, max_abs_coordinate
from lodestar.operators.solver import (Cells, Guess, collapse_weighted, cover_groups, offsets, persist_sized, solve_groups,
                                       weights_and_scales)
from lodestar.session import checkpoint_dir
from lodestar.sources.tables import stored

# Largest group (rows) handed to one in-memory task; farthest-first needs O(n d) memory,
# the solver O(n^2).
FARTHEST_FIRST_KERNEL_ROWS = 100_000
# Points of a larger group among which one pass looks for its next picks.
FARTHEST_CANDIDATES = 250_000
# Cells that the points of all larger groups are packed into, about.
FARTHEST_CELLS = 65_536
# Cells are brought if they may hold a point nearly as far away as the next pick: by this share.
NEARLY = 0.9
# Picks of larger groups between two checkpoints of their points' nearest distances.
PICKS_PER_CHECKPOINT = 32
SOLVER_KERNEL_ROWS = 4_000
# Coresets are bounded by blocks x (k+z+1) rows whatever the input size.
CORESET_SOLVER_KERNEL_ROWS = 16_000
# A separate candidate set up to this size is scored through one persisted ball join.
LITERAL_CANDIDATES = 256


def _check(k: int, z: float = 0, alpha: float = 0.0) -> None:
    if k < 1:
        raise ValueError("k must be >= 1")
    if z < 0 or alpha < 0:
        raise ValueError("z and alpha must be >= 0")


def _split_groups(points: DataFrame, by: Sequence[str], bound: int) -> tuple[DataFrame | None, list[tuple], DataFrame | None]:
    """Groups of at most ``bound`` rows, the keys of larger ones, and their rows with the key's number as ``_group``.

    Null keys are a group. Only the keys of the larger groups reach the driver.
    """
    if not by:
        if points.count() <= bound:
            return points, [], None
        return None, [()], points.withColumn("_group", F.lit(0))
    large = points.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > bound).drop("_n").collect()
    if not large:
        return points, [], None
    keys = [tuple(r) for r in large]
    numbers = F.broadcast(points.sparkSession.createDataFrame(
        [(i, *key) for i, key in enumerate(keys)],
        T.StructType([T.StructField("_group", T.IntegerType())]
                     + [T.StructField(f"_{c}", points.schema[c].dataType) for c in by])))
    same = F.lit(True)
    for c in by:
        same = same & points[c].eqNullSafe(numbers[f"_{c}"])
    return points.join(numbers, same, "left_anti"), keys, points.join(numbers, same).drop(*[f"_{c}" for c in by])


def _matrix(features) -> np.ndarray:
    return np.array([np.asarray(f, dtype=np.float64) for f in features], dtype=np.float64)


# ---------------------------------------------------------------- farthest-first

def _ff_schema(points: DataFrame, by: Sequence[str], with_weight: bool) -> T.StructType:
    fields = [points.schema[c] for c in by] + [
        T.StructField("center_rank", T.IntegerType()), T.StructField("ord", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("radius_before", T.DoubleType()), T.StructField("radius_after", T.DoubleType())]
    if with_weight:
        fields.append(T.StructField("weight", T.LongType()))
    return T.StructType(fields)


def _ff_kernel(by: Sequence[str], m: int, with_weight: bool):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ord", kind="stable")
        X = _matrix(pdf["features"])
        picks, before, final, nearest = kernels.farthest_first(X, m)
        after = before[1:] + [final]
        out = {c: [pdf[c].iloc[0]] * len(picks) for c in by}
        out.update(center_rank=np.arange(1, len(picks) + 1, dtype=np.int32),
                   ord=pdf["ord"].to_numpy()[picks].astype(np.int64),
                   features=[X[p].tolist() for p in picks],
                   radius_before=np.asarray(before, dtype=np.float64),
                   radius_after=np.asarray(after, dtype=np.float64))
        if with_weight:
            w = pdf["weight"].to_numpy(dtype=np.float64) if "weight" in pdf.columns else None
            counts = np.bincount(nearest, weights=w, minlength=len(picks))[:len(picks)]
            out["weight"] = np.rint(counts).astype(np.int64)
        return pd.DataFrame(out)
    return run


def _nearest_picks(rows: Iterator[pa.RecordBatch], recent: dict[int, list], dim: int) -> Iterator[tuple]:
    """Each packed row with its points' distances to the nearest pick, and the ranks of these picks.

    The columns ``least`` and ``nearest`` know the earlier picks; ``recent`` holds each group's later ones.
    """
    for batch in rows:
        for i, (g, cell, ords, weights, X) in enumerate(unpacked([batch], dim)):
            least = np.frombuffer(batch["least"][i].as_buffer(), np.float64).copy()
            nearest = np.frombuffer(batch["nearest"][i].as_buffer(), np.int32).copy()
            low, high = X.min(axis=0), X.max(axis=0)
            if own := recent.get(g):
                near, far = nearest_and_farthest(low, high, np.array([center for _, center in own]))
                # A pick that is farther from the whole cell than another is from any of its points changes nothing.
                for j in np.flatnonzero(near <= min(least.max(), far.min())):
                    d = kernels.dist_to(X, own[j][1])
                    closer = d < least
                    least[closer], nearest[closer] = d[closer], own[j][0]
            yield g, cell, ords, weights, X, low, high, least, nearest


def _ff_passes(points: DataFrame, m: int, dim: int) -> tuple[dict[int, list], dict[int, float], DataFrame]:
    """Farthest-first over all groups (``_group``) at once, many picks per pass over the points.

    A pass finds how far the points of each packed cell are from their group's picks at most, and the points of
    some cells. Picks among these points are those of the whole group as long as no other cell can hold a
    farther one; each pick also lowers what cells near it can hold. Trial picks, at the middle of the farthest
    cells, then tell which cells' points the next pass should bring, ``FARTHEST_CANDIDATES`` a group at most
    beyond those that the next pick needs.

    Returns each group's picks as (ord, coords, radius before), its radius after the last one, and the
    weight ``w`` nearest each pick, in parts.
    """
    positions = persist_sized(collapse_weighted(points))
    picks: dict[int, list] = {r["_group"]: [(r.a.ord, list(r.a.features), None)] for r in positions.groupBy("_group").agg(
        F.min(F.struct("ord", "features")).alias("a")).collect()}
    recent = {g: [(1, found[0][1])] for g, found in picks.items()}
    rows = packed(positions, dim, FARTHEST_CELLS)
    positions.unpersist()
    n = F.octet_length("ords") / 8
    state = rows.select("*", F.unhex(F.repeat(F.lit("000000000000F07F"), n.cast("int"))).alias("least"),
                        F.unhex(F.repeat(F.lit("00000000"), n.cast("int"))).alias("nearest"))
    radius: dict[int, float] = {}
    # The cells whose points are brought, and the distance that these exceed.
    wanted: dict[int, tuple[set[int], float]] = {}

    def farthest(batches):
        for g, cell, ords, _, X, low, high, least, _ in _nearest_picks(batches, recent, dim):
            if g in radius:
                continue
            cells, above = wanted.get(g, ((), 0.0))
            shown = least > above if cell in cells else np.zeros(len(X), bool)
            top = max(least[~shown], default=0.0) if shown.any() else least.max()
            k = int(shown.sum())
            yield pa.record_batch({
                "_group": np.full(k + 1, g, np.int32), "cell": np.full(k + 1, cell), "ord": pa.array([None, *ords[shown].tolist()], pa.int64()),
                "features": pa.array([[*low, *high], *X[shown]], pa.list_(pa.float64())), "least": np.r_[top, least[shown]],
                "n": np.full(k + 1, len(X))})

    def extend(table: pa.Table) -> pa.Table:
        """The group's next picks, then a row without ``ord``: its radius if certain, and the cells wanted next."""
        g = table["_group"][0].as_py()
        cells, shown = table.filter(pc.is_null(table["ord"])), table.filter(pc.is_valid(table["ord"])).sort_by("ord")
        low, high = np.split(cells["features"].combine_chunks().flatten().to_numpy().reshape(-1, 2 * dim), 2, axis=1)
        X = shown["features"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
        top, least, ords = cells["least"].to_numpy().copy(), shown["least"].to_numpy().copy(), shown["ord"].to_numpy()
        ids, sizes, found, after = cells["cell"].to_numpy(), cells["n"].to_numpy(), [], None
        while True:
            far = int(np.argmax(least)) if len(least) else -1
            reach, other = least[far] if len(least) else 0.0, top.max()
            full = known[g] + len(found) == m
            if full or max(reach, other) == 0:
                # Without a pick in this pass, what the cells hold at most is exact.
                after = float(max(reach, other)) if not found or reach >= other else None
                break
            if reach <= other:
                break
            found.append((g, int(ords[far]), X[far].tolist(), float(reach), None))
            least = np.minimum(least, kernels.dist_to(X, X[far]))
            top = np.minimum(top, nearest_and_farthest(low, high, X[far])[1])
        chosen, above = np.full(len(ids), sizes.sum() <= FARTHEST_CANDIDATES), 0.0
        if after is None and not chosen.all():
            order = np.argsort(ids)
            np.maximum.at(top, order[np.searchsorted(ids, shown["cell"].to_numpy(), sorter=order)], least)
            for _ in range(max(1, m - known[g] - len(found))):
                at = int(np.argmax(top))
                more = chosen | (top >= NEARLY * top[at])
                if top[at] <= 0 or chosen.any() and sizes[more].sum() > FARTHEST_CANDIDATES:
                    break
                chosen, above = more, NEARLY * top[at]
                top = np.minimum(top, nearest_and_farthest(low, high, (low[at] + high[at]) / 2)[1])
                top[at] = 0.0
        found.append((g, None, [above], after, ids[chosen].tolist()))
        return pa.table([pa.array(v, t) for v, t in zip(zip(*found), (
            pa.int32(), pa.int64(), pa.list_(pa.float64()), pa.float64(), pa.list_(pa.int64())))],
            names=["_group", "ord", "features", "least", "cells"])

    def updated(batches):
        for g, cell, ords, weights, X, _, _, least, nearest in _nearest_picks(batches, recent, dim):
            yield pa.record_batch({"_group": np.array([g], np.int32), "cell": [cell], **{
                name: pa.array([v.tobytes()], pa.binary()) for name, v in (
                    ("ords", ords), ("weights", weights), ("points", X), ("least", least), ("nearest", nearest))}})

    def weighed(batches):
        for g, _, _, weights, _, _, _, _, nearest in _nearest_picks(batches, recent, dim):
            ranks, at = np.unique(nearest, return_inverse=True)
            total = np.zeros(len(ranks), np.int64)
            np.add.at(total, at, weights)
            yield pa.record_batch({"_group": np.full(len(ranks), g, np.int32), "nearest": ranks, "w": total})

    while len(radius) < len(picks):
        known = {g: len(found) for g, found in picks.items()}
        for r in state.mapInArrow(
                farthest, "_group int, cell long, ord long, features array<double>, least double, n long").groupBy(
                "_group").applyInArrow(extend, "_group int, ord long, features array<double>, least double, cells array<long>").collect():
            if r.ord is not None:
                found = picks[r["_group"]]
                found.append((r.ord, list(r.features), r.least))
                recent.setdefault(r["_group"], []).append((len(found), list(r.features)))
            elif r.least is not None:
                radius[r["_group"]] = r.least
            else:
                wanted[r["_group"]] = set(r.cells), r.features[0]
        if max(map(len, recent.values()), default=0) >= PICKS_PER_CHECKPOINT:
            state = stored(state.mapInArrow(updated, state.schema))
            recent.clear()
    return picks, radius, state.mapInArrow(weighed, "_group int, nearest int, w long")


def farthest_first(points: DataFrame, k: int, dim: int, by: Sequence[str] = (),
                   with_weight: bool = False, kernel_rows: int = FARTHEST_FIRST_KERNEL_ROWS) -> DataFrame:
    """Farthest-first traversal per group, centers in pick order.

    Rows: group cols, center_rank, ord, features, radius_before (null for the first pick),
    radius_after (the largest nearest-pick distance after this pick) and, with
    ``with_weight``, the number of group points nearest each pick (earlier pick on ties).
    """
    _check(k)
    by = list(by)
    cols = by + ["ord", "features"] + (["weight"] if with_weight and "weight" in points.columns else [])
    pts = points.select(*cols)
    schema = _ff_schema(pts, by, with_weight)
    small, big, large = _split_groups(pts, by, kernel_rows)
    solved = None if small is None else small.groupBy(*by).applyInPandas(_ff_kernel(by, k, with_weight), schema)
    if not big:
        return solved
    weight = F.col("weight") if "weight" in pts.columns else F.lit(1)
    picks, radius, state = _ff_passes(
        large.select("_group", "ord", "features", weight.cast("long").alias("weight")), k, dim)
    weights = {(r["_group"], r.nearest): r.w for r in state.groupBy("_group", "nearest").agg(
        F.sum("w").alias("w")).collect()} if with_weight else {}
    rows = []
    for g, found in picks.items():
        after = [p[2] for p in found[1:]] + [radius[g]]
        rows += [(*big[g], i, o, f, before, r, *([weights.get((g, i), 0)] if with_weight else []))
                 for i, ((o, f, before), r) in enumerate(zip(found, after), 1)]
    found = points.sparkSession.createDataFrame(rows, schema)
    return found if solved is None else found.unionByName(solved)


def weighted_coreset(points: DataFrame, k: int, z: int, dim: int, block: str = "block",
                     kernel_rows: int = FARTHEST_FIRST_KERNEL_ROWS) -> DataFrame:
    """Round one of the two-round algorithm: per block, k+z+1 farthest-first picks weighted
    by the block points nearest each. Rows: block, center_rank, ord, features, weight."""
    _check(k, z)
    return coreset_picks(points, k + z + 1, dim, block, kernel_rows)


def coreset_picks(points: DataFrame, m: int, dim: int, block: str = "block",
                  kernel_rows: int = FARTHEST_FIRST_KERNEL_ROWS) -> DataFrame:
    """Per block, ``m`` farthest-first picks, each weighted by the points nearest it (their
    ``weight`` if present, else their count)."""
    cs = farthest_first(points, m, dim, by=[block], with_weight=True, kernel_rows=kernel_rows)
    return cs.select(block, "center_rank", "ord", "features", "weight")


# ---------------------------------------------------------------- starting radius

def _min_pair_half(sample: DataFrame, dim: int) -> float:
    a, b = sample.alias("a"), sample.alias("b")
    row = a.join(b, F.col("a.ord") < F.col("b.ord")).agg(
        F.min(euclidean(F.col("a.features"), F.col("b.features"), dim)).alias("d")).first()
    return 0.0 if row.d is None else float(row.d) / 2


def starting_radius(points: DataFrame, m: int, dim: int) -> tuple[int, float]:
    """How many points were taken, ``m`` at most, and half the smallest distance among these first by ``ord``."""
    first = points.select("ord", "features").orderBy("ord").limit(m).persist()
    taken, radius = first.count(), _min_pair_half(first, dim)
    first.unpersist()
    return taken, radius


def fallback_radius(points: DataFrame, m: int, dim: int) -> float:
    """Half the smallest distance among the first ``m`` different positions."""
    positions = points.groupBy(F.transform("features", lambda v: v + F.lit(0.0)).alias("features")) \
        .agg(F.min("ord").alias("ord"))
    return starting_radius(positions, m, dim)[1]


# ---------------------------------------------------------------- greedy solver

class _CoverRound:
    """Exact argmax of uncovered weight within the score radius, found lazily.

    Points sit in grid cells of side about half the score radius. The uncovered weight of
    the cells near a cell bounds the score of every candidate in it; candidates are scored
    exactly only in cells whose bound can still beat the best exact score found.
    """

    TOP_CELLS = 4

    def __init__(self, positions: DataFrame, candidates: DataFrame, dim: int, score_r: float,
                 cover_r: float, scale: float):
        self.dim, self.score_r, self.cover_r = dim, score_r, cover_r
        self.g = min(dim, 2)
        self.side = cell_side(score_r / 2, scale)
        self.offs = offsets(self.side, score_r, self.g)
        cells = [F.floor(c / F.lit(self.side)).cast("long") for c in coords(F.col("features"), dim)[:self.g]]
        self.cell_names = [f"_c{i}" for i in range(self.g)]
        self.pos = positions.select("ord", "features", "weight", *[c.alias(n) for c, n in zip(cells, self.cell_names)])
        self.cand = candidates.select("ord", "features", *[c.alias(n) for c, n in zip(cells, self.cell_names)]) \
            .persist()
        self.cand_cells = self.cand.select(*self.cell_names).distinct().persist()
        self.chosen: list[int] = []
        self.off_arr = F.array(*[F.struct(*[F.lit(o).alias(f"o{i}") for i, o in enumerate(off)])
                                 for off in self.offs])

    def close(self):
        self.cand.unpersist()
        self.cand_cells.unpersist()

    def covered(self, centers: list[list[float]]):
        if not centers:
            return F.lit(False)
        tests = [euclidean_to_literal("features", c, self.dim) <= F.lit(self.cover_r) for c in centers]
        out = tests[0]
        for t in tests[1:]:
            out = out | t
        return out

    def _shift(self, df: DataFrame) -> DataFrame:
        ex = df.withColumn("_o", F.explode(self.off_arr))
        for i, n in enumerate(self.cell_names):
            ex = ex.withColumn(n, F.col(n) + F.col(f"_o.o{i}"))
        return ex.drop("_o")

    def _best(self, cells: DataFrame, uncovered: DataFrame) -> DataFrame:
        """One row ``b = struct(s, no, f)``: the best exact score among candidates of ``cells``."""
        cand = self.cand.join(cells.select(*self.cell_names), self.cell_names, "left_semi")
        shifted = self._shift(cand.select(F.col("ord").alias("_cid"), F.col("features").alias("_cf"),
                                          *self.cell_names))
        near = shifted.join(uncovered, self.cell_names).where(
            euclidean(F.col("features"), F.col("_cf"), self.dim) <= F.lit(self.score_r))
        scores = near.groupBy("_cid", "_cf").agg(F.sum("weight").alias("_s"))
        return scores.agg(F.max(F.struct(F.col("_s").alias("s"), (-F.col("_cid")).alias("no"),
                                         F.col("_cf").alias("f"))).alias("b"))

    def pick(self, centers: list[list[float]]):
        """(score, ord, coords) of the next pick, or None.

        The uncovered points and the cell bounds are persisted, then one job finds the best
        candidate of the top cells, the threshold it sets, and the best of the other cells
        whose bound reaches that threshold.
        """
        uncovered = self.pos.where(~self.covered(centers)).drop("ord").persist()
        try:
            cell_w = uncovered.groupBy(*self.cell_names).agg(F.sum("weight").alias("_w"))
            bound = self._shift(cell_w).groupBy(*self.cell_names).agg(F.sum("_w").alias("_ub")) \
                .join(self.cand_cells, self.cell_names).persist()
            order = [F.col("_ub").desc()] + [F.col(n) for n in self.cell_names]
            top = bound.orderBy(*order).limit(self.TOP_CELLS).select(*self.cell_names)
            best_top = self._best(top, uncovered)
            tau = best_top.select(F.coalesce(F.col("b.s"), F.lit(1)).alias("_tau"))
            more = bound.crossJoin(F.broadcast(tau)).where(F.col("_ub") >= F.col("_tau")).drop("_tau") \
                .join(F.broadcast(top), self.cell_names, "left_anti")
            best = best_top.unionByName(self._best(more, uncovered)).agg(F.max("b").alias("b"))
            head = uncovered.agg(F.sum("weight").alias("_rest"))
            row = best.crossJoin(head).first()
            bound.unpersist()
        finally:
            uncovered.unpersist()
        b = row["b"]
        if not row["_rest"]:
            return None
        if b is None:
            # No candidate reaches uncovered weight: the smallest unchosen candidate, score 0.
            cond = F.lit(True)
            for o in self.chosen:
                cond = cond & (F.col("ord") != F.lit(o))
            first = self.cand.where(cond).orderBy("ord").limit(1).first()
            if first is None:
                return None
            best_t = (0, int(first.ord), [float(v) for v in first.features])
        else:
            best_t = (int(b.s), -int(b.no), [float(v) for v in b.f])
        self.chosen.append(best_t[1])
        return best_t


def _cover_many_candidates(positions: DataFrame, candidates: DataFrame, k: int, score_r: float, cover_r: float,
                           dim: int, scale: float) -> list[tuple]:
    """Greedy cover with a separate candidate set too large for literals: one pass of joins per pick."""
    search = _CoverRound(positions, candidates, dim, score_r, cover_r, scale)
    picks, centers = [], []
    try:
        while len(picks) < k and (best := search.pick(centers)):
            centers.append(best[2])
            picks.append(best)
        if not picks:
            return []
        after = positions.agg(*[F.sum(F.when(~search.covered(centers[:i + 1]), F.col("weight")))
                                for i in range(len(picks))]).first()
    finally:
        search.close()
    return [(o, f, score, int(left or 0)) for (score, o, f), left in zip(picks, after)]


def _cover_from_candidates(pos: DataFrame, cand: DataFrame, k: int, score_r: float, cover_r: float,
                           dim: int, total: float) -> list[tuple]:
    """Greedy cover with a separate candidate set (such as hubs): the candidate balls are
    joined once (candidates broadcast after a size check) and persisted; each pick is one
    aggregation over them. Only unchosen candidates are scored."""
    from lodestar.operators.geometry import ball_join
    centers = cand.select(F.col("ord").alias("center_id"), "features")
    pairs = ball_join(centers, pos.select("ord", "features", "weight"), score_r, dim,
                      point_cols=("ord", "features", "weight")).persist()
    cand_rows = {int(r.ord): [float(v) for v in r.features] for r in cand.collect()}
    chosen: list[int] = []
    picks = []
    try:
        while len(picks) < k and len(chosen) < len(cand_rows):
            cov = F.lit(False)
            for c in chosen:
                cov = cov | (euclidean_to_literal("features", cand_rows[c], dim) <= F.lit(cover_r))
            free = F.lit(True)
            for c in chosen:
                free = free & (F.col("center_id") != F.lit(c))
            rest = pos.where(~cov).agg(F.sum("weight")).first()[0] or 0
            if rest <= 0:
                break
            best = pairs.where(~cov & free).groupBy("center_id").agg(F.sum("weight").alias("s")) \
                .agg(F.max(F.struct("s", (-F.col("center_id")).alias("no"))).alias("b")).first().b
            if best is None:
                pick, score = min(c for c in cand_rows if c not in chosen), 0
            else:
                pick, score = -int(best.no), int(best.s)
            chosen.append(pick)
            picks.append((pick, cand_rows[pick], score, None))
        if picks:
            after = pos.agg(*[F.sum(F.when(~_any_within(chosen[:i + 1], cand_rows, cover_r, dim),
                                           F.col("weight"))) for i in range(len(picks))]).first()
            picks = [(o, f, s, int(a or 0)) for (o, f, s, _), a in zip(picks, after)]
    finally:
        pairs.unpersist()
    return picks


def _any_within(ids, rows, radius, dim):
    out = F.lit(False)
    for c in ids:
        out = out | (euclidean_to_literal("features", rows[c], dim) <= F.lit(radius))
    return out


def greedy_cover(points: DataFrame, k: int, radius: float, dim: int, alpha: float = 0.0,
                 candidates: DataFrame | None = None) -> DataFrame:
    """One radius guess of the weighted solver over a whole table, distributed.

    Rows: center_rank, ord, score, uncovered_after. ``candidates`` (ord, features) defaults to
    the points themselves, covered or not.
    """
    _check(k, 0, alpha)
    weight = F.col("weight") if "weight" in points.columns else F.lit(1)
    pos = persist_sized(collapse_weighted(points.select(
        F.lit(0).alias("_group"), "ord", "features", weight.alias("weight"))))
    totals, scales = weights_and_scales(pos, dim)
    score_r, cover_r = (1 + 2 * alpha) * radius, (3 + 4 * alpha) * radius
    if not totals:
        picks = []
    elif candidates is None:
        picks, _ = cover_groups(pos, Cells(pos, dim), totals, {0: Guess(score_r, cover_r, scales[0])}, k, dim)[0]
    elif candidates.limit(LITERAL_CANDIDATES + 1).count() <= LITERAL_CANDIDATES:
        picks = _cover_from_candidates(pos, candidates.select("ord", "features"), k, score_r, cover_r, dim, totals[0])
    else:
        scale = max(scales[0], max_abs_coordinate(candidates, dim, min(dim, 2)))
        picks = _cover_many_candidates(pos, candidates.select("ord", "features"), k, score_r, cover_r, dim, scale)
    pos.unpersist()
    rows = [(i + 1, o, int(s), int(a)) for i, (o, f, s, a) in enumerate(picks)]
    return points.sparkSession.createDataFrame(
        rows, "center_rank int, ord bigint, score bigint, uncovered_after bigint")


SOLVER_FIELDS = [T.StructField("center_rank", T.IntegerType()), T.StructField("ord", T.LongType()),
                 T.StructField("features", T.ArrayType(T.DoubleType())), T.StructField("score", T.LongType()),
                 T.StructField("uncovered_after", T.LongType()), T.StructField("initial_guess", T.DoubleType()),
                 T.StructField("final_guess", T.DoubleType()), T.StructField("n_guesses", T.IntegerType())]


def _solver_kernel(by: Sequence[str], k: int, z: float, alpha: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ord", kind="stable")
        X = _matrix(pdf["features"])
        w = pdf["weight"].to_numpy(dtype=np.float64)
        r0, r, g, picks, scores, left = kernels.kcenter_outliers(X, w, k, z, alpha)
        out = {c: [pdf[c].iloc[0]] * len(picks) for c in by}
        out.update(center_rank=np.arange(1, len(picks) + 1, dtype=np.int32),
                   ord=pdf["ord"].to_numpy()[picks].astype(np.int64),
                   features=[X[p].tolist() for p in picks],
                   score=np.asarray(scores).astype(np.int64), uncovered_after=np.asarray(left).astype(np.int64),
                   initial_guess=[r0] * len(picks), final_guess=[r] * len(picks),
                   n_guesses=np.full(len(picks), g, dtype=np.int32))
        return pd.DataFrame(out)
    return run


def kcenter_outliers(points: DataFrame, k: int, z: float, dim: int, alpha: float = 0.0,
                     by: Sequence[str] = (), kernel_rows: int = SOLVER_KERNEL_ROWS) -> DataFrame:
    """Weighted k-center with ``z`` outliers per group, doubling the radius until the
    uncovered weight is at most ``z``.

    ``points``: group cols, ord, features and optional ``weight`` (default 1). Rows: group
    cols, center_rank, ord, features, score, uncovered_after, initial_guess, final_guess,
    n_guesses. A failed radius 0 continues from the first k+z+1 distinct positions.
    """
    _check(k, z, alpha)
    by = list(by)
    pts = points.select(*by, "ord", "features",
                        (F.col("weight") if "weight" in points.columns else F.lit(1)).cast("long").alias("weight"))
    schema = T.StructType([pts.schema[c] for c in by] + SOLVER_FIELDS)
    small, big, large = _split_groups(pts, by, kernel_rows)
    solved = None if small is None else small.groupBy(*by).applyInPandas(_solver_kernel(by, k, z, alpha), schema)
    if not big:
        return solved
    rows = [(*big[g], i, o, f, int(score), int(after), first, last, guesses)
            for g, (first, last, guesses, picks) in solve_groups(large, k, z, alpha, dim).items()
            for i, (o, f, score, after) in enumerate(picks, 1)]
    found = points.sparkSession.createDataFrame(rows, schema)
    return found if solved is None else found.unionByName(solved)


def solve_coreset(coreset: DataFrame, k: int, z: int, dim: int, alpha: float = 2.0) -> DataFrame:
    """Round two: the weighted solver on the coreset in (block, pick) order.

    Rows as ``kcenter_outliers`` with ``ord`` mapped back to the input's order key.
    """
    m = k + z + 1
    keyed = coreset.select((F.col("block").cast("long") * (m + 1) + F.col("center_rank")).alias("ord"),
                           F.col("ord").alias("src"), "features", "weight")
    sol = kcenter_outliers(keyed.select("ord", "features", "weight"), k, z, dim, alpha=alpha,
                           kernel_rows=CORESET_SOLVER_KERNEL_ROWS)
    return sol.join(keyed.select("ord", "src"), "ord").withColumn("ord", F.col("src")).drop("src")


def kcenter_outliers_coreset(points: DataFrame, k: int, z: int, dim: int, block: str = "block",
                             alpha: float = 2.0) -> DataFrame:
    """Two-round k-center with outliers: the weighted coreset of every block, then the
    weighted solver with ``alpha`` on the coreset in (block, pick) order.

    Rows as ``kcenter_outliers``, with ``ord`` the input's order key of each center.
    """
    _check(k, z, alpha)
    checkpoint_dir(points.sparkSession)
    coreset = weighted_coreset(points, k, z, dim, block=block).withColumnRenamed(block, "block")
    return solve_coreset(coreset.checkpoint(), k, z, dim, alpha)
