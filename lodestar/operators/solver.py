"""The radius-doubling solver for groups of points too large for one task.

Points carry an int column ``_group``. All groups are solved together: every pass over the points finds
the next center of each group, which has its own radius, centers and end. The driver keeps only these,
a few numbers a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.distance import coords
from lodestar.functions.ranking import top_k_per_group
from lodestar.operators import kernels
from lodestar.operators.cells import packed, unpacked, weight_within
from lodestar.operators.geometry import cell_side

#: Rows per partition of the persisted positions; every pick scans them.
ROWS_PER_PARTITION = 100_000

#: (ord, coordinates, score, uncovered weight after it)
Pick = tuple[int, list[float], int, int]


@dataclass(frozen=True)
class Guess:
    """One radius tried for a group; ``scale`` is the largest absolute coordinate on its grid."""

    score_r: float
    cover_r: float
    scale: float


def offsets(side: float, radius: float, g: int) -> list[tuple[int, ...]]:
    """Cell offsets that can hold a point within ``radius`` of a point in the centre cell."""
    reach = int(math.ceil(radius / side)) + 1
    rng = range(-reach, reach + 1)
    grid = [(a,) for a in rng] if g == 1 else [(a, b) for a in rng for b in rng]
    return [off for off in grid
            if side * math.sqrt(sum(max(abs(o) - 1, 0) ** 2 for o in off)) <= radius * (1 + 2.0 ** -25)]


def with_values(rows: DataFrame, fields: str, values: dict[int, tuple]) -> DataFrame:
    """Add columns that hold one value per group; rows of groups without values are left out."""
    table = rows.sparkSession.createDataFrame([(g, *v) for g, v in values.items()], f"_group int, {fields}")
    return rows.join(F.broadcast(table), "_group")


def fullest_blocks(positions: DataFrame, guesses: dict[int, Guess], dim: int) -> dict[int, int]:
    """The largest number of positions in any 3 x 3 tiles of :class:`TileRound`, by group."""
    names = [f"_d{i}" for i in range(min(dim, 2))]
    sized = with_values(positions, "_side double", {g: (cell_side(2 * q.score_r, q.scale),) for g, q in guesses.items()})
    tiles = sized.groupBy("_group", *[F.floor(c / F.col("_side")).cast("long").alias(n) for n, c in zip(
        names, coords(F.col("features"), dim))]).agg(F.count(F.lit(1)).alias("n"))
    around = F.array(*[F.struct(*[(F.col(n) + F.lit(o)).alias(n) for n, o in zip(names, off)])
                       for off in offsets(1.0, 0.5, len(names))])
    blocks = tiles.select("_group", "n", F.explode(around).alias("_tile")).groupBy("_group", "_tile").agg(F.sum("n").alias("n"))
    return {r["_group"]: r.n for r in blocks.groupBy("_group").agg(F.max("n").alias("n")).collect()}


class TileRound:
    """Exact next center of every group, in one pass over persisted tiles per pick.

    For a guess, points are dealt by group and hashed grid cell (side twice the score radius); each tile
    also holds a copy of every point within the score radius of its cells. A task scores the candidates
    of its own tiles and returns the best of each.

    A task holds whole tiles with their surroundings, so this serves only groups without crowded tiles;
    ``CellRound`` solves the others.
    """

    ROWS_PER_TASK = 100_000
    #: Most points in a tile and the eight around it, which a task may have to hold together.
    HOT_TILE_ROWS = 50_000

    def __init__(self, positions: DataFrame, guesses: dict[int, Guess], dim: int):
        self.dim, self.guesses = dim, guesses
        g = min(dim, 2)
        tasks = max(int(positions.sparkSession.sparkContext.defaultParallelism), -(-positions.count() // self.ROWS_PER_TASK))
        placed = with_values(positions, "_tile double, _margin double", {
            group: (cell_side(2 * q.score_r, q.scale), q.score_r * (1 + 2.0 ** -20) + q.scale * 2.0 ** -40)
            for group, q in guesses.items()})
        xs, tile, margin = coords(F.col("features"), dim)[:g], F.col("_tile"), F.col("_margin")
        at = [F.floor(x / tile).cast("long") for x in xs]

        def entry(off: Sequence[int]) -> Column:
            """The task that needs the point for the tile at this offset, or null."""
            near = F.lit(True)
            for x, t, o in zip(xs, at, off):
                if o > 0:
                    near = near & ((t + 1) * tile - x <= margin)
                elif o < 0:
                    near = near & (x - t * tile <= margin)
            part = F.pmod(F.xxhash64("_group", *[t + F.lit(o) for t, o in zip(at, off)]), F.lit(tasks))
            return F.when(near, F.struct(part.alias("part"), F.lit(any(off)).alias("copy")))

        # Each task gets a point once, as a candidate if the point's own tile is there.
        entries = F.array_sort(F.array_compact(F.array(*[entry(off) for off in offsets(1.0, 0.5, g)])))
        rows = placed.select("_group", "ord", "features", "weight", entries.alias("_e")).select(
            "_group", "ord", "features", "weight",
            F.explode(F.filter("_e", lambda e, i: (i == 0) | (e["part"] != F.get("_e", i - 1)["part"]))).alias("_e"))
        self.rows = rows.select("_group", "ord", "features", "weight", F.col("_e.part").alias("part"),
                                (~F.col("_e.copy")).alias("own")).repartition(tasks, "part").persist()

    def close(self) -> None:
        self.rows.unpersist()

    def pick(self, centers: dict[int, list[list[float]]]) -> dict[int, tuple]:
        """For each group in ``centers``: (uncovered weight, score, ord, coordinates) of its next center."""
        guesses, dim = self.guesses, self.dim
        near = offsets(cell_side(0.5, 0.0), 1.0, min(dim, 2))

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Rows are hash-partitioned by ``part``, so every tile is whole in its partition.
            if not (held := [b for b in batches if b.num_rows]):
                return
            table = pa.Table.from_batches(held).combine_chunks()
            group, ords, w, part, own = (table[c].to_numpy() for c in ("_group", "ord", "weight", "part", "own"))
            X = np.concatenate([c.flatten().to_numpy() for c in table["features"].chunks]).reshape(-1, dim)
            order = np.lexsort((part, group))
            found = []
            for at in np.split(order, np.flatnonzero(np.diff(group[order]) | np.diff(part[order])) + 1):
                g = int(group[at[0]])
                if g not in centers:
                    continue
                open_ = np.ones(len(at), bool)
                for center in centers[g]:
                    open_ &= kernels.dist_to(X[at], center) > guesses[g].cover_r
                weights = w[at].astype(float)
                top = kernels.best_in_group(
                    X[at], weights, ords[at], own[at], open_, guesses[g].score_r,
                    cell_side(guesses[g].score_r / 2, guesses[g].scale), near) or (None, None, None)
                found.append((g, int(weights[open_ & own[at]].sum()), *top))
            if found:
                yield pa.record_batch([pa.array(v, t) for v, t in zip(zip(*found), (
                    pa.int32(), pa.int64(), pa.float64(), pa.int64(), pa.list_(pa.float64())))],
                    names=["_group", "rest", "s", "o", "f"])

        tops = self.rows.mapInArrow(best, "_group int, rest long, s double, o long, f array<double>").groupBy(
            "_group").agg(F.sum("rest").alias("rest"), F.min(F.when(F.col("s").isNotNull(), F.struct(
                (-F.col("s")).alias("s"), "o", "f"))).alias("b"))
        return {r["_group"]: (r.rest, int(-r.b.s), r.b.o, list(r.b.f)) for r in tops.collect() if r.rest > 0}


#: Share by which sums of distances are raised, far above their rounding errors.
ROUNDING = 2.0 ** -40
#: The bound of a cell before it is weighed.
UNKNOWN = 2 ** 63 - 1


class Cells:
    """Packed positions, and for the driver the bounds of their cells: about ``CELLS`` rows whatever the input."""

    CELLS = 16_384
    #: Point pairs that a task compares at once.
    POINT_PAIRS = 2_000_000
    #: How often ``even`` splits cells, and how many of them each time.
    SPLITS, WIDEST = 6, 64

    def __init__(self, positions: DataFrame, dim: int):
        self.dim, self.rows = dim, packed(positions, dim, self.CELLS)
        # ``mid`` is within ``reach`` of all points of the cell, or of the part of it that begins at ``start``;
        # ``ord`` and ``point`` are one of them, ``first`` is the least ``ord``, no score exceeds ``bound``,
        # and ``new`` tells that this was found with the present centers.
        self.kind = np.dtype([("group", "i4"), ("cell", "i8"), ("start", "i4"), ("n", "i4"), ("weight", "i8"), ("first", "i8"), ("bound", "i8"), ("new", "?"),
                              ("reach", "f8"), ("ord", "i8"), ("mid", "f8", (dim,)), ("point", "f8", (dim,))])
        self.bounds = self._described(self.rows, None)

    def parts(self, cells: np.ndarray, size: int) -> np.ndarray:
        """The parts, of up to ``size`` points, of cells or parts of cells, whose bounds they take over."""
        known: dict[int, list[tuple[int, int, int]]] = {}
        for cell, *part in zip(*(cells[c].tolist() for c in ("cell", "start", "n", "bound"))):
            known.setdefault(cell, []).append(tuple(part))
        return self._described(self.rows.where(F.col("cell").isin(list(known))), known, size)

    def _described(self, rows: DataFrame, known: dict[int, list[tuple[int, int, int]]] | None, size: int = 0) -> np.ndarray:
        dim, kind = self.dim, self.kind

        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = []
            for g, cell, ords, weights, X in unpacked(batches, dim):
                for start, n, bound in known[cell] if known else [(0, len(X), UNKNOWN)]:
                    P, own = X[start:start + n], ords[start:start + n]
                    at = np.arange(0, n, size or n)
                    sizes = np.diff(np.r_[at, n])
                    out = np.zeros(len(at), kind)
                    out["group"], out["cell"], out["start"], out["n"] = g, cell, start + at, sizes
                    out["bound"], out["first"] = bound, np.minimum.reduceat(own, at)
                    out["weight"] = np.add.reduceat(weights[start:start + n], at)
                    low, high = np.minimum.reduceat(P, at), np.maximum.reduceat(P, at)
                    out["mid"] = np.where(low == high, low, low + (high - low) / 2)
                    away = kernels.dist_to(P, np.repeat(out["mid"], sizes, axis=0).T)
                    out["reach"] = np.maximum.reduceat(away, at)
                    nearest = np.flatnonzero(away == np.repeat(np.minimum.reduceat(away, at), sizes))
                    _, one = np.unique(np.searchsorted(at, nearest, "right"), return_index=True)
                    out["ord"], out["point"] = own[nearest[one]], P[nearest[one]]
                    found.append(out)
            if found:
                yield pa.record_batch({"cells": pa.array([np.concatenate(found).tobytes()], pa.binary())})

        return np.concatenate([np.zeros(0, kind), *(np.frombuffer(r.cells, kind) for r in rows.mapInArrow(
            describe, "cells binary").collect())])

    @cached_property
    def even(self) -> np.ndarray:
        """The cells, the widest ones split, so that few points far from all others do not blur the bounds of a guess."""
        cells = self.bounds
        for _ in range(self.SPLITS):
            wide = np.flatnonzero((cells["n"] > 1) & (cells["reach"] > 2 * np.median(cells["reach"])))
            wide = wide[np.argsort(-cells["reach"][wide], kind="stable")][:self.WIDEST]
            if not len(wide):
                break
            sizes = np.maximum(1, 2 ** np.ceil(np.log2(cells["n"][wide])).astype(int) // 16)
            parts = [self.parts(cells[wide[sizes == size]], int(size)) for size in np.unique(sizes)]
            cells = np.concatenate([np.delete(cells, wide), *parts])
        return cells

    def weights(self, group: np.ndarray, at: np.ndarray, radius: np.ndarray, centers: dict[int, list[list[float]]],
                guesses: dict[int, Guess]) -> np.ndarray:
        """The weight within ``radius`` of each place that no center of the group covers."""
        dim, pairs = self.dim, self.POINT_PAIRS
        asked = {int(g): np.flatnonzero(group == g) for g in np.unique(group)}

        def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(group), np.int64)
            for g, _, _, w, X in unpacked(batches, dim):
                if g not in asked:
                    continue
                left = np.ones(len(X), bool)
                for center in centers.get(g, ()):
                    left &= kernels.dist_to(X, center) > guesses[g].cover_r
                if left.any():
                    own = asked[g]
                    total[own] += weight_within(X[left], w[left], at[own], radius[own], pairs)
            some = np.flatnonzero(total)
            yield pa.record_batch({"place": some, "weight": total[some]})

        found = self.rows.mapInArrow(weigh, "place long, weight long").groupBy("place").agg(F.sum("weight").alias("weight")).toArrow()
        total = np.zeros(len(group), np.int64)
        total[found["place"].to_numpy()] = found["weight"].to_numpy()
        return total

    def left(self, guesses: dict[int, Guess], centers: dict[int, list[list[float]]]) -> dict[int, int]:
        """The weight that the centers of each group leave uncovered."""
        groups = np.array(list(centers), np.int64)
        return dict(zip(centers, self.weights(groups, np.zeros((len(groups), self.dim)), np.full(len(groups), np.inf),
                                              centers, guesses).tolist()))


class Leftover:
    """A bound for the weight that ``k`` balls of one radius leave uncovered, wherever they are placed.

    No ball covers more of any part of the weight than the heaviest ball does, so the balls leave at least that
    part less ``k`` times its heaviest ball. A part that is spread evenly gives the best bound: weight is taken
    away where balls are heaviest, step by step. A ball counts every cell that it may touch.
    """

    #: Pairs of cells that are kept at most; with more, there is no bound.
    PAIRS = 40_000_000
    #: Cells are merged where several lie in a square of this share of the radius.
    FINE = 1 / 24
    #: Steps before the first pick, and before each later one; the weight left in the heaviest balls at each.
    STEPS, MORE_STEPS, THINNER = 150, 15, 0.85

    def __init__(self, cells: np.ndarray, radius: float):
        self.cells = cells = self._merged(cells, radius * self.FINE)
        self.part = cells["weight"].astype(float)
        first, reach, widest = cells["mid"][:, 0], cells["reach"], cells["reach"].max()
        near, sizes, pairs = [], [], 0
        for start in range(0, len(cells), 128):
            some = cells[start:start + 128]
            span = (radius + some["reach"].max() + widest + np.abs(first).max() * ROUNDING) * (1 + ROUNDING)
            a, b = np.searchsorted(first, [some["mid"][0, 0] - span, some["mid"][-1, 0] + span])
            a, b = min(a, start), max(b, start + len(some))
            apart = sum((some["mid"][:, j, None] - cells["mid"][a:b, j]) ** 2 for j in range(cells["mid"].shape[1]))
            ball, cell = np.nonzero(apart <= ((radius + some["reach"][:, None] + reach[a:b]) * (1 + ROUNDING)) ** 2)
            near.append((cell + a).astype(np.int32))
            sizes.append(np.bincount(ball, minlength=len(some)))
            pairs += len(cell)
            if pairs > self.PAIRS:
                break
        self.near = np.concatenate(near) if pairs <= self.PAIRS else None
        self.starts = np.r_[0, np.cumsum(np.concatenate(sizes))[:-1]]

    @staticmethod
    def _merged(cells: np.ndarray, side: float) -> np.ndarray:
        """The cells in order of their first coordinate, those in the same square of a grid as one."""
        _, square = np.unique(np.floor(cells["mid"] / side), axis=0, return_inverse=True)
        order = np.argsort(square.ravel(), kind="stable")
        starts = np.flatnonzero(np.diff(square.ravel()[order], prepend=-1))
        cells, sizes = cells[order], np.diff(np.r_[starts, len(order)])
        merged = cells[starts]
        merged["weight"] = np.add.reduceat(cells["weight"], starts)
        low, high = np.minimum.reduceat(cells["mid"], starts), np.maximum.reduceat(cells["mid"], starts)
        merged["mid"] = np.where(low == high, low, low + (high - low) / 2)
        away = kernels.dist_to(cells["mid"], np.repeat(merged["mid"], sizes, axis=0).T)
        merged["reach"] = np.maximum.reduceat(away + cells["reach"], starts)
        return merged[np.argsort(merged["mid"][:, 0])]

    def after(self, centers: list[list[float]], radius: float, k: int, z: float) -> float:
        """What ``k`` more balls leave beside those around ``centers``; no closer than it takes to exceed ``z``."""
        if self.near is None:
            return 0.0
        part, left, best = self.part, -math.inf, self.part
        for center in centers:
            apart = kernels.dist_to(self.cells["mid"], center)
            part = np.where(apart > (radius + self.cells["reach"]) * (1 + ROUNDING), part, 0.0)
        for _ in range((self.MORE_STEPS if centers else self.STEPS) if part.any() else 0):
            balls = np.add.reduceat(part[self.near], self.starts)
            heaviest = balls.max()
            # Sums of the same weights may differ by rounding.
            if (found := part.sum() - k * heaviest - part.sum() * 2.0 ** -32) > left:
                left, best = found, part
                if left > z:
                    break
            # A cell is touched by the balls whose cells its own ball touches.
            part = part * np.minimum(1.0, self.THINNER * heaviest / np.maximum(
                np.maximum.reduceat(balls[self.near], self.starts), heaviest * ROUNDING))
        if not centers:
            self.part = best
        return max(0.0, float(left))


class CellRound:
    """Exact next center of every group, for groups with crowded areas.

    No point of a cell scores more than the uncovered weight within the score radius plus the cell's reach of
    its middle. Cells whose bound is below the best score found are dropped, the others are split into parts,
    down to single points. Scores only fall while centers are added, so a bound holds for all later picks and
    is renewed only where it could still decide one.
    """

    POINT_PAIRS = Cells.POINT_PAIRS
    #: Parts that a cell is split into, and cells or parts that are weighed or split at once.
    SPLIT, AT_ONCE = 16, 4_096
    #: One of so many cells is weighed around a point of it, too, to find a high score early.
    TRIED = 8

    def __init__(self, cells: Cells, guesses: dict[int, Guess], points: Cells | None = None):
        """The points of ``cells`` are the candidates; ``points`` are to be covered, if these are others."""
        self.source, self.guesses, self.points = cells, guesses, points or cells
        self.cells = cells.bounds[np.isin(cells.bounds["group"], list(guesses))]

    def close(self) -> None:
        self.cells = self.cells[:0]

    def pick(self, centers: dict[int, list[list[float]]]) -> dict[int, tuple]:
        """For each group in ``centers``: (uncovered weight, score, ord, coordinates) of its next center."""
        rest: dict[int, int] = {}
        best: dict[int, tuple[int, int, list[float]]] = {}
        self.cells["new"] = False
        while self._closer([g for g in centers if rest.get(g, 1)], centers, best, rest):
            pass
        return {g: (w, -best[g][0], best[g][1], best[g][2]) for g, w in rest.items() if w and g in best}

    def highest(self, enough: dict[int, float]) -> dict[int, int]:
        """At least the highest score of each group before any pick; no closer than it takes to compare it with ``enough``."""
        best: dict[int, tuple[int, int, list[float]]] = {}
        while True:
            bounds = {g: int(self.cells["bound"][self.cells["group"] == g].max()) for g in enough}
            unclear = [g for g, b in bounds.items() if b >= enough[g] and (g not in best or -best[g][0] < enough[g])]
            if not unclear or not self._closer(unclear, {}, best, {}):
                return bounds

    def _closer(self, groups: list[int], centers: dict[int, list[list[float]]], best: dict[int, tuple],
                rest: dict[int, int]) -> bool:
        """Weigh or split the cells that could hold a better center than ``best``; false if there are none.

        The first time, ``rest`` gets the weight that each group's centers leave uncovered.
        """
        score, first = np.full((2, max(self.guesses) + 1), -1, np.int64)
        for g, (s, o, _) in best.items():
            score[g], first[g] = -s, o
        group, bound, new = (self.cells[c] for c in ("group", "bound", "new"))
        open_ = np.isin(group, groups) & ((bound > score[group]) | (
            (bound == score[group]) & (self.cells["first"] < first[group])))
        highest = np.argsort(-bound, kind="stable")
        old, whole = highest[(open_ & ~new)[highest]], highest[(open_ & new & (self.cells["n"] > 1))[highest]]
        if len(old):
            self._weigh(old[:max(self.AT_ONCE, np.count_nonzero(bound[old] == UNKNOWN))], centers, best, rest)
        elif len(whole):
            whole = whole[:self.AT_ONCE]
            sizes = np.maximum(1, 2 ** np.ceil(np.log2(self.cells["n"][whole])).astype(int) // self.SPLIT)
            parts = [self.source.parts(self.cells[whole[sizes == size]], int(size)) for size in np.unique(sizes)]
            self.cells = np.concatenate([np.delete(self.cells, whole), *parts])
        return bool(len(old) or len(whole))

    def _weigh(self, some: np.ndarray, centers: dict[int, list[list[float]]], best: dict[int, tuple], rest: dict[int, int]) -> None:
        """Renew the bounds of some cells, and ``best`` by the scores of points among them."""
        cells = self.cells[some]
        tried = np.flatnonzero(cells["n"] > 1)[::self.TRIED]
        points = cells[tried]
        score_r = np.zeros(max(self.guesses) + 1)
        score_r[list(self.guesses)] = [q.score_r for q in self.guesses.values()]
        around, reach = score_r[cells["group"]], cells["reach"]
        whole = [] if rest else list(centers)
        weights = self.points.weights(
            np.r_[cells["group"], points["group"], np.array(whole, np.int32)],
            np.r_[cells["mid"], points["point"], np.zeros((len(whole), self.source.dim))],
            np.r_[np.where(reach > 0, (around + reach) * (1 + ROUNDING), around), around[tried], np.full(len(whole), np.inf)],
            centers, self.guesses)
        weights, left = np.split(weights, [len(cells) + len(points)])
        rest.update(zip(whole, left.tolist()))
        self.cells["new"][some] = True
        self.cells["bound"][some] = np.minimum(cells["bound"], weights[:len(cells)])
        single = cells["n"] == 1
        for found, scores in ((cells[single], weights[:len(cells)][single]), (points, weights[len(cells):])):
            order = np.lexsort((found["ord"], -scores, found["group"]))
            for i in order[np.flatnonzero(np.diff(found["group"][order], prepend=-1))]:
                g = int(found["group"][i])
                top = (-int(scores[i]), int(found["ord"][i]), found["point"][i].tolist())
                best[g] = min(best.get(g, top), top)


def cover_groups(positions: DataFrame, cells: Cells, totals: dict[int, int], guesses: dict[int, Guess], k: int, dim: int,
                 z: float | None = None) -> dict[int, tuple[list[Pick], float]]:
    """Try one radius for each group in ``guesses``: its picks and the weight they leave uncovered.

    ``positions`` are different positions with ``_group, ord, features, weight``, ``cells`` the same packed,
    ``totals`` the groups' weights. With ``z``, a guess ends as soon as it provably leaves more than ``z`` uncovered: when that much
    remains even if every pick left covers as much as any can. Such a guess returns no picks.
    """
    result: dict[int, tuple[list[Pick], float]] = {}
    still = {g: (True,) for g, q in guesses.items() if q.cover_r <= 0}
    if still:
        heaviest = top_k_per_group(with_values(positions, "_still boolean", still), ["_group"],
                                   [F.desc("weight"), F.asc("ord")], k, ["ord"])
        result |= {g: ([], totals[g]) for g in still}
        for r in heaviest.orderBy("_group", "rank").collect():
            picks, left = result[r["_group"]]
            result[r["_group"]] = [*picks, (r.ord, list(r.features), r.weight, left - r.weight)], left - r.weight
    guesses = {g: q for g, q in guesses.items() if g not in still}
    most, leftover = {}, {}
    if guesses and z is not None:
        leftover = {g: Leftover(cells.even[cells.even["group"] == g], q.cover_r) for g, q in guesses.items()}
        beyond = {g: left for g, bound in leftover.items() if (left := bound.after([], 0.0, k, z)) > z}
        result |= {g: ([], left) for g, left in beyond.items()}
        guesses = {g: q for g, q in guesses.items() if g not in beyond}
    if guesses and z is not None:
        balls = CellRound(cells, {g: Guess(q.cover_r, q.cover_r, q.scale) for g, q in guesses.items()})
        most = balls.highest({g: (totals[g] - z) / k for g in guesses})
        hopeless = {g: totals[g] - k * most[g] for g in guesses if totals[g] - k * most[g] > z}
        result |= {g: ([], left) for g, left in hopeless.items()}
        guesses = {g: q for g, q in guesses.items() if g not in hopeless}
    blocks = fullest_blocks(positions, guesses, dim) if guesses else {}
    crowded = {g: q for g, q in guesses.items() if blocks[g] > TileRound.HOT_TILE_ROWS}
    calm = {g: q for g, q in guesses.items() if g not in crowded}
    rounds = []
    if calm:
        rounds.append((TileRound(positions, calm, dim), calm))
    if crowded:
        rounds.append((CellRound(cells, crowded), crowded))
    for search, members in rounds:
        found: dict[int, list[tuple]] = {g: [] for g in members}
        open_ = set(members)
        for i in range(k):
            tops = search.pick({g: [p[3] for p in found[g]] for g in open_})
            for g in list(open_):
                if g not in tops:
                    open_.remove(g)
                elif z is not None and (left := max(tops[g][0] - (k - i) * most[g], leftover[g].after(
                        [p[3] for p in found[g]], members[g].cover_r, k - i, z) if i else 0.0)) > z:
                    result[g] = [], left
                    open_.remove(g)
                else:
                    found[g].append(tops[g])
            if not open_:
                break
        search.close()
        left = cells.left(members, {g: [p[3] for p in found[g]] for g in open_}) if open_ else {}
        for g in members.keys() - result.keys():
            rest = [p[0] for p in found[g][1:]] + [left.get(g, 0)]
            result[g] = [(o, f, score, r) for (_, score, o, f), r in zip(found[g], rest)], rest[-1]
    return result


def collapse_weighted(points: DataFrame) -> DataFrame:
    """Merge equal positions of a group (-0.0 equals 0.0): smallest ``ord`` and the summed weight.

    Equal positions score and cover alike, and the smallest order key wins their ties, so
    the solver's picks are unchanged.
    """
    return points.groupBy("_group", F.transform("features", lambda v: v + F.lit(0.0)).alias("features")).agg(
        F.min("ord").alias("ord"), F.sum("weight").cast("long").alias("weight"))


def persist_sized(positions: DataFrame) -> DataFrame:
    """Persist in partitions of about ``ROWS_PER_PARTITION`` rows."""
    return positions.repartition(max(1, -(-positions.count() // ROWS_PER_PARTITION))).persist()


def weights_and_scales(positions: DataFrame, dim: int) -> tuple[dict[int, int], dict[int, float]]:
    """Each group's weight, and the largest absolute value of its first two coordinates."""
    largest = F.array_max(F.transform(F.slice("features", 1, min(dim, 2)), F.abs))
    rows = positions.groupBy("_group").agg(F.sum("weight").alias("w"), F.max(largest).alias("scale")).collect()
    return {r["_group"]: r.w for r in rows}, {r["_group"]: r.scale for r in rows}


def first_radii(points: DataFrame, m: int) -> dict[int, float]:
    """Half the smallest distance among the first ``m`` points of each group, by ``ord``."""
    first = top_k_per_group(points.select("_group", "ord", "features"), ["_group"], [F.asc("ord")], m, ["ord"])

    def closest(table: pa.Table) -> pa.Table:
        X = np.array(table["features"].to_pylist(), dtype=float)
        return pa.table({"_group": table["_group"][:1], "radius": [kernels.min_pair_half(X)]})

    return {r["_group"]: r.radius for r in first.groupBy("_group").applyInArrow(
        closest, "_group int, radius double").collect()}


def solve_groups(points: DataFrame, k: int, z: float, alpha: float, dim: int) -> dict[int, tuple]:
    """(initial guess, final guess, number of guesses, picks) of every group in ``points``.

    ``points``: ``_group, ord, features, weight``. In each step all unsolved groups try their next radius.
    """
    m = k + int(z) + 1
    initial = first_radii(points, m)
    positions = persist_sized(collapse_weighted(points))
    totals, scales = weights_and_scales(positions, dim)
    cells = Cells(positions, dim)
    radius, solved, step = dict(initial), {}, 0
    try:
        while radius:
            step += 1
            tried = cover_groups(positions, cells, totals, {
                g: Guess((1 + 2 * alpha) * r, (3 + 4 * alpha) * r, scales[g]) for g, r in radius.items()}, k, dim, z)
            for g, (picks, left) in tried.items():
                if left <= z:
                    solved[g] = initial[g], radius.pop(g), step, picks
            still = {g: (True,) for g, r in radius.items() if r == 0}
            spread = first_radii(with_values(positions, "_still boolean", still), m) if still else {}
            if 0 in spread.values():
                raise ValueError("no radius covers the points")
            radius = {g: spread.get(g, 2 * r) for g, r in radius.items()}
    finally:
        positions.unpersist()
    return solved
