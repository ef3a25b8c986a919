"""Points packed into cells: one row holds many points that lie close together.

A pass over packed points rules out or counts whole cells, and parts of cells, by their bounds, and
compares single points only where these leave it open. Distances are summed as in ``kernels``; as rounding
keeps order, a point is never nearer or farther than the bounds of its cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.sources.tables import stored

#: Rows per partition while points are packed.
ROWS_PER_PARTITION = 100_000
#: Points of the smallest part of a cell that has bounds of its own.
PART = 32

PACKED = "_group int, cell long, ords binary, weights binary, points binary"


def _interleaved(x: Column, y: Column) -> Column:
    """A number whose bits alternate between two numbers below 2 ** 31, so that near pairs mostly stay near."""
    def spread(c: Column) -> Column:
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                            (2, 0x3333333333333333), (1, 0x5555555555555555)):
            c = c.bitwiseOR(F.shiftleft(c, shift)).bitwiseAND(F.lit(mask))
        return c
    return spread(x).bitwiseOR(F.shiftleft(spread(y), 1))


def nested_order(X: np.ndarray) -> np.ndarray:
    """An order in which every aligned run of ``PART`` points, or a power of two times as many, lies close together."""
    order = np.arange(len(X))
    todo = [(0, len(X))]
    while todo:
        a, b = todo.pop()
        if b - a <= PART:
            continue
        half = PART
        while 2 * half < b - a:
            half *= 2
        own = X[order[a:b]]
        widest = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
        order[a:b] = order[a:b][np.argpartition(own[:, widest], half)]
        todo += [(a, a + half), (a + half, b)]
    return order


def packed(positions: DataFrame, dim: int, cells: int) -> DataFrame:
    """Pack ``_group, ord, features, weight`` into about ``cells`` rows, at most twice as many; written once."""
    first = [F.get("features", i) for i in range(min(dim, 2))]
    ends = positions.agg(F.count(F.lit(1)).alias("n"), *[f(c) for c in first for f in (F.min, F.max)]).first()
    size = PART
    while ends.n > size * cells:
        size *= 2
    places = [F.least(F.lit(2 ** 31 - 1), F.floor((c - F.lit(low)) / F.lit((high - low) or 1.0) * F.lit(2.0 ** 31))).cast("long")
              for c, low, high in zip(first, ends[1::2], ends[2::2])] if ends.n else []
    near = _interleaved(*places) if len(places) == 2 else places[0] if places else F.lit(0)
    parts = max(1, -(-ends.n // max(ROWS_PER_PARTITION, size)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        group, ords, weights = (np.concatenate([b[c].to_numpy() for b in held]) for c in ("_group", "ord", "weight"))
        X = np.concatenate([b["features"].flatten().to_numpy() for b in held]).reshape(-1, dim)
        rows, number = [], TaskContext.get().partitionId() << 32
        for g in np.unique(group):
            at = np.flatnonzero(group == g)
            at = at[nested_order(X[at])]
            for start in range(0, len(at), size):
                own = at[start:start + size]
                rows.append((int(g), number + len(rows), ords[own].tobytes(), weights[own].tobytes(), X[own].tobytes()))
        yield pa.record_batch([pa.array(v, t) for v, t in zip(zip(*rows), (
            pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))], names=["_group", "cell", "ords", "weights", "points"])

    return stored(positions.select("_group", F.col("ord").cast("long").alias("ord"), "features", F.col("weight").cast("long").alias("weight"))
                  .repartitionByRange(parts, "_group", near, "ord").mapInArrow(pack, PACKED))


def unpacked(batches: Iterator[pa.RecordBatch], dim: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(group, cell, order keys, weights, coordinates) of every packed row."""
    for batch in batches:
        for g, cell, ords, weights, points in zip(batch["_group"].to_pylist(), batch["cell"].to_pylist(),
                                                  batch["ords"], batch["weights"], batch["points"]):
            yield (g, cell, np.frombuffer(ords.as_buffer(), np.int64), np.frombuffer(weights.as_buffer(), np.int64),
                   np.frombuffer(points.as_buffer(), np.float64).reshape(-1, dim))


def nearest_and_farthest(low: np.ndarray, high: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the distance from ``at`` to any point between ``low`` and ``high``; coordinates lie on the last axis."""
    near = far = 0.0
    for j in range(low.shape[-1]):
        below, above = low[..., j] - at[..., j], at[..., j] - high[..., j]
        gap = np.maximum(np.maximum(below, above), 0.0)
        span = np.maximum(-below, -above)
        near, far = near + gap * gap, far + span * span
    return np.sqrt(near), np.sqrt(far)


def weight_within(X: np.ndarray, weights: np.ndarray, centers: np.ndarray, radius: np.ndarray, pairs: int) -> np.ndarray:
    """Weight of the points ``X``, in nested order, within each center's radius; ``pairs`` are compared at once."""
    total = np.zeros(len(centers), np.int64)
    near, far = nearest_and_farthest(X.min(axis=0), X.max(axis=0), centers)
    total[far <= radius] = weights.sum()
    edge = np.flatnonzero((near <= radius) & (far > radius))
    if not len(edge):
        return total
    # Parts of equal size; the last is filled up with copies of its last point that weigh nothing.
    n = -(-len(X) // PART)
    fill = n * PART - len(X)
    P = np.concatenate([X, np.repeat(X[-1:], fill, axis=0)]).reshape(n, PART, -1)
    W = np.concatenate([weights, np.zeros(fill, np.int64)]).reshape(n, PART)
    low, high, sums = P.min(axis=1), P.max(axis=1), W.sum(axis=1)
    step = max(1, pairs // (n * PART))
    for some in (edge[i:i + step] for i in range(0, len(edge), step)):
        near, far = nearest_and_farthest(low[None], high[None], centers[some][:, None])
        r = radius[some][:, None]
        total[some] += (far <= r) @ sums
        q, part = np.nonzero((near <= r) & (far > r))
        acc = 0.0
        for j in range(X.shape[1]):
            diff = P[part, :, j] - centers[some[q], j][:, None]
            acc = acc + diff * diff
        inside = np.where(np.sqrt(acc) <= radius[some[q]][:, None], W[part], 0).sum(axis=1) if len(q) else np.zeros(0, np.int64)
        np.add.at(total, some[q], inside)
    return total
