"""Two-round k-center with outliers on a whole distance matrix, to compare the jobs with."""

from __future__ import annotations

import numpy as np


def pairwise(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):
        total += np.subtract.outer(a[:, i], b[:, i]) ** 2
    return np.sqrt(total)


def coreset(points: np.ndarray, blocks: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Rows of the picks by block and pick, their weights, and the largest distance to a pick of the own block."""
    rows, weights, radius = [], [], 0.0
    for block in np.unique(blocks):
        own = np.flatnonzero(blocks == block)
        dist = pairwise(points[own], points[own])
        picks = [0]
        while len(picks) < m and (near := dist[picks].min(axis=0)).max() > 0:
            picks.append(int(near.argmax()))
        rows += own[picks].tolist()
        weights += np.bincount(dist[picks].argmin(axis=0), minlength=len(picks)).tolist()
        radius = max(radius, dist[picks].min(axis=0).max())
    return np.array(rows), np.array(weights), radius


def solve(points: np.ndarray, weights: np.ndarray, k: int, z: int, alpha: float) -> tuple[list[int], float]:
    """Positions of the centers in ``points`` and the final radius; the first points are all different."""
    dist = pairwise(points, points)
    first = dist[:k + z + 1, :k + z + 1]
    radius = first[np.triu_indices(len(first), 1)].min() / 2
    assert radius > 0
    while True:
        free, picks = weights.copy(), []
        while len(picks) < k and free.any():
            picks.append(int(((dist <= (1 + 2 * alpha) * radius) @ free).argmax()))
            free = np.where(dist[picks[-1]] <= (3 + 4 * alpha) * radius, 0, free)
        if free.sum() <= z:
            return picks, radius
        radius *= 2


def exceeded_by(distances: np.ndarray, z: int) -> float:
    """The largest distance but ``z``."""
    return float(np.sort(distances)[-z - 1]) if len(distances) > z else 0.0
