"""NumPy kernels for one group of points, run inside grouped Arrow tasks.

Points arrive as an (n, d) array sorted by their order key, so index order is the tie
order. Distances accumulate squared differences one dimension at a time, left to right,
like the Spark expressions, so both paths pick the same points.
"""

from __future__ import annotations

import numpy as np


def dist_to(X: np.ndarray, p: np.ndarray) -> np.ndarray:
    acc = np.zeros(X.shape[0])
    for j in range(X.shape[1]):
        diff = X[:, j] - p[j]
        acc = acc + diff * diff
    return np.sqrt(acc)


def pairwise(X: np.ndarray) -> np.ndarray:
    n = X.shape[0]
    acc = np.zeros((n, n))
    for j in range(X.shape[1]):
        diff = X[:, j][:, None] - X[:, j][None, :]
        acc = acc + diff * diff
    return np.sqrt(acc)


def farthest_first(X: np.ndarray, m: int):
    """Farthest-first traversal: first index 0, then the farthest (first on ties).

    Stops after ``m`` picks or when the farthest distance is 0. Returns the picks, the
    radius before each pick (nan for the first), the final radius and each point's nearest
    pick (earlier pick on ties).
    """
    n = X.shape[0]
    if n == 0 or m <= 0:
        return [], [], 0.0, np.zeros(n, dtype=np.int64)
    picks = [0]
    before = [np.nan]
    mind = dist_to(X, X[0])
    nearest = np.zeros(n, dtype=np.int64)
    while len(picks) < m:
        j = int(np.argmax(mind))
        if not mind[j] > 0:
            break
        before.append(float(mind[j]))
        picks.append(j)
        d = dist_to(X, X[j])
        closer = d < mind
        nearest[closer] = len(picks) - 1
        mind = np.minimum(mind, d)
    return picks, before, float(mind.max()), nearest


def min_pair_half(X: np.ndarray) -> float:
    """Half the smallest distance between two rows; 0 with fewer than two rows."""
    if X.shape[0] < 2:
        return 0.0
    D = pairwise(X)
    iu = np.triu_indices(X.shape[0], 1)
    return float(D[iu].min()) / 2


def first_distinct(X: np.ndarray, m: int) -> np.ndarray:
    """Indices of the first ``m`` rows at positions not seen earlier (-0.0 equals 0.0)."""
    seen = set()
    keep = []
    for i, row in enumerate(X + 0.0):
        key = row.tobytes()
        if key in seen:
            continue
        seen.add(key)
        keep.append(i)
        if len(keep) == m:
            break
    return np.asarray(keep, dtype=np.int64)


def ball_matrix(X: np.ndarray, radius: float, chunk: int = 1024) -> np.ndarray:
    """Boolean (n, n) matrix of ``dist <= radius``, built in row chunks (n^2 bytes)."""
    n = X.shape[0]
    out = np.empty((n, n), dtype=bool)
    for s in range(0, n, chunk):
        acc = np.zeros((min(chunk, n - s), n))
        for j in range(X.shape[1]):
            diff = X[s:s + chunk, j][:, None] - X[:, j][None, :]
            acc = acc + diff * diff
        out[s:s + chunk] = np.sqrt(acc) <= radius
    return out


def _scores(ball: np.ndarray, wu: np.ndarray, chunk: int = 1024) -> np.ndarray:
    out = np.empty(ball.shape[0])
    for s in range(0, ball.shape[0], chunk):
        out[s:s + chunk] = ball[s:s + chunk].astype(np.float64) @ wu
    return out


def greedy_cover(X: np.ndarray, w: np.ndarray, k: int, score_radius: float, cover_radius: float):
    """One radius guess: up to ``k`` picks by uncovered weight within ``score_radius``.

    Every point is a candidate, covered or not; the first highest score wins. Each pick
    covers everything within ``cover_radius``. Returns (picks, scores, uncovered after each
    pick, uncovered weight left).
    """
    n = X.shape[0]
    unc = np.ones(n, dtype=bool)
    ball = ball_matrix(X, score_radius)
    picks, scores, left = [], [], []
    while len(picks) < k and float((w * unc).sum()) > 0:
        score = _scores(ball, w * unc)
        j = int(np.argmax(score))
        picks.append(j)
        scores.append(float(score[j]))
        unc &= ~(dist_to(X, X[j]) <= cover_radius)
        left.append(float(w[unc].sum()))
    return picks, scores, left, float(w[unc].sum())


def kcenter_outliers(X: np.ndarray, w: np.ndarray, k: int, z: float, alpha: float):
    """Weighted k-center with outliers by radius doubling.

    Returns (initial_guess, final_guess, n_guesses, picks, scores, uncovered_after).
    """
    m = k + int(z) + 1
    taken = min(m, X.shape[0])
    r = min_pair_half(X[:taken])
    initial = r
    guesses = 1
    while True:
        picks, scores, left, rest = greedy_cover(X, w, k, (1 + 2 * alpha) * r, (3 + 4 * alpha) * r)
        if rest <= z:
            return initial, r, guesses, picks, scores, left
        if r == 0:
            r = min_pair_half(X[first_distinct(X, m)])
            if r == 0:
                raise ValueError("no radius covers the points")
        else:
            r = r * 2
        guesses += 1


def _cell_keys(X: np.ndarray, side: float, g: int) -> np.ndarray:
    cells = np.floor(X[:, :g] / side).astype(np.int64)
    if g == 1:
        return cells[:, 0]
    return cells[:, 0] * np.int64(1 << 31) + cells[:, 1]


def best_in_group(X: np.ndarray, w: np.ndarray, ords: np.ndarray, core: np.ndarray, uncovered: np.ndarray,
                  score_r: float, side: float, offsets: list[tuple[int, ...]]):
    """Exact best candidate among the ``core`` rows of one group: the highest uncovered weight
    within ``score_r`` (smallest ``ord`` on ties), or None when no candidate scores.

    The group holds every point within ``score_r`` of its core rows. Points sit in cells of
    side ``side``; a cell's uncovered weight over ``offsets`` bounds its candidates' scores,
    and cells are scored exactly in decreasing bound until the bound drops below the best.
    """
    g = len(offsets[0])
    keys = _cell_keys(X, side, g)
    order = np.argsort(keys, kind="stable")
    skeys = keys[order]
    ukeys, starts = np.unique(skeys, return_index=True)
    ends = np.append(starts[1:], len(skeys))
    wu = np.where(uncovered, w, 0.0)
    cell_w = np.add.reduceat(wu[order], starts) if len(starts) else np.zeros(0)

    def shift(key, off):
        if g == 1:
            return key + off[0]
        return key + np.int64(off[0]) * np.int64(1 << 31) + np.int64(off[1])

    cand_keys = np.unique(keys[core])
    ub = np.zeros(len(cand_keys))
    for off in offsets:
        target = shift(cand_keys, off)
        pos = np.searchsorted(ukeys, target)
        pos_c = np.minimum(pos, len(ukeys) - 1)
        hit = ukeys[pos_c] == target
        ub += np.where(hit, cell_w[pos_c], 0.0)
    best = None
    for ci in np.argsort(-ub, kind="stable"):
        if best is not None and ub[ci] < best[0]:
            break
        if ub[ci] <= 0:
            break
        key = cand_keys[ci]
        i0 = np.searchsorted(ukeys, key)
        members = order[starts[i0]:ends[i0]]
        cands = members[core[members]]
        nb = []
        for off in offsets:
            t = shift(np.int64(key), off)
            j = np.searchsorted(ukeys, t)
            if j < len(ukeys) and ukeys[j] == t:
                nb.append(order[starts[j]:ends[j]])
        nb = np.concatenate(nb)
        nb = nb[uncovered[nb]]
        if len(nb) == 0:
            continue
        acc = np.zeros((len(cands), len(nb)))
        for d in range(X.shape[1]):
            diff = X[cands, d][:, None] - X[nb, d][None, :]
            acc = acc + diff * diff
        scores = ((np.sqrt(acc) <= score_r) * w[nb][None, :]).sum(axis=1)
        top = scores.max()
        if top <= 0:
            continue
        winner = cands[scores == top]
        idx = winner[np.argmin(ords[winner])]
        o = int(ords[idx])
        if best is None or (top, -o) > (best[0], -best[1]):
            best = (float(top), o, X[idx])
    return best
