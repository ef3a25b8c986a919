"""Choose sites that cover the most weight, by lazy greedy search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.solver import CellRound, Cells, Guess

#: Cells of candidates that are weighed again, or split, at once.
RESCORED = 4_096


def greedy_sites(candidates: DataFrame, points: DataFrame, k: int, radius: float, dim: int) -> list[tuple]:
    """Up to ``k`` picks ``(ord, coordinates, gained, left)``, each covering the most weight not covered so far.

    ``candidates`` hold ``ord, features``, ``points`` ``features, weight``; a site covers what lies within
    ``radius``. Ties go to the smaller ``ord``; the search ends when all weight is covered or no candidate
    covers any. Candidates are weighed by cells, and singly only where a cell could hold the best. As a score
    can only fall while others are picked, old scores are upper bounds for all later picks.
    """
    group = F.lit(0).alias("_group")
    search = CellRound(Cells(candidates.select(group, "ord", "features", F.lit(0).alias("weight")), dim),
                       {0: Guess(radius, radius, 0.0)},
                       Cells(points.select(group, F.lit(0).alias("ord"), "features", "weight"), dim))
    search.AT_ONCE = RESCORED
    picks: list[tuple] = []
    while len(picks) < k:
        left, gained, ord_, site = search.pick({0: [p[1] for p in picks]}).get(0, (0, 0, None, None))
        if not gained:
            break
        picks.append((ord_, site, gained, left - gained))
    return picks
