"""Exact verification of candidate pairs by the Jaccard similarity of their shingle sets."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.tables import stored

#: A set (sorted unsigned hashes) sent to the group ``a, part`` in which it is compared with that of ``a``.
ROLE = "key long, a long, part int, shingles binary"
#: Sets compared with one leader in one group, and pairs of short texts verified at once.
GROUP_SETS, TASK_PAIRS = 100, 2_000


def packed(hashes: np.ndarray, size: int) -> bytes:
    """The leading ``size`` bytes of sorted 64-bit hashes, in order."""
    return (hashes >> np.uint64(64 - 8 * size)).astype(f"u{size}").tobytes()


def verified(pairs: DataFrame, sets_of: Callable[[DataFrame, int], DataFrame], percent: int,
             size: int = 8, unpack: Callable[[bytes], np.ndarray] | None = None,
             task_pairs: int = TASK_PAIRS) -> DataFrame:
    """Those of the distinct pairs ``a, b`` whose sets overlap by ``percent`` of their union or more.

    ``sets_of`` adds the sets, as hashes of ``size`` bytes, to rows of ``key, a, part``. Hashes of 2
    bytes make false matches but miss none: they cheaply rule out most of many doubtful pairs. With
    ``unpack``, sets travel in another form and are made where they are compared. Each ``a`` is compared
    with its partners in groups of bounded size, to each of which its own set is sent once. About
    ``task_pairs`` pairs are held in memory together: take fewer the larger the sets are.
    """
    pairs = stored(pairs)
    tasks = max(1, pairs.count() // task_pairs)
    groups = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / GROUP_SETS).alias("parts"))
    dealt = pairs.join(groups, "a").withColumn("part", F.pmod(F.col("b"), F.col("parts")).cast("int"))
    roles = dealt.select(F.col("b").alias("key"), "a", "part").union(
        dealt.select(F.col("a").alias("key"), "a", "part").distinct())

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        packed_sets = dict(zip(group["key"], group["shingles"]))
        sets = {k: unpack(s) if unpack else np.frombuffer(s, f"u{size}") for k, s in packed_sets.items()}
        links = []
        for a, b in set(zip(group["a"], group["key"])):
            if a != b and a in sets:
                x, y = sets[a], sets[b]
                both = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
                if 100 * both >= percent * (len(x) + len(y) - both):
                    links.append((a, b))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return stored(sets_of(roles, size).withColumn("task", F.pmod(F.xxhash64("a", "part"), F.lit(tasks)))
                  .groupBy("task").applyInPandas(compare, "a long, b long"))
