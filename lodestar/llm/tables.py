"""Building blocks the corpus operators share: size-checked joins, running totals, stored steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.sources.tables import stored

#: White space as the corpus operators read it: the six ASCII characters, nothing of Unicode.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"

#: A side of a join is broadcast only below this many rows of a few numbers each (about 50 MB).
BROADCAST_ROWS = 1_000_000

#: Rows of one sorted range of a running total.
ROWS_PER_RANGE = 50_000

T = TypeVar("T")


def worker_copy(parameters: Broadcast, build: Callable[..., T]) -> T:
    """The object that ``build`` makes of the broadcast keyword arguments, once in each Python worker.

    It is kept beside the arguments, so that the worker's later tasks find it.
    """
    kept = parameters.value
    if "built" not in kept:
        kept["built"] = build(**kept)
    return kept["built"]


def slices(texts: Sequence[str | None], most: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of the texts with about ``most`` characters each, to bound a task's memory."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= most:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def runs(ordered: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each different value of a sorted array with the start and end of its run."""
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)])
    yield from zip(ordered[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ordered)])


def join_checked(left: DataFrame, right: DataFrame, on: Sequence[str], how: str,
                 limit: int = BROADCAST_ROWS) -> DataFrame:
    """Join with ``right`` (a stored table of narrow rows), broadcast only if it has few rows.

    Above ``limit`` rows both sides are shuffled, with the same result.
    """
    return left.join(F.broadcast(right) if right.count() <= limit else right, list(on), how)


def first_copies(rows: DataFrame, key: str) -> DataFrame:
    """``rows``, stored, with ``is_first`` true in exactly one row of each ``key``."""
    numbered = stored(rows.withColumn("_at", F.monotonically_increasing_id()))
    firsts = stored(numbered.groupBy(key).agg(F.min("_at").alias("_first")))
    return join_checked(numbered, firsts, [key], "inner").withColumn(
        "is_first", F.col("_at") == F.col("_first")).drop("_at", "_first")


def range_of(key: Column, ranges: int) -> Column:
    """The range, 0 to ``ranges - 1``, of a uniformly random 64-bit key; rises with the key."""
    return F.least(F.floor((key.cast("double") / 2.0 ** 64 + 0.5) * ranges), F.lit(ranges - 1))


def with_running_total(rows: DataFrame, group: str, key: str, value: str, name: str, n_rows: int,
                       per_group: DataFrame | None = None) -> DataFrame:
    """Add to every row the sum of ``value`` over the rows of its group that come before it.

    ``key`` is a uniformly random 64-bit number, so equal ranges of it hold about equally many
    rows: each group is range-partitioned by the key and sorted inside the ranges, and the totals
    of a group's earlier ranges are added. No task sees a whole group. ``group`` must not be null.
    ``per_group`` (``group`` and further columns) is attached on the way.
    """
    placed = rows.withColumn("_range", range_of(F.col(key), max(1, -(-n_rows // ROWS_PER_RANGE))))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(group, "_range").agg(F.sum(value).alias("_sum"))
               .select(group, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    if per_group is not None:
        offsets = offsets.join(per_group, group)
    inside = Window.partitionBy(group, "_range").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(offsets, [group, "_range"])
            .withColumn(name, F.col("_offset") + F.col("_inside"))
            .drop("_range", "_offset", "_inside"))
