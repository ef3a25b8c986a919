"""Ranking without single-partition windows.

``top_k`` keeps a bounded result; ``top_k_per_group`` ranks inside groups in two stages so a
hot group is split over salt buckets first; ``with_position`` numbers a whole table in sort
order through range partitioning and per-partition offsets; ``running`` adds running totals likewise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import checkpoint_dir
from lodestar.sources.tables import stored

SALT_BUCKETS = 64


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank; planned as TakeOrderedAndProject."""
    if k < 0:
        raise ValueError("k must be >= 0")
    limited = df.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    salt_key: Sequence[str | Column], rank_col: str = "rank",
                    buckets: int = SALT_BUCKETS) -> DataFrame:
    """The first ``k`` rows of every group in ``order`` (which must be a total order).

    Stage one ranks inside (group, salt) buckets, where the salt hashes ``salt_key``, so one
    group holding most rows is spread over ``buckets`` tasks; stage two ranks the at most
    ``buckets * k`` survivors of each group.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    salt = F.pmod(F.xxhash64(*_cols(salt_key)), F.lit(buckets))
    staged = df.withColumn("_salt", salt)
    first = staged.withColumn(
        "_r1", F.row_number().over(Window.partitionBy(*group_cols, "_salt").orderBy(*order))
    ).where(F.col("_r1") <= k)
    second = first.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)).cast("int")
    ).where(F.col(rank_col) <= k)
    return second.drop("_salt", "_r1")


def with_position(df: DataFrame, order_cols: Sequence[str], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add a 1-based position (long) in ascending ``order_cols`` (a unique key) to every row.

    Rows are range-partitioned and sorted within partitions; each partition's offset is the
    row count of the partitions before it. The numbered table is checkpointed so both uses
    see one materialization.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order_cols)
               .sortWithinPartitions(*order_cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    # One row per partition: bounded by the partition count.
    offsets = counts.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    numbered = ordered.join(F.broadcast(offsets.select("_pid", "_m0", "_off")), "_pid")
    return numbered.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("long")) \
        .drop("_pid", "_mid", "_m0", "_off")


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str], totals: dict[str, tuple[str, Column]],
            before: bool = False) -> DataFrame:
    """Add running totals over the rows of each key in ascending ``order``, unique within the key.

    ``totals`` maps a new column to ``("sum", column)`` or ``("max", column)``; with ``before`` a row's own
    value is left out. Rows are range-partitioned by key and order, so a key with very many rows is dealt over
    several partitions, each of which takes over what the earlier ones add up to. Keys aren't null.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kinds = {"sum": F.sum, "max": F.max}
    placed = stored(df.repartitionByRange(n, *keys, *order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(*keys, "_part").agg(*[kinds[kind](c).alias(f"_{name}") for name, (kind, c) in totals.items()])
    # At most one key of a partition began in an earlier one, so there are no more rows than partitions.
    taken = parts.select(*keys, "_part", F.count(F.lit(1)).over(earlier).alias("_parts"), *[
        kinds[kind](f"_{name}").over(earlier).alias(f"_{name}") for name, (kind, _) in totals.items()]).where("_parts > 0")
    within = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    found = placed.select("*", *[kinds[kind](c).over(within).alias(name) for name, (kind, c) in totals.items()]).join(
        F.broadcast(taken), [*keys, "_part"], "left")

    def whole(name: str, kind: str) -> Column:
        if kind == "max":
            return F.greatest(name, f"_{name}")
        return F.coalesce(name, F.lit(0)) + F.coalesce(f"_{name}", F.lit(0))

    return found.select(*df.columns, *[whole(name, kind).alias(name) for name, (kind, _) in totals.items()])
