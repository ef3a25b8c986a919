"""Parquet table access by name under a data folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.session import checkpoint_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def valid_pickups(pickups: DataFrame) -> DataFrame:
    """Pickups with both coordinates present; the only rows that are points."""
    return pickups.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def content_digest(df: DataFrame) -> str:
    """A short name for the rows of ``df`` in any order; it changes when rows are added, lost or edited.

    Stored results that carry it are only reused for the data they were computed from.
    """
    row = F.xxhash64(*df.columns).cast("decimal(38,0)")
    found = df.agg(F.count(F.lit(1)), F.sum(row), F.sum(row * F.pmod(row, F.lit(1009)))).first()
    return hashlib.sha256(repr(tuple(found)).encode()).hexdigest()[:16]


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    The written Parquet table cuts the lineage, survives lost executors, and lets later reads
    prune columns.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def result_table(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write a job's result as the table ``name`` and return it as read from there.

    The folder defaults to a new one for this run, below the checkpoint folder.
    """
    folder = (out_dir or f"{checkpoint_dir(df.sparkSession)}/results/{uuid.uuid4().hex}").rstrip("/")
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}.parquet")


def store_path(spark: SparkSession, name: str, *parts) -> str:
    """The folder, below the checkpoint folder, in which a job called with ``parts`` keeps its state."""
    digest = hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/lodestar/{name}/{digest}"
