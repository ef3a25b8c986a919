"""A keyed table kept current by micro-batches, one complete version per batch.

Batch ``b`` writes version ``b`` from the latest earlier version plus its updated rows.
A replayed batch rewrites the same version, so upserts are idempotent; readers take the
latest complete version. Suits tables bounded by a catalog (products, hubs x hours).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[1:]))
    return sorted(out)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), list(keys)

    def path(self, version: int) -> str:
        return f"{self.root}/v{version:010d}"

    def current(self) -> DataFrame | None:
        versions = complete_versions(self.spark, self.root)
        return self.spark.read.parquet(self.path(versions[-1])) if versions else None

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        earlier = [v for v in complete_versions(self.spark, self.root) if v < batch_id]
        new = updates
        if earlier:
            prev = self.spark.read.parquet(self.path(earlier[-1]))
            new = prev.join(updates.select(*self.keys), self.keys, "left_anti").unionByName(updates)
        new.write.mode("overwrite").parquet(self.path(batch_id))
