"""Centers of the first month's trips, and how well they still fit later months."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import geometry as geo
from lodestar.operators.kcenter import kcenter_outliers_coreset
from lodestar.plans.trips import clean_pickups
from lodestar.sources.tables import store_path, stored
from lodestar.streaming.tables import VersionedTable, complete_versions

SCORE = "month date, trips bigint, objective double, beyond bigint, share double"


class CenterDrift:
    """A stored model of the first month, and the scores of every month against it.

    ``models/{name}`` holds the centers and their objective, named for the rows of the first month; only if these
    change, or an earlier month turns up, is there a new model. ``scores`` keeps each month's row together with
    the model and a digest of the trips it was computed from, so that new months and those that late trips
    reached are scored, and no others.
    """

    def __init__(self, spark: SparkSession, root: str, k: int = 10, z: int = 10, blocks: int = 4):
        self.spark, self.root, self.k, self.z, self.blocks = spark, root.rstrip("/"), k, z, blocks
        self.models = f"{self.root}/models"
        self.scores = VersionedTable(spark, f"{self.root}/scores", ["month"])

    def model(self, trips: DataFrame, name: str) -> DataFrame:
        """``center_id, features, objective`` of the model ``name``, solved on ``trips`` if there is none yet."""
        table = VersionedTable(self.spark, f"{self.models}/{name}", ["center_id"])
        if table.current() is None:
            placed = trips.select(F.col("point_id").alias("ord"), "features", F.pmod("point_id", F.lit(self.blocks)).cast("int").alias("block"))
            centers = stored(kcenter_outliers_coreset(placed, self.k, self.z, 2, alpha=0.0).select(
                F.col("center_rank").cast("long").alias("center_id"), "features"))
            objective = geo.kcenter_objective(trips, centers, self.z, 2).select("objective")
            table.upsert(centers.crossJoin(objective), 1)
        return table.current()

    def update(self, trips: DataFrame) -> list:
        """Score the months of ``trips`` (``point_id, lat, lon, pickup_ts``) that are new or changed; returns these months."""
        dated = geo.with_features(trips, ["lat", "lon"]).withColumn("month", F.trunc("pickup_ts", "month"))
        row = F.xxhash64("point_id", "lat", "lon").cast("decimal(38,0)")
        # One row per calendar month.
        months = dated.groupBy("month").agg(F.count(F.lit(1)).alias("trips"), F.sum(row).cast("string").alias("digest")).orderBy("month").collect()
        if not months:
            return []
        first = months[0]
        name = f"{first.month}-{hashlib.sha256(repr(tuple(first)).encode()).hexdigest()[:16]}"
        model = self.model(dated.where(F.col("month") == F.lit(first.month)), name)
        known = self.scores.current()
        done = set() if known is None else {(r.month, r.trips, r.digest) for r in known.where(F.col("model") == name).collect()}
        changed = [r for r in months if tuple(r) not in done]
        if changed:
            base = model.first().objective
            near = stored(geo.nearest_center(dated.where(F.col("month").isin([r.month for r in changed])), model, 2).select("month", "point_id", "dist"))
            beyond = near.groupBy("month").agg(F.count_if(F.col("dist") > base).alias("beyond"))
            states = self.spark.createDataFrame([(r.month, r.digest) for r in changed], "month date, digest string")
            scored = geo.grouped_order_statistic(near, ["month"], self.z, ["point_id"]).join(beyond, "month").join(states, "month")
            self.scores.upsert(scored.select(
                "month", F.col("n").alias("trips"), "objective", "beyond", (F.col("beyond") / F.col("n")).alias("share"), "digest",
                F.lit(name).alias("model")), max(complete_versions(self.spark, self.scores.root), default=0) + 1)
        return [r.month for r in changed]

    def report(self) -> DataFrame:
        """The current row of every month."""
        known = self.scores.current()
        return self.spark.createDataFrame([], SCORE) if known is None else known.drop("digest", "model")


def monthly_center_drift(spark: SparkSession, data_dir: str, k: int = 10, z: int = 10, blocks: int = 4,
                         store_dir: str | None = None) -> DataFrame:
    """Per month: its trips, their objective against the first month's centers, and how many lie beyond that month's own."""
    drift = CenterDrift(spark, store_dir or store_path(spark, "monthly_center_drift", data_dir, k, z, blocks), k, z, blocks)
    drift.update(clean_pickups(spark, data_dir))
    return drift.report()
