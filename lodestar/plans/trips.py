"""Clean trips from reported pickups, and sites for new hubs where trips are out of reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import geometry as geo
from lodestar.operators.coverage import greedy_sites
from lodestar.sources.tables import read_table, result_table


def hub_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    hubs = read_table(spark, data_dir, "hubs").select(F.col("hub_id").alias("center_id"), "lat", "lon")
    return geo.with_features(hubs, ["lat", "lon"]).select("center_id", "features")


def judged_pickups(pickups: DataFrame, centers: DataFrame, reach: float) -> DataFrame:
    """Pickups with ``repaired``: false where the position is near a center, true where it is so with
    latitude and longitude swapped (which then are), null for bad fixes."""
    columns = pickups.columns

    def near(df: DataFrame, names: list[str], flag: str) -> DataFrame:
        found = geo.nearest_center(geo.with_features(df, names), centers, 2, names)
        return found.withColumn(flag, F.coalesce(F.col("dist") <= reach, F.lit(False))).drop("features", "center_id", "dist")

    both = near(near(pickups, ["lat", "lon"], "_as_is"), ["lon", "lat"], "_swapped")
    repaired = F.when(F.col("_as_is"), F.lit(False)).when(F.col("_swapped"), F.lit(True))
    swap = {"lat": F.when(repaired, F.col("lon")).otherwise(F.col("lat")), "lon": F.when(repaired, F.col("lat")).otherwise(F.col("lon"))}
    return both.select(*[swap.get(c, F.col(c)).alias(c) for c in columns], repaired.alias("repaired"))


def clean_pickups(spark: SparkSession, data_dir: str, reach: float = 0.5, out_dir: str | None = None) -> DataFrame:
    """One row per trip: pickups near a hub, swapped coordinates repaired and repeated reports merged.

    Reports of one trip agree in position and time; the one with the smallest id stands for them. Pickups
    that are near no hub either way go to the table ``bad_fixes``, the trips to ``trips``.
    """
    pickups = read_table(spark, data_dir, "pickups")
    judged = judged_pickups(pickups.select("point_id", "lat", "lon", "pickup_ts", "base"), hub_centers(spark, data_dir), reach)
    result_table(judged.where("repaired is null").drop("repaired"), "bad_fixes", out_dir)
    trips = judged.where("repaired is not null").groupBy("lat", "lon", "pickup_ts").agg(
        F.min(F.struct("point_id", "base", "repaired")).alias("first"), F.count(F.lit(1)).alias("reports"))
    return result_table(trips.select("first.point_id", "lat", "lon", "pickup_ts", "first.base", "first.repaired", "reports"), "trips", out_dir)


CLEAN_PICKUPS_SQL = """
WITH near AS (
  SELECT p.*,
         (SELECT bool_or(sqrt((p.lat - h.lat) * (p.lat - h.lat) + (p.lon - h.lon) * (p.lon - h.lon)) <= 0.5) FROM hubs h) AS as_is,
         (SELECT bool_or(sqrt((p.lon - h.lat) * (p.lon - h.lat) + (p.lat - h.lon) * (p.lat - h.lon)) <= 0.5) FROM hubs h) AS swapped
  FROM pickups p WHERE NOT isnan(p.lat) AND NOT isnan(p.lon)
), placed AS (
  SELECT point_id, CASE WHEN as_is THEN lat ELSE lon END AS lat, CASE WHEN as_is THEN lon ELSE lat END AS lon,
         pickup_ts, base, NOT as_is AS repaired
  FROM near WHERE as_is OR swapped
)
SELECT min(point_id) AS point_id, lat, lon, pickup_ts, arg_min(base, point_id) AS base, arg_min(repaired, point_id) AS repaired,
       count(*) AS reports
FROM placed GROUP BY lat, lon, pickup_ts
"""


def new_hub_sites(spark: SparkSession, data_dir: str, k: int = 5, radius: float = 0.030005) -> DataFrame:
    """Up to ``k`` trip positions that bring the most trips out of reach of all hubs within ``radius`` of a site."""
    centers = hub_centers(spark, data_dir)
    trips = clean_pickups(spark, data_dir).groupBy("lat", "lon").agg(F.min("point_id").alias("ord"), F.count(F.lit(1)).alias("weight"))
    positions = geo.with_features(trips, ["lat", "lon"])
    unserved = geo.uncovered_points(positions, centers, radius, 2)
    sites = [(i, ord_, *features, int(gained), int(left)) for i, (ord_, features, gained, left) in
             enumerate(greedy_sites(positions, unserved, k, radius, 2), 1)]
    found = spark.createDataFrame(sites, "site_rank int, point_id long, lat double, lon double, gained long, unserved_after long")
    near = geo.nearest_center(geo.with_features(found, ["lat", "lon"]), centers, 2)
    return near.select(*found.columns, F.col("center_id").alias("hub_id"), F.col("dist").alias("hub_dist"))
