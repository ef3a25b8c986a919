"""Point preparation jobs: parsing raw point lines, validating vectors, blocks, duplicates,
the solver's starting radius and pickup density."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import geometry as geo
from lodestar.operators.kcenter import fallback_radius, starting_radius
from lodestar.plans.hubs import pickup_points
from lodestar.sources import text
from lodestar.sources.tables import read_table


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid raw point lines as vectors, each file with its own dimension."""
    return text.read_points(read_table(spark, data_dir, "point_text"))


def point_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw point lines that fail parsing, with the first reason."""
    return text.point_line_quarantine(read_table(spark, data_dir, "point_text"))


def validate_detector_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and reason for every detector event's 7-feature vector."""
    return text.validate_vectors(read_table(spark, data_dir, "detector_events"), 7)


VALIDATE_EVENTS_SQL = """
SELECT event_id, run_no, reason IS NULL AS valid, reason FROM (
  SELECT event_id, run_no, CASE
    WHEN features IS NULL THEN 'null_vector'
    WHEN len(features) <> 7 THEN 'wrong_dimension'
    WHEN list_count(features) <> len(features) THEN 'null_element'
    WHEN len(list_filter(features, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'not_finite'
  END AS reason FROM detector_events)
"""


def split_blocks(spark: SparkSession, data_dir: str, blocks: int = 16) -> DataFrame:
    """Block of every valid pickup: point_id mod L."""
    p = pickup_points(spark, data_dir)
    return p.select("point_id", F.pmod(F.col("point_id"), F.lit(blocks)).cast("int").alias("block"))


SPLIT_BLOCKS_SQL = """
SELECT point_id, CAST(point_id % 16 AS INT) AS block FROM pickups WHERE lat IS NOT NULL AND lon IS NOT NULL
"""


def collapse_positions(points: DataFrame, coord_cols=("lat", "lon")) -> DataFrame:
    """Merge points at equal coordinates (-0.0 equals 0.0): smallest id and the count."""
    return points.groupBy(*coord_cols).agg(F.min("point_id").alias("point_id"),
                                           F.count(F.lit(1)).cast("long").alias("weight"))


def collapse_duplicate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups at identical positions merged into weighted points."""
    return collapse_positions(pickup_points(spark, data_dir)).select("point_id", "lat", "lon", "weight")


COLLAPSE_SQL = """
SELECT min(point_id) AS point_id, lat + 0.0 AS lat, lon + 0.0 AS lon, count(*) AS weight FROM pickups
WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY lat + 0.0, lon + 0.0
"""


def initial_radius(spark: SparkSession, data_dir: str, k: int = 10, z: int = 20) -> DataFrame:
    """The solver's starting radius over the first k+z+1 pickups, and its distinct-position fallback."""
    p = pickup_points(spark, data_dir).select(F.col("point_id").alias("ord"), "features")
    m, r0 = starting_radius(p, k + z + 1, 2)
    rd = fallback_radius(p, k + z + 1, 2)
    return spark.createDataFrame([(m, r0, rd)], "m bigint, initial_radius double, distinct_radius double")


def pickup_density(spark: SparkSession, data_dir: str, radius: float = 0.001) -> DataFrame:
    """Pickups within ``radius`` of every pickup, and pickups at its exact position.

    Equal positions are merged into weights first, so a crowded spot joins once; the range
    self-join runs on grid cells.
    """
    pts = pickup_points(spark, data_dir)
    pos = geo.with_features(collapse_positions(pts), ["lat", "lon"]).select("lat", "lon", "weight", "features")
    pairs = geo.grid_pairs(pos.select("lat", "lon", "features"), pos.select("weight", "features"), radius, 2)
    dens = pairs.groupBy(F.col("l_lat").alias("lat"), F.col("l_lon").alias("lon")).agg(
        F.sum("r_weight").cast("long").alias("neighbours"))
    with_w = pos.select("lat", "lon", "weight").join(dens, ["lat", "lon"])
    return pts.join(with_w, ["lat", "lon"]).select(
        "point_id", "neighbours", F.col("weight").alias("same_position"))


PICKUP_DENSITY_SQL = """
WITH p AS (SELECT point_id, lat, lon FROM pickups WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT a.point_id,
       count(*) FILTER (WHERE sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) <= 0.001) AS neighbours,
       count(*) FILTER (WHERE a.lat = b.lat AND a.lon = b.lon) AS same_position
FROM p a JOIN p b ON abs(a.lat - b.lat) <= 0.001 AND abs(a.lon - b.lon) <= 0.001
GROUP BY a.point_id
"""
