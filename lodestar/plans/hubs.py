"""Pickup jobs against the fixed hub set: assignment, coverage, loads and objectives.

Pickups are points ``features = [lat, lon]`` with planar Euclidean distance in degrees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import geometry as geo
from lodestar.sources.tables import read_table, valid_pickups


def pickup_points(spark: SparkSession, data_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """Valid pickups as points: point_id, lat, lon, features, plus ``extra`` columns."""
    p = valid_pickups(read_table(spark, data_dir, "pickups")).select("point_id", "lat", "lon", *extra)
    return geo.with_features(p, ["lat", "lon"])


def hub_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hubs as centers: center_id = hub_id, features = [lat, lon]."""
    h = read_table(spark, data_dir, "hubs").select(F.col("hub_id").alias("center_id"), "lat", "lon")
    return geo.with_features(h, ["lat", "lon"])


DIST_SQL = "sqrt((p.lat - h.lat) * (p.lat - h.lat) + (p.lon - h.lon) * (p.lon - h.lon))"
NEAREST_SQL = f"""
SELECT point_id, lat, lon, pickup_ts, hub_id, dist FROM (
  SELECT p.point_id, p.lat, p.lon, p.pickup_ts, h.hub_id, {DIST_SQL} AS dist,
         row_number() OVER (PARTITION BY p.point_id ORDER BY {DIST_SQL}, h.hub_id) AS rn
  FROM pickups p, hubs h WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL)
WHERE rn = 1
"""


def _nearest(spark, data_dir, extra=()):
    near = geo.nearest_center(pickup_points(spark, data_dir, extra), hub_centers(spark, data_dir), 2,
                              coord_cols=("lat", "lon"))
    return near.withColumnRenamed("center_id", "hub_id")


def nearest_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest hub (smaller hub_id on ties) and its distance for every valid pickup."""
    return _nearest(spark, data_dir).select("point_id", "hub_id", "dist")


NEAREST_HUB_SQL = f"SELECT point_id, hub_id, dist FROM ({NEAREST_SQL})"


def pickup_hub_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from every valid pickup to every hub; the hub set is broadcast after a size check."""
    hubs = geo.checked_broadcast(hub_centers(spark, data_dir).select(
        F.col("center_id").alias("hub_id"), F.col("features").alias("_hf")))
    pairs = pickup_points(spark, data_dir).crossJoin(hubs)
    return pairs.select("point_id", "hub_id",
                        geo.euclidean(F.col("features"), F.col("_hf"), 2).alias("dist"))


PICKUP_HUB_DISTANCES_SQL = f"""
SELECT p.point_id, h.hub_id, {DIST_SQL} AS dist FROM pickups p, hubs h
WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL
"""


def hub_ball_join(spark: SparkSession, data_dir: str, radius: float = 0.005) -> DataFrame:
    """Every (hub, pickup) pair within ``radius`` (inclusive)."""
    pairs = geo.ball_join(hub_centers(spark, data_dir), pickup_points(spark, data_dir), radius, 2)
    return pairs.select(F.col("center_id").alias("hub_id"), "point_id", "dist")


HUB_BALLS_SQL = f"""
SELECT h.hub_id, p.point_id, {DIST_SQL} AS dist FROM pickups p, hubs h
WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL AND {DIST_SQL} <= 0.005
"""


def heaviest_hub_ball(spark: SparkSession, data_dir: str,
                      radii: Sequence[float] = (0.002, 0.005, 0.01, 0.02)) -> DataFrame:
    """For each radius, the hub whose inclusive ball holds the most pickups (smaller id on ties).

    One range join at the largest radius feeds one aggregation with a count per radius.
    """
    hubs = hub_centers(spark, data_dir)
    pairs = geo.ball_join(hubs, pickup_points(spark, data_dir), max(radii), 2)
    per_hub = pairs.groupBy("center_id").agg(*[
        F.count(F.when(F.col("dist") <= F.lit(float(r)), F.lit(1))).cast("long").alias(f"w{i}")
        for i, r in enumerate(radii)])
    every = hubs.select("center_id").join(per_hub, "center_id", "left")
    rows = F.explode(F.array(*[F.struct(F.lit(float(r)).alias("radius"),
                                        F.coalesce(F.col(f"w{i}"), F.lit(0)).cast("long").alias("weight"))
                               for i, r in enumerate(radii)]))
    long = every.select("center_id", rows.alias("r")).select("center_id", "r.radius", "r.weight")
    best = long.groupBy("radius").agg(F.min(F.struct((-F.col("weight")).alias("nw"), "center_id")).alias("b"))
    return best.select("radius", F.col("b.center_id").alias("hub_id"), (-F.col("b.nw")).cast("long").alias("weight"))


HEAVIEST_BALL_SQL = f"""
WITH r(radius) AS (VALUES (0.002::DOUBLE), (0.005::DOUBLE), (0.01::DOUBLE), (0.02::DOUBLE)),
w AS (SELECT r.radius, h.hub_id,
             (SELECT count(*) FROM pickups p WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL
                AND {DIST_SQL} <= r.radius) AS weight
      FROM r, hubs h)
SELECT radius, hub_id, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY radius ORDER BY weight DESC, hub_id) AS rn FROM w)
WHERE rn = 1
"""


def uncovered_pickups(spark: SparkSession, data_dir: str, radius: float = 0.03) -> DataFrame:
    """Pickups farther than ``radius`` from every hub, with their nearest distance."""
    return _nearest(spark, data_dir).where(F.col("dist") > F.lit(float(radius))).select(
        "point_id", "lat", "lon", "dist")


UNCOVERED_SQL = f"SELECT point_id, lat, lon, dist FROM ({NEAREST_SQL}) WHERE dist > 0.03"


def hub_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups nearest to each hub, zero for hubs nearest to none."""
    w = geo.center_weights(pickup_points(spark, data_dir), hub_centers(spark, data_dir), 2,
                           coord_cols=("lat", "lon"))
    return w.select(F.col("center_id").alias("hub_id"), "weight")


HUB_WEIGHTS_SQL = f"""
SELECT h.hub_id, count(n.point_id) AS weight FROM hubs h LEFT JOIN ({NEAREST_SQL}) n
ON n.hub_id = h.hub_id GROUP BY h.hub_id
"""


def hub_objective(spark: SparkSession, data_dir: str, zs: Sequence[int] = (0, 100, 1000)) -> DataFrame:
    """For each z, the (z+1)-th largest pickup-to-nearest-hub distance."""
    return geo.order_statistics(_nearest(spark, data_dir), zs)


HUB_OBJECTIVE_SQL = f"""
WITH d AS (SELECT dist, row_number() OVER (ORDER BY dist DESC) AS rn FROM ({NEAREST_SQL})),
n AS (SELECT count(*) AS n FROM d), z(z) AS (VALUES (0), (100), (1000))
SELECT z.z, n.n, CASE WHEN n.n <= z.z THEN 0.0 ELSE d.dist END AS objective
FROM z CROSS JOIN n LEFT JOIN d ON d.rn = z.z + 1
"""


def hub_outlier_pickups(spark: SparkSession, data_dir: str, z: int = 100) -> DataFrame:
    """Pickups strictly farther from every hub than the objective with ``z`` outliers."""
    near = _nearest(spark, data_dir)
    obj = geo.order_statistics(near, [z]).select("objective")
    return near.crossJoin(F.broadcast(obj)).where(F.col("dist") > F.col("objective")).select(
        "point_id", "lat", "lon", "hub_id", "dist")


HUB_OUTLIERS_SQL = f"""
WITH d AS ({NEAREST_SQL})
SELECT point_id, lat, lon, hub_id, dist FROM d
WHERE dist > (SELECT CASE WHEN count(*) <= 100 THEN 0.0 ELSE
               (SELECT dist FROM d ORDER BY dist DESC LIMIT 1 OFFSET 100) END FROM d)
"""


def hub_coverage_profile(spark: SparkSession, data_dir: str,
                         radii: Sequence[float] = (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 1.0)) -> DataFrame:
    """Share of pickups within each radius of their nearest hub, in one aggregation."""
    near = _nearest(spark, data_dir)
    counts = near.agg(F.count(F.lit(1)).cast("long").alias("n"), *[
        F.count(F.when(F.col("dist") <= F.lit(float(r)), F.lit(1))).cast("long").alias(f"c{i}")
        for i, r in enumerate(radii)])
    rows = F.explode(F.array(*[F.struct(F.lit(float(r)).alias("radius"), F.col(f"c{i}").alias("covered"))
                               for i, r in enumerate(radii)]))
    return counts.select("n", rows.alias("r")).select(
        "r.radius", "r.covered", (F.col("r.covered") / F.col("n")).cast("double").alias("share"))


COVERAGE_PROFILE_SQL = f"""
WITH d AS ({NEAREST_SQL}),
r(radius) AS (VALUES (0.001::DOUBLE), (0.002::DOUBLE), (0.005::DOUBLE), (0.01::DOUBLE), (0.02::DOUBLE),
                     (0.05::DOUBLE), (0.1::DOUBLE), (1.0::DOUBLE))
SELECT r.radius, count(d.point_id) FILTER (WHERE d.dist <= r.radius) AS covered,
       count(d.point_id) FILTER (WHERE d.dist <= r.radius) / (SELECT count(*) FROM d) AS share
FROM r, d GROUP BY r.radius
"""


def hub_cluster_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hub serving pickups: count, farthest and mean distance of its pickups."""
    return _nearest(spark, data_dir).groupBy("hub_id").agg(
        F.count(F.lit(1)).cast("long").alias("pickups"), F.max("dist").alias("max_dist"),
        F.avg("dist").alias("mean_dist"))


CLUSTER_RADIUS_SQL = f"""
SELECT hub_id, count(*) AS pickups, max(dist) AS max_dist, avg(dist) AS mean_dist
FROM ({NEAREST_SQL}) GROUP BY hub_id
"""


def daily_hub_load(spark: SparkSession, data_dir: str, far: float = 0.05) -> DataFrame:
    """Pickups per hub per pickup day, with those farther than ``far`` from the hub."""
    near = _nearest(spark, data_dir, extra=["pickup_ts"])
    return near.groupBy(F.to_date("pickup_ts").alias("day"), "hub_id").agg(
        F.count(F.lit(1)).cast("long").alias("pickups"),
        F.count(F.when(F.col("dist") > F.lit(far), F.lit(1))).cast("long").alias("far_pickups"))


DAILY_LOAD_SQL = f"""
SELECT CAST(pickup_ts AS DATE) AS day, hub_id, count(*) AS pickups,
       count(*) FILTER (WHERE dist > 0.05) AS far_pickups
FROM ({NEAREST_SQL}) GROUP BY 1, 2
"""


def approx_kcenter_objective(spark: SparkSession, data_dir: str, z: int = 1000,
                             accuracy: int = 100_000) -> DataFrame:
    """Estimate the (z+1)-th largest nearest-hub distance from a quantile sketch.

    The sketch's rank error is at most n / accuracy; the result is one of the distances.
    """
    near = _nearest(spark, data_dir)
    n = near.count()
    if n == 0:
        return spark.createDataFrame([(0, 0.0)], "n bigint, objective_estimate double")
    q = min(1.0, max(0.0, (n - z - 0.5) / n))
    est = near.agg(F.percentile_approx("dist", q, accuracy).alias("objective_estimate"))
    return est.select(F.lit(n).cast("long").alias("n"), "objective_estimate")
