"""k-center jobs on pickups, detector events and raw point files.

Pickups are 2-D points ordered by point_id; detector events are 7-D points ordered by
event_id. Sequential jobs solve the whole table exactly; two-round jobs build a weighted
coreset per block and solve on it with alpha 2, then measure the objective over all points.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.ranking import with_position
from lodestar.operators import geometry as geo
from lodestar.operators import kcenter as kc
from lodestar.plans.hubs import hub_centers, pickup_points
from lodestar.session import checkpoint_dir
from lodestar.sources import text
from lodestar.sources.tables import content_digest, read_table, stored


def _pickups(spark, data_dir, extra: Sequence[str] = ()) -> DataFrame:
    return pickup_points(spark, data_dir, extra).withColumn("ord", F.col("point_id"))


def _centers_of(solution: DataFrame) -> DataFrame:
    return solution.select(F.col("center_rank").cast("long").alias("center_id"), "features")


def _objective(points: DataFrame, solution: DataFrame, z: int, dim: int) -> DataFrame:
    return geo.kcenter_objective(points, _centers_of(solution), z, dim)


# ---------------------------------------------------------------- farthest-first

def farthest_first(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Plain k-center by farthest-first traversal over all valid pickups."""
    ff = kc.farthest_first(_pickups(spark, data_dir), k, 2)
    return ff.select("center_rank", F.col("ord").alias("point_id"), F.col("features")[0].alias("lat"),
                     F.col("features")[1].alias("lon"), "radius_before")


def farthest_first_radius_profile(spark: SparkSession, data_dir: str, k_max: int = 30) -> DataFrame:
    """Radius of every farthest-first prefix, k = 1..K, stopping at the first radius 0."""
    ff = kc.farthest_first(_pickups(spark, data_dir), k_max, 2)
    return ff.select(F.col("center_rank").alias("k"), F.col("ord").alias("point_id"),
                     F.col("radius_after").alias("radius"))


def farthest_first_per_base(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Farthest-first run separately inside each dispatch base."""
    ff = kc.farthest_first(_pickups(spark, data_dir, ["base"]), k, 2, by=["base"])
    return ff.select("base", "center_rank", F.col("ord").alias("point_id"), "radius_before")


# ---------------------------------------------------------------- coresets

def _block_points(spark, data_dir, blocks: int) -> DataFrame:
    return _pickups(spark, data_dir).withColumn("block", F.pmod(F.col("point_id"), F.lit(blocks)).cast("int"))


def weighted_coreset(spark: SparkSession, data_dir: str, k: int = 10, z: int = 40, blocks: int = 16,
                     out_dir: str | None = None) -> DataFrame:
    """Round one: per block (point_id mod L), k+z+1 weighted farthest-first picks."""
    cs = kc.weighted_coreset(_block_points(spark, data_dir, blocks), k, z, 2)
    out = cs.select("block", "center_rank", F.col("ord").alias("point_id"), F.col("features")[0].alias("lat"),
                    F.col("features")[1].alias("lon"), "weight")
    if out_dir:
        out.write.mode("overwrite").parquet(out_dir)
        out = spark.read.parquet(out_dir)
    return out


def stored_coreset(points: DataFrame, k: int, z: int, dim: int, path: str | None = None) -> DataFrame:
    """The coreset of ``points`` (with ``block``) as a written table.

    With ``path`` the table is reused if a complete copy exists there, so a restarted job
    resumes from it; otherwise it is checkpointed, which also cuts lineage.
    """
    spark = points.sparkSession
    if path:
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        if not fs.exists(jvm_path):
            kc.weighted_coreset(points, k, z, dim).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    checkpoint_dir(spark)
    return kc.weighted_coreset(points, k, z, dim).checkpoint(eager=True)


def two_round(points: DataFrame, k: int, z: int, dim: int, path: str | None = None):
    """(coreset, solution) of the two-round algorithm on ``points`` with a ``block`` column."""
    cs = stored_coreset(points, k, z, dim, path)
    return cs, kc.solve_coreset(cs, k, z, dim).persist()


def kcenter_outliers_coreset(spark: SparkSession, data_dir: str, k: int = 10, z: int = 200,
                             blocks: int = 16) -> DataFrame:
    """Two-round k-center with outliers on pickups: centers of the weighted solve."""
    _, sol = two_round(_block_points(spark, data_dir, blocks), k, z, 2)
    return sol.select("center_rank", F.col("ord").alias("point_id"), F.col("features")[0].alias("lat"),
                      F.col("features")[1].alias("lon"), "final_guess")


def _summary(sol: DataFrame, obj: DataFrame, extra: dict) -> DataFrame:
    head = sol.agg(F.first("initial_guess").alias("initial_guess"), F.first("final_guess").alias("final_guess"),
                   F.first("n_guesses").alias("n_guesses"))
    out = head.crossJoin(obj.select("n", "objective"))
    return out.select(*[F.lit(v).cast(t).alias(n) for n, (v, t) in extra.items()], "*")


def coreset_report(spark: SparkSession, data_dir: str, k: int = 10, z: int = 200, blocks: int = 16) -> DataFrame:
    """Two-round summary on pickups with the objective over all valid pickups."""
    pts = _block_points(spark, data_dir, blocks)
    _, sol = two_round(pts, k, z, 2)
    rep = _summary(sol, _objective(pts, sol, z, 2), {"k": (k, "int"), "z": (z, "int"), "blocks": (blocks, "int")})
    return rep.select("n", "k", "z", "blocks", "initial_guess", "final_guess", "n_guesses", "objective")


def coreset_objective_bound(spark: SparkSession, data_dir: str, k: int = 10, z: int = 200, blocks: int = 16) -> DataFrame:
    """The objective over all valid pickups, and the bound that the coreset alone gives for it.

    No pickup is farther than ``coreset_radius`` from the pick that stands for it, so the objective is at most
    that of the weighted picks plus this radius.
    """
    pts = _block_points(spark, data_dir, blocks)
    picks = stored(kc.farthest_first(pts, k + z + 1, 2, by=["block"], with_weight=True))
    sol = stored(kc.solve_coreset(picks, k, z, 2))
    radius = picks.groupBy("block").agg(F.min("radius_after").alias("r")).agg(
        F.max("r").alias("coreset_radius"), F.lit(picks.count()).alias("coreset_rows"))
    near = geo.nearest_center(picks, _centers_of(sol), 2).groupBy("dist").agg(F.sum("weight").alias("weight"))
    # At most k + z + 1 picks per block.
    reached = near.withColumn("as_far", F.sum("weight").over(Window.orderBy(F.desc("dist")))).where(F.col("as_far") > z)
    on_picks = reached.agg(F.coalesce(F.max("dist"), F.lit(0.0)).alias("coreset_objective"))
    found = _objective(pts, sol, z, 2).crossJoin(radius).crossJoin(on_picks).crossJoin(sol.agg(F.first("final_guess").alias("final_guess")))
    return found.select("n", "coreset_rows", "final_guess", "coreset_radius", "coreset_objective",
                        (F.col("coreset_objective") + F.col("coreset_radius")).alias("bound"), "objective")


def detector_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid 7-feature detector events with their position by event_id, from 0; stored once."""
    ev = read_table(spark, data_dir, "detector_events")
    valid = ev.where(text.vector_reason(F.col("features"), 7).isNull()).select(
        F.col("event_id").alias("ord"), "features")
    checkpoint_dir(spark)
    return with_position(valid, ["ord"], "position").withColumn("position", F.col("position") - 1).checkpoint()


def _in_blocks(events: DataFrame, blocks: int) -> DataFrame:
    return events.select("ord", "features", F.pmod("position", F.lit(blocks)).cast("int").alias("block"))


def detector_coreset_report(spark: SparkSession, data_dir: str, k: int = 10, z: int = 150,
                            blocks: int = 16) -> DataFrame:
    """The large-input run: two-round k-center on valid detector events."""
    pts = _in_blocks(detector_points(spark, data_dir), blocks)
    _, sol = two_round(pts, k, z, 7)
    rep = _summary(sol, _objective(pts, sol, z, 7), {"blocks": (blocks, "int")})
    return rep.select("n", "blocks", "initial_guess", "final_guess", "n_guesses", "objective")


def coreset_block_sweep(spark: SparkSession, data_dir: str, k: int = 10, z: int = 150,
                        block_counts: Sequence[int] = (2, 4, 8, 16)) -> DataFrame:
    """The two-round run on detector events for several block counts."""
    events = detector_points(spark, data_dir)
    out = None
    for L in block_counts:
        pts = _in_blocks(events, L)
        cs, sol = two_round(pts, k, z, 7)
        rows = cs.agg(F.count(F.lit(1)).cast("long").alias("coreset_rows"))
        rep = _summary(sol, _objective(pts, sol, z, 7), {"blocks": (L, "int")}).crossJoin(rows)
        rep = rep.select("blocks", "coreset_rows", "initial_guess", "final_guess", "n_guesses", "objective")
        out = rep if out is None else out.unionByName(rep)
    return out


def pickup_cluster_assignment(spark: SparkSession, data_dir: str, k: int = 10, z: int = 200,
                              blocks: int = 16, out_dir: str | None = None) -> DataFrame:
    """Every valid pickup labelled with its nearest two-round center, outliers flagged."""
    pts = _block_points(spark, data_dir, blocks)
    _, sol = two_round(pts, k, z, 2)
    near = geo.nearest_center(pts, _centers_of(sol), 2)
    obj = geo.order_statistics(near, [z]).select("objective")
    ids = sol.select(F.col("center_rank").cast("long").alias("center_id"), F.col("ord").alias("center_point_id"))
    out = near.join(F.broadcast(ids), "center_id").crossJoin(F.broadcast(obj)).select(
        "point_id", F.col("center_id").cast("int").alias("center_rank"), "center_point_id", "dist",
        (F.col("dist") > F.col("objective")).alias("outlier"))
    if out_dir:
        out.write.mode("overwrite").parquet(out_dir)
        out = spark.read.parquet(out_dir)
    return out


# ---------------------------------------------------------------- sequential solver

def greedy_cover(spark: SparkSession, data_dir: str, k: int = 10, radius: float = 0.004) -> DataFrame:
    """One radius guess of the unit-weight solver over all valid pickups."""
    gc = kc.greedy_cover(_pickups(spark, data_dir), k, radius, 2)
    return gc.select("center_rank", F.col("ord").alias("point_id"), "score", "uncovered_after")


def kcenter_outliers(spark: SparkSession, data_dir: str, k: int = 10, z: int = 200) -> DataFrame:
    """Unit-weight k-center with outliers over all valid pickups."""
    sol = kc.kcenter_outliers(_pickups(spark, data_dir), k, z, 2)
    return sol.select("center_rank", F.col("ord").alias("point_id"), F.col("features")[0].alias("lat"),
                      F.col("features")[1].alias("lon"), "final_guess", "n_guesses")


def kcenter_outliers_per_base(spark: SparkSession, data_dir: str, k: int = 3, z: int = 20) -> DataFrame:
    """Independent unit-weight k-center with outliers inside each dispatch base."""
    sol = kc.kcenter_outliers(_pickups(spark, data_dir, ["base"]), k, z, 2, by=["base"])
    return sol.select("base", "center_rank", F.col("ord").alias("point_id"), "final_guess", "n_guesses")


def weighted_kcenter_outliers(spark: SparkSession, data_dir: str, k: int = 10, z: int = 200) -> DataFrame:
    """k-center with outliers on distinct pickup positions weighted by their pickups."""
    pts = _pickups(spark, data_dir)
    pos = pts.groupBy("lat", "lon").agg(F.min("point_id").alias("ord"), F.count(F.lit(1)).cast("long").alias("weight"))
    pos = geo.with_features(pos, ["lat", "lon"])
    sol = kc.kcenter_outliers(pos.select("ord", "features", "weight"), k, z, 2)
    return sol.join(pos.select("ord", "weight"), "ord").select(
        "center_rank", F.col("ord").alias("point_id"), F.col("features")[0].alias("lat"),
        F.col("features")[1].alias("lon"), "weight", "final_guess")


def kcenter_report(spark: SparkSession, data_dir: str, k: int = 10, z: int = 200) -> DataFrame:
    """Summary of unit-weight k-center with outliers on all valid pickups."""
    pts = _pickups(spark, data_dir)
    sol = kc.kcenter_outliers(pts, k, z, 2).persist()
    rep = _summary(sol, _objective(pts, sol, z, 2), {"k": (k, "int"), "z": (z, "int")})
    return rep.select("n", "k", "z", "initial_guess", "final_guess", "n_guesses", "objective")


def kcenter_report_per_base(spark: SparkSession, data_dir: str, k: int = 3, z: int = 20) -> DataFrame:
    """The k-center summary computed independently for every dispatch base."""
    pts = _pickups(spark, data_dir, ["base"])
    sol = kc.kcenter_outliers(pts, k, z, 2, by=["base"]).persist()
    centers = sol.select("base", F.col("center_rank").cast("long").alias("center_id"), "features")
    near = geo.nearest_center_grouped(pts, centers, ["base"], 2)
    obj = geo.grouped_order_statistic(near, ["base"], z, salt_key=["point_id"])
    head = sol.groupBy("base").agg(F.first("initial_guess").alias("initial_guess"),
                                   F.first("final_guess").alias("final_guess"),
                                   F.first("n_guesses").alias("n_guesses"))
    return head.join(obj, "base").select("base", "n", F.lit(k).alias("k"), F.lit(z).alias("z"), "initial_guess",
                                         "final_guess", "n_guesses", "objective")


def kcenter_outlier_points(spark: SparkSession, data_dir: str, k: int = 10, z: int = 200) -> DataFrame:
    """Pickups the unit-weight solution drops as outliers."""
    pts = _pickups(spark, data_dir)
    sol = kc.kcenter_outliers(pts, k, z, 2).persist()
    near = geo.nearest_center(pts, _centers_of(sol), 2)
    obj = geo.order_statistics(near, [z]).select("objective")
    return near.crossJoin(F.broadcast(obj)).where(F.col("dist") > F.col("objective")).select(
        "point_id", "lat", "lon", "dist")


def kcenter_outliers_large_radius(spark: SparkSession, data_dir: str, k: int = 10, z: int = 200,
                                  radius: float = 0.05005) -> DataFrame:
    """One guess of the unit-weight solver over all valid pickups, at a radius whose balls hold many of them.

    ``success`` tells in every row whether at most ``z`` pickups are left uncovered at the end.
    """
    pts = _pickups(spark, data_dir)
    picks = kc.greedy_cover(pts, k, radius, 2)
    # At most k rows.
    before = F.coalesce(F.lag("uncovered_after").over(Window.orderBy("center_rank")), F.lit(pts.count()))
    success = F.min("uncovered_after").over(Window.partitionBy(F.lit(0))) <= z
    told = picks.select("*", (before - F.col("uncovered_after")).cast("long").alias("gained"), success.alias("success"))
    return pts.join(F.broadcast(told), "ord").select(
        "center_rank", "point_id", "lat", "lon", "score", "gained", "uncovered_after", "success")


def greedy_hub_selection(spark: SparkSession, data_dir: str, k: int = 6, radius: float = 0.01) -> DataFrame:
    """Up to k hubs chosen greedily to cover pickups at a radius."""
    hubs = hub_centers(spark, data_dir).select(F.col("center_id").alias("ord"), "features")
    pts = _pickups(spark, data_dir)
    n = pts.count()
    gc = kc.greedy_cover(pts, k, radius, 2, candidates=hubs)
    # At most k rows.
    before = F.coalesce(F.lag("uncovered_after").over(Window.orderBy("center_rank")), F.lit(n))
    return gc.select(F.col("center_rank").alias("pick_rank"), F.col("ord").alias("hub_id"), "score",
                     (before - F.col("uncovered_after")).cast("long").alias("gained"), "uncovered_after")


# ---------------------------------------------------------------- end-to-end file jobs

def _job_path(spark, name: str, *parts) -> str:
    digest = hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/lodestar/{name}/{digest}"


def kcenter_outliers_job(spark: SparkSession, data_dir: str, k: int = 8, z: int = 30,
                         prefix: str = "points/coords-", out_dir: str | None = None) -> DataFrame:
    """Read 2-D point files, solve unit-weight k-center with outliers, summarise in one row."""
    lines = read_table(spark, data_dir, "point_text").where(F.col("file_name").startswith(prefix))
    parsed = text.parse_points(lines)
    bad = parsed.where(F.col("reason").isNotNull()).agg(F.count(F.lit(1)).cast("long").alias("bad_lines"))
    valid = parsed.where(F.col("reason").isNull()).select("line_id", "file_name", "line_no", "features")
    pts = with_position(valid, ["file_name", "line_no"], "ord").select(
        F.col("ord").cast("long").alias("ord"), "line_id", "features")
    sol = kc.kcenter_outliers(pts.select("ord", "features"), k, z, 2).persist()
    named = sol.join(pts.select("ord", "line_id"), "ord")
    centers = named.agg(F.sort_array(F.collect_list(F.struct("center_rank", "line_id"))).alias("cs")).select(
        F.transform("cs", lambda c: c["line_id"]).alias("centers"))
    rep = _summary(sol, _objective(pts, sol, z, 2), {"k": (k, "int"), "z": (z, "int")})
    out = rep.crossJoin(bad).crossJoin(centers).select(
        "n", "bad_lines", "k", "z", "initial_guess", "final_guess", "n_guesses", "objective", "centers")
    if out_dir:
        out.write.mode("overwrite").parquet(out_dir)
        out = spark.read.parquet(out_dir)
    return out


def coreset_kcenter_job(spark: SparkSession, data_dir: str, k: int = 10, z: int = 150, blocks: int = 16,
                        prefix: str = "points/detector7d-", work_dir: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Read 7-D point files, two-round k-center with outliers, objective over all points.

    The coreset is stored under ``work_dir`` (default: a folder in the checkpoint dir named
    for the input and parameters); a restarted job reuses it if the points are the same.
    """
    lines = read_table(spark, data_dir, "point_text").where(F.col("file_name").startswith(prefix))
    pts = text.read_points(lines).select(F.col("point_id").alias("ord"), "features") \
        .withColumn("block", F.pmod(F.col("ord"), F.lit(blocks)).cast("int"))
    path = work_dir or _job_path(spark, "coreset_kcenter_job", data_dir, prefix, k, z, blocks)
    _, sol = two_round(pts, k, z, 7, path=f"{path}/coreset-{content_digest(pts)}")
    centers = sol.agg(F.sort_array(F.collect_list(F.struct("center_rank", "ord"))).alias("cs")).select(
        F.transform("cs", lambda c: c["ord"]).alias("centers"))
    rep = _summary(sol, _objective(pts, sol, z, 7), {"k": (k, "int"), "z": (z, "int"), "blocks": (blocks, "int")})
    out = rep.crossJoin(centers).select("n", "k", "z", "blocks", "initial_guess", "final_guess", "n_guesses",
                                        "objective", "centers")
    if out_dir:
        out.write.mode("overwrite").parquet(out_dir)
        out = spark.read.parquet(out_dir)
    return out
