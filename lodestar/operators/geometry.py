"""Distance joins between points and a set of centers, and their aggregates.

Points are ``(id columns..., features array<double>)``; centers carry ``center_id`` (the
tie-break key, smaller wins) and ``features``. A center set up to ``LITERAL_CENTERS`` rows
is inlined into the plan as constants, which keeps the distance arithmetic inside
whole-stage codegen and shuffles no points. Larger center sets are broadcast as one array
after a size check, and beyond ``BROADCAST_CENTERS`` found by range joins on grid cells.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.distance import coords, euclidean, literal_distance_sql
from lodestar.sources.tables import stored

LITERAL_CENTERS = 256
BROADCAST_CENTERS = 200_000


def with_features(df: DataFrame, coord_cols: Sequence[str]) -> DataFrame:
    """Add ``features = array(coord_cols...)``."""
    return df.withColumn("features", F.array(*[F.col(c).cast("double") for c in coord_cols]))


def small_centers(centers: DataFrame, limit: int) -> list[tuple[int, list[float]]] | None:
    """The centers as (center_id, coordinates) if there are at most ``limit``, else None."""
    rows = centers.select("center_id", "features").limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return sorted((int(r.center_id), [float(v) for v in r.features]) for r in rows)


def nearest_center(points: DataFrame, centers: DataFrame, dim: int,
                   coord_cols: Sequence[str] | None = None) -> DataFrame:
    """Add ``center_id`` and ``dist`` of each point's nearest center (smaller id on ties).

    ``coord_cols`` names columns equal to the coordinates of ``features``; inlined
    distances then read them directly, which keeps the generated code small.
    """
    inline = small_centers(centers, LITERAL_CENTERS)
    if inline is not None:
        if not inline:
            return points.withColumn("center_id", F.lit(None).cast("long")) \
                         .withColumn("dist", F.lit(None).cast("double"))
        # Plain doubles inside one generated projection: the distances once each, their
        # minimum, and the first center (in id order) at that minimum, found by position.
        names = [f"_d{i}" for i in range(len(inline))]
        source = list(coord_cols) if coord_cols else "features"
        dists = points.selectExpr("*", *[f"{literal_distance_sql(source, xs, dim)} AS {n}"
                                         for n, (_, xs) in zip(names, inline)])
        least = f"least({', '.join(names)})" if len(names) > 1 else names[0]
        with_min = dists.selectExpr("*", f"{least} AS _m")
        ids = ", ".join(f"{cid}L" for cid, _ in inline)
        which = f"element_at(array({ids}), CAST(array_position(array({', '.join(names)}), _m) AS INT))"
        return with_min.selectExpr(*[f"`{c}`" for c in points.columns], f"{which} AS center_id", "_m AS dist")
    n = centers.count()
    packed = centers.agg(F.collect_list(F.struct("center_id", "features")).alias("_cs"))
    if n <= BROADCAST_CENTERS:
        joined = points.crossJoin(F.broadcast(packed))
        best = F.array_min(F.transform("_cs", lambda c: F.struct(
            euclidean(F.col("features"), c["features"], dim).alias("d"), c["center_id"].alias("c"))))
        return joined.withColumn("_nn", best).select(
            *points.columns, F.col("_nn.c").alias("center_id"), F.col("_nn.d").alias("dist"))
    return nearest_by_rings(points, centers, n, dim)


def nearest_by_rings(points: DataFrame, centers: DataFrame, n: int, dim: int) -> DataFrame:
    """:func:`nearest_center` among very many (``n``) centers, by range joins of growing radius.

    A point with a center within the radius has its nearest one among these, and is done; only the others
    go on to the next radius. The first radius is the spacing of the centers, if they were spread evenly.
    Points with a null or non-finite coordinate have no nearest center.
    """
    keyed = stored(points.withColumn("_pk", F.monotonically_increasing_id()))
    finite = F.forall("features", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    left = keyed.where(finite).select("_pk", "features")
    widest = 2 * math.sqrt(dim) * max(max_abs_coordinate(left, dim, dim), max_abs_coordinate(centers, dim, dim))
    spans = centers.agg(*[F.max(c) - F.min(c) for c in coords(F.col("features"), dim)[:2]]).first()
    radius = max(spans) / n ** (1 / min(dim, 2)) or widest
    found = []
    while not left.isEmpty():
        pairs = grid_pairs(left, centers.select("center_id", "features"), radius, dim, scale=widest)
        found.append(stored(pairs.groupBy(F.col("l__pk").alias("_pk")).agg(
            F.min(F.struct("dist", F.col("r_center_id").alias("center_id"))).alias("_nn"))))
        if radius > widest or widest == 0:
            break
        left = stored(left.join(found[-1], "_pk", "left_anti"))
        radius *= 4
    if not found:
        return points.withColumns({"center_id": F.lit(None).cast("long"), "dist": F.lit(None).cast("double")})
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    return keyed.join(best, "_pk", "left").select(*points.columns, "_nn.center_id", "_nn.dist")


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_CENTERS) -> DataFrame:
    """Broadcast ``df`` only if it has at most ``limit`` rows; otherwise leave the join to Spark."""
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def ball_join(centers: DataFrame, points: DataFrame, radius: float, dim: int,
              point_cols: Sequence[str] = ("point_id",)) -> DataFrame:
    """All (center, point) pairs with ``dist <= radius`` (inclusive, self-matches included)."""
    c = checked_broadcast(centers.select("center_id", F.col("features").alias("_cf")))
    joined = points.join(c, euclidean(F.col("features"), F.col("_cf"), dim) <= F.lit(float(radius)))
    return joined.select("center_id", *point_cols,
                         euclidean(F.col("features"), F.col("_cf"), dim).alias("dist"))


def uncovered_points(points: DataFrame, centers: DataFrame, radius: float, dim: int) -> DataFrame:
    """Points farther than ``radius`` from every center, with their nearest distance."""
    return nearest_center(points, centers, dim).where(F.col("dist") > F.lit(float(radius)))


def center_weights(points: DataFrame, centers: DataFrame, dim: int, weight: str | None = None,
                   coord_cols: Sequence[str] | None = None) -> DataFrame:
    """Points (or their weight) nearest to each center, zero for centers nearest to none."""
    w = F.col(weight) if weight else F.lit(1)
    assigned = nearest_center(points, centers, dim, coord_cols).groupBy("center_id").agg(
        F.sum(w).cast("long").alias("weight"))
    return centers.select("center_id").join(assigned, "center_id", "left").select(
        "center_id", F.coalesce("weight", F.lit(0)).cast("long").alias("weight"))


def order_statistics(dists: DataFrame, zs: Sequence[int], dist_col: str = "dist") -> DataFrame:
    """For each z, the (z+1)-th largest distance (ties counted separately; 0.0 if n <= z).

    One top-(max z + 1) selection serves every z; no global sort.
    """
    zmax = max(zs)
    top = dists.select(F.col(dist_col).alias("d")).orderBy(F.col("d").desc()).limit(zmax + 1)
    ranked = top.withColumn("rn", F.row_number().over(Window.orderBy(F.col("d").desc())))
    n = dists.agg(F.count(F.lit(1)).cast("long").alias("n"))
    spark = dists.sparkSession
    zdf = spark.createDataFrame([(int(z),) for z in zs], "z int")
    picked = zdf.join(ranked, F.col("rn") == F.col("z") + 1, "left")
    return picked.crossJoin(n).select(
        "z", "n", F.when(F.col("n") <= F.col("z"), F.lit(0.0)).otherwise(F.col("d")).alias("objective"))


def kcenter_objective(points: DataFrame, centers: DataFrame, z: int, dim: int) -> DataFrame:
    """The (z+1)-th largest nearest-center distance of the points: one row (z, n, objective)."""
    return order_statistics(nearest_center(points, centers, dim), [z])


def grouped_order_statistic(dists: DataFrame, group_cols: Sequence[str], z: int,
                            salt_key: Sequence[str], dist_col: str = "dist",
                            buckets: int = 64) -> DataFrame:
    """Per group, the (z+1)-th largest distance (0.0 when the group has at most z rows).

    Two stages: the top z+1 of every (group, salt) bucket, then of their union per group,
    so a group holding most rows is spread over ``buckets`` tasks.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_key]), F.lit(buckets))
    order = [F.col(dist_col).desc()] + [F.col(c) for c in salt_key]
    first = dists.withColumn("_salt", salt).withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group_cols, "_salt").orderBy(*order))
    ).where(F.col("_r") <= z + 1)
    second = first.withColumn("_r2", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
    picked = second.where(F.col("_r2") == z + 1).select(*group_cols, F.col(dist_col).alias("objective"))
    counts = dists.groupBy(*group_cols).agg(F.count(F.lit(1)).cast("long").alias("n"))
    return counts.join(picked, list(group_cols), "left").select(
        *group_cols, "n", F.coalesce("objective", F.lit(0.0)).alias("objective"))


def cell_side(radius: float, scale: float) -> float:
    """Grid cell side: slightly wider than ``radius`` so rounding in ``x / side`` never
    places two points within ``radius`` more than one cell apart."""
    return max(radius * (1.0 + 2.0 ** -20), abs(scale) * 2.0 ** -30, 1e-300)


def max_abs_coordinate(points: DataFrame, dim: int, grid_dims: int) -> float:
    cs = coords(F.col("features"), dim)[:grid_dims]
    row = points.agg(F.greatest(*[F.max(F.abs(c)) for c in cs]) if len(cs) > 1 else F.max(F.abs(cs[0]))).first()
    return float(row[0] or 0.0)


def grid_cells(features: Column, side: float, dim: int, grid_dims: int) -> list[Column]:
    return [F.floor(c / F.lit(side)).cast("long") for c in coords(features, dim)[:grid_dims]]


def grid_pairs(left: DataFrame, right: DataFrame, radius: float, dim: int, key_cols: Sequence[str] = (),
               grid_dims: int = 2, scale: float | None = None) -> DataFrame:
    """Range join: all (left, right) rows with equal ``key_cols`` and ``dist <= radius``.

    Equi-join on grid cells slightly wider than the radius over the first ``grid_dims``
    coordinates, the right side replicated to the neighbouring cells, then the exact test.
    Exact in any dimension. Left columns are prefixed ``l_``, right ``r_``; adds ``dist``.
    Radius 0 is an equi-join on the coordinates.
    """
    g = min(dim, grid_dims)
    lcols = [F.col(c).alias(f"l_{c}") for c in left.columns]
    rcols = [F.col(c).alias(f"r_{c}") for c in right.columns]
    if radius <= 0:
        lk = left.select(*lcols, *[F.col(k).alias(f"_k_{k}") for k in key_cols], F.col("features").alias("_pos"))
        rk = right.select(*rcols, *[F.col(k).alias(f"_k_{k}") for k in key_cols], F.col("features").alias("_pos"))
        on = [f"_k_{k}" for k in key_cols] + ["_pos"]
        joined = lk.join(rk, on)
        return joined.drop(*on).withColumn("dist", F.lit(0.0))
    if scale is None:
        scale = max(max_abs_coordinate(left, dim, g), max_abs_coordinate(right, dim, g))
    side = cell_side(radius, scale)
    lk = left.select(*lcols, *[F.col(k).alias(f"_k_{k}") for k in key_cols],
                     *[c.alias(f"_c{i}") for i, c in enumerate(grid_cells(F.col("features"), side, dim, g))])
    offsets = F.array(*[F.lit(o) for o in range(-1, 2)])
    rk = right.select(*rcols, *[F.col(k).alias(f"_k_{k}") for k in key_cols],
                      *[c.alias(f"_b{i}") for i, c in enumerate(grid_cells(F.col("features"), side, dim, g))])
    for i in range(g):
        rk = (rk.withColumn(f"_o{i}", F.explode(offsets))
              .withColumn(f"_c{i}", F.col(f"_b{i}") + F.col(f"_o{i}"))
              .drop(f"_o{i}", f"_b{i}"))
    on = [f"_k_{k}" for k in key_cols] + [f"_c{i}" for i in range(g)]
    joined = lk.join(rk, on)
    d = euclidean(F.col("l_features"), F.col("r_features"), dim)
    return joined.drop(*on).withColumn("dist", d).where(F.col("dist") <= F.lit(float(radius)))


def nearest_center_grouped(points: DataFrame, centers: DataFrame, group_cols: Sequence[str], dim: int) -> DataFrame:
    """Nearest center of each point among its own group's centers (smaller id on ties).

    Centers are packed into one array per group; the packed table (one row per group) is
    broadcast after a size check, so points are not shuffled.
    """
    packed = centers.groupBy(*group_cols).agg(F.collect_list(F.struct("center_id", "features")).alias("_cs"))
    joined = points.join(checked_broadcast(packed), list(group_cols))
    best = F.array_min(F.transform("_cs", lambda c: F.struct(
        euclidean(F.col("features"), c["features"], dim).alias("d"), c["center_id"].alias("c"))))
    return joined.withColumn("_nn", best).select(
        *points.columns, F.col("_nn.c").alias("center_id"), F.col("_nn.d").alias("dist"))


def heaviest_ball(candidates: DataFrame, points: DataFrame, radius: float, dim: int,
                  weight: str | None = None) -> DataFrame:
    """The candidate whose inclusive ball holds the most point weight (earliest id on ties).

    One row: center_id, weight. Candidates with empty balls count as weight 0.
    """
    w = F.col(weight) if weight else F.lit(1)
    cols = ("_w",)
    pairs = ball_join(candidates, points.withColumn("_w", w.cast("long")), radius, dim, point_cols=cols)
    sums = pairs.groupBy("center_id").agg(F.sum("_w").alias("weight"))
    every = candidates.select("center_id").join(sums, "center_id", "left").select(
        "center_id", F.coalesce("weight", F.lit(0)).cast("long").alias("weight"))
    best = every.agg(F.min(F.struct((-F.col("weight")).alias("nw"), "center_id")).alias("b"))
    return best.select(F.col("b.center_id").alias("center_id"), (-F.col("b.nw")).cast("long").alias("weight"))
