"""Streaming jobs over sale lines and pickups.

Every job takes a streaming DataFrame, a result folder and a checkpoint folder, and
returns the started queries. ``trigger`` defaults to processing everything available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.functions.ranking import top_k
from lodestar.operators import geometry as geo
from lodestar.operators import kcenter as kc
from lodestar.operators.popularity import keep_condition, popularity_order
from lodestar.sources.tables import stored
from lodestar.streaming.tables import VersionedTable, complete_versions


def _start(df: DataFrame, mode: str, checkpoint: str, batch_fn=None, path: str | None = None,
           available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    if batch_fn is not None:
        return w.foreachBatch(batch_fn).start()
    return w.format("parquet").start(path)


def counted_lines(lines: DataFrame, s: str) -> DataFrame:
    return lines.where(keep_condition(s, positive_only=True) & F.col("customer_id").isNotNull())


def product_popularity_stream(lines: DataFrame, s: str, out: str, checkpoint: str,
                              available_now: bool = True) -> list[StreamingQuery]:
    """Distinct buyers and latest sale time per product for argument ``s``.

    Two stateful queries share the stream: distinct (product, customer) pairs counted per
    product, and the latest sale time per product. Each upserts its updated rows into a
    versioned table under ``out``; ``product_popularity_current`` joins them.
    """
    kept = counted_lines(lines, s)
    spark = lines.sparkSession
    pop_table = VersionedTable(spark, f"{out}/popularity", ["stock_code"])
    ts_table = VersionedTable(spark, f"{out}/last_ts", ["stock_code"])
    pop = kept.dropDuplicates(["stock_code", "customer_id"]).groupBy("stock_code").agg(
        F.count(F.lit(1)).cast("long").alias("popularity"))
    last = kept.groupBy("stock_code").agg(F.max("invoice_ts").alias("last_ts"))
    return [_start(pop, "update", f"{checkpoint}/popularity", lambda df, b: pop_table.upsert(df, b),
                   available_now=available_now),
            _start(last, "update", f"{checkpoint}/last_ts", lambda df, b: ts_table.upsert(df, b),
                   available_now=available_now)]


def product_popularity_current(spark, out: str) -> DataFrame:
    pop = VersionedTable(spark, f"{out}/popularity", ["stock_code"]).current()
    ts = VersionedTable(spark, f"{out}/last_ts", ["stock_code"]).current()
    if pop is None or ts is None:
        return spark.createDataFrame([], "stock_code string, popularity bigint, last_ts timestamp_ntz")
    return pop.join(ts, "stock_code").select("stock_code", "popularity", "last_ts")


def top_products_stream(lines: DataFrame, h: int, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Top ``h`` products by distinct buyers over all countries, published after each batch.

    Per-product popularity is upserted into ``out/popularity``; each batch then writes the
    current top ``h`` to ``out/top`` as its own version.
    """
    spark = lines.sparkSession
    kept = counted_lines(lines, "all")
    pop = kept.dropDuplicates(["stock_code", "customer_id"]).groupBy("stock_code").agg(
        F.count(F.lit(1)).cast("long").alias("popularity"))
    table = VersionedTable(spark, f"{out}/popularity", ["stock_code"])
    top_table = VersionedTable(spark, f"{out}/top", ["rank"])

    def publish(df: DataFrame, batch_id: int) -> None:
        table.upsert(df, batch_id)
        current = spark.read.parquet(table.path(batch_id))
        ranked = top_k(current, popularity_order(), h).select("rank", "stock_code", "popularity")
        ranked.write.mode("overwrite").parquet(top_table.path(batch_id))

    return _start(pop, "update", checkpoint, publish, available_now=available_now)


def top_products_current(spark, out: str) -> DataFrame:
    top = VersionedTable(spark, f"{out}/top", ["rank"]).current()
    if top is None:
        return spark.createDataFrame([], "rank int, stock_code string, popularity bigint")
    return top


def nearest_hub_stream(pickups: DataFrame, hubs: DataFrame, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append each valid pickup's nearest hub to a parquet table, exactly once.

    ``hubs`` is static (hub_id, lat, lon); it is inlined into the plan after a size check.
    The file sink and its checkpoint make restarts write no row twice.
    """
    centers = geo.with_features(hubs.select(F.col("hub_id").alias("center_id"), "lat", "lon"), ["lat", "lon"])
    pts = geo.with_features(pickups.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()), ["lat", "lon"])
    near = geo.nearest_center(pts, centers, 2).select(
        "point_id", "pickup_ts", F.col("center_id").alias("hub_id"), "dist")
    return _start(near, "append", checkpoint, path=out, available_now=available_now)


def hub_load_stream(pickups: DataFrame, hubs: DataFrame, out: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Hourly pickups per nearest hub; late reports update their hour whenever they arrive."""
    spark = pickups.sparkSession
    centers = geo.with_features(hubs.select(F.col("hub_id").alias("center_id"), "lat", "lon"), ["lat", "lon"])
    pts = geo.with_features(pickups.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()), ["lat", "lon"])
    near = geo.nearest_center(pts, centers, 2)
    load = near.groupBy(F.date_trunc("hour", F.col("pickup_ts")).cast("timestamp_ntz").alias("hour"),
                        F.col("center_id").alias("hub_id")).agg(F.count(F.lit(1)).cast("long").alias("pickups"))
    table = VersionedTable(spark, out, ["hour", "hub_id"])
    return _start(load, "update", checkpoint, lambda df, b: table.upsert(df, b), available_now=available_now)


def merged_summaries(earlier: DataFrame | None, new: DataFrame, size: int) -> DataFrame:
    """Add a summary to those of a merge-and-reduce tree: rows ``seq, point_id, features, weight, level``.

    As a binary counter carries, a new summary is merged with the one of its level, if there is one, and
    reduced to ``size`` weighted picks one level up, until a level is free. So n summaries leave one per
    binary digit of n, each point went through as many reductions at most, and weights keep their sum.
    """
    columns = ["seq", "point_id", "features", "weight"]
    taken = {r.level for r in earlier.select("level").distinct().collect()} if earlier is not None else set()
    level = 0
    while level in taken:
        both = stored(earlier.where(F.col("level") == level).select(*columns).unionByName(new.select(*columns)))
        picks = kc.coreset_picks(both.select(F.col("seq").alias("ord"), "features", "weight", F.lit(0).alias("block")), size, 2)
        new = picks.select(F.col("ord").alias("seq"), "features", "weight").join(both.select("seq", "point_id"), "seq")
        level += 1
    new = new.select(*columns, F.lit(level).alias("level"))
    return new if earlier is None else earlier.where(F.col("level") > level).unionByName(new)


def kcenter_coreset_stream(pickups: DataFrame, k: int, z: int, out: str, checkpoint: str,
                           blocks: int = 4, available_now: bool = True) -> StreamingQuery:
    """k-center with outliers over a pickup stream from per-batch coresets.

    Each micro-batch builds a weighted coreset of its own valid pickups (blocks of
    point_id mod ``blocks``, k+z+1 picks each); old points are never read again. The batch's version
    of the summary table adds that coreset to the tree of :func:`merged_summaries`, so the state grows with the
    logarithm of the number of batches, and weights sum to the pickups seen. Centers are re-solved
    with alpha 2 on the summary in arrival order and written to ``out/centers`` as the batch's version.
    """
    spark = pickups.sparkSession
    m = k + z + 1
    summary = VersionedTable(spark, f"{out}/summary", ["seq"])
    centers_table = VersionedTable(spark, f"{out}/centers", ["center_rank"])

    def step(df: DataFrame, batch_id: int) -> None:
        pts = geo.with_features(df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()), ["lat", "lon"]) \
            .select(F.col("point_id").alias("ord"), "features",
                    F.pmod(F.col("point_id"), F.lit(blocks)).cast("int").alias("block"))
        cs = kc.weighted_coreset(pts, k, z, 2).select(
            (F.lit(batch_id).cast("long") * F.lit(1 << 32) + F.col("block") * (m + 1) + F.col("center_rank"))
            .alias("seq"), F.col("ord").alias("point_id"), "features", "weight")
        versions = [v for v in complete_versions(spark, summary.root) if v < batch_id]
        earlier = spark.read.parquet(summary.path(versions[-1])) if versions else None
        merged_summaries(earlier, cs, blocks * m).write.mode("overwrite").parquet(summary.path(batch_id))
        current = spark.read.parquet(summary.path(batch_id))
        sol = kc.kcenter_outliers(current.select(F.col("seq").alias("ord"), "features", "weight"), k, z, 2,
                                  alpha=2.0, kernel_rows=kc.CORESET_SOLVER_KERNEL_ROWS)
        out_rows = sol.join(current.select(F.col("seq").alias("ord"), "point_id"), "ord").select(
            "center_rank", "point_id", F.col("features")[0].alias("lat"), F.col("features")[1].alias("lon"),
            "final_guess", "n_guesses")
        out_rows.write.mode("overwrite").parquet(centers_table.path(batch_id))

    return _start(pickups, "append", checkpoint, step, available_now=available_now)


def kcenter_coreset_current(spark, out: str) -> DataFrame:
    cur = VersionedTable(spark, f"{out}/centers", ["center_rank"]).current()
    if cur is None:
        return spark.createDataFrame([], "center_rank int, point_id bigint, lat double, lon double, "
                                         "final_guess double, n_guesses int")
    return cur
