"""Customer segments by how recently, how often and how widely customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import geometry as geo
from lodestar.operators.kcenter import kcenter_outliers_coreset
from lodestar.sources.tables import read_table, result_table, stored

HABITS = ["recency_days", "orders", "products"]


def buying_habits(lines: DataFrame) -> DataFrame:
    """``customer_id``, days since the last purchase of anybody, and the different invoices and products bought."""
    sales = lines.where("quantity > 0 and customer_id is not null")
    found = sales.groupBy("customer_id").agg(
        F.to_date(F.max("invoice_ts")).alias("last"), F.count_distinct("invoice_no").alias("orders"),
        F.count_distinct("stock_code").alias("products"))
    latest = sales.agg(F.to_date(F.max("invoice_ts")).alias("latest"))
    return found.crossJoin(F.broadcast(latest)).select("customer_id", F.datediff("latest", "last").alias("recency_days"), "orders", "products")


def customer_segments(spark: SparkSession, data_dir: str, k: int = 8, z: int = 20, blocks: int = 8,
                      out_dir: str | None = None) -> DataFrame:
    """Every customer with the nearest of ``k`` typical ones; up to ``z`` who are like none of these are outliers.

    Habits are compared by their logarithms, so that a tenth more counts alike at every level. The result is also
    kept as the table ``segments``.
    """
    habits = buying_habits(read_table(spark, data_dir, "invoice_lines"))
    points = stored(habits.withColumn("features", F.array(*[F.round(F.log(1 + F.col(c)), 4) for c in HABITS])))
    placed = points.select(F.col("customer_id").cast("long").alias("ord"), "features",
                           F.pmod("customer_id", F.lit(blocks)).cast("int").alias("block"))
    typical = kcenter_outliers_coreset(placed, k, z, 3, alpha=0.0)
    near = stored(geo.nearest_center(points, typical.select(F.col("center_rank").cast("long").alias("center_id"), "features"), 3))
    limit = geo.order_statistics(near, [z]).select("objective")
    return result_table(near.crossJoin(F.broadcast(limit)).select(
        "customer_id", *HABITS, F.col("center_id").cast("int").alias("segment"), "dist",
        (F.col("dist") > F.col("objective")).alias("outlier")), "segments", out_dir)
