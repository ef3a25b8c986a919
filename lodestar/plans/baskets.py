"""Products sold together: the closest companions of every product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.sources.tables import read_table, result_table, stored


def companions(lines: DataFrame, k: int) -> DataFrame:
    """Per product the ``k`` others that share the largest part of their invoices with it.

    Takes ``invoice_no, stock_code``; repeated lines change nothing. The products of an invoice become one
    sorted list, no longer than the catalogue, and each pair in it counts once; counts are combined
    before they are shuffled, so products on very many invoices are no hot spots.
    """
    baskets = stored(lines.groupBy("invoice_no").agg(F.sort_array(F.collect_set("stock_code")).alias("items")))
    sold = baskets.select(F.explode("items").alias("stock_code")).groupBy("stock_code").agg(F.count(F.lit(1)).alias("n"))
    later = F.expr("explode(slice(items, place + 2, size(items)))")
    pairs = (baskets.select("items", F.posexplode("items").alias("place", "stock_code")).select("stock_code", later.alias("companion"))
             .groupBy("stock_code", "companion").agg(F.count(F.lit(1)).alias("together")))
    counted = stored(pairs.join(sold, "stock_code").join(sold.select(F.col("stock_code").alias("companion"), F.col("n").alias("m")), "companion")
                     .select("stock_code", "companion", "together",
                             (F.col("together") / (F.col("n") + F.col("m") - F.col("together"))).alias("similarity")))
    both = counted.unionByName(counted.select(
        F.col("companion").alias("stock_code"), F.col("stock_code").alias("companion"), "together", "similarity"))
    order = Window.partitionBy("stock_code").orderBy(F.desc("similarity"), "companion")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "stock_code", "rank", "companion", "together", "similarity")


def products_bought_together(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """The ``k`` companions of every product by shared invoices, over all sale lines with a positive quantity."""
    lines = read_table(spark, data_dir, "invoice_lines").where("quantity > 0")
    return result_table(companions(lines.select("invoice_no", "stock_code"), k), "companions", out_dir)


COMPANIONS_SQL = """
WITH held AS (SELECT DISTINCT invoice_no, stock_code FROM invoice_lines WHERE quantity > 0),
sold AS (SELECT stock_code, count(*) AS n FROM held GROUP BY stock_code),
pairs AS (
  SELECT a.stock_code, b.stock_code AS companion, count(*) AS together
  FROM held a JOIN held b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code GROUP BY ALL
), scored AS (
  SELECT p.*, together / (a.n + b.n - together) AS similarity
  FROM pairs p JOIN sold a ON a.stock_code = p.stock_code JOIN sold b ON b.stock_code = p.companion
)
SELECT stock_code, row_number() OVER (PARTITION BY stock_code ORDER BY similarity DESC, companion) AS rank,
       companion, together, similarity
FROM scored QUALIFY rank <= 5
"""
