"""Returned goods matched to the sales they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.ranking import running
from lodestar.sources.tables import read_table, result_table

ITEM = ["customer_id", "stock_code"]


def matched_returns(lines: DataFrame) -> DataFrame:
    """``customer_id, stock_code, return_no, sale_no, units``: the earlier sales that returned units came from.

    An invoice sells or takes back the sum of its lines of a product, repeated lines counted once. A return takes
    its units from the customer's earliest sales before it that have units left. Units that none of these can
    give have a null ``sale_no``, also if sales follow. Lines without a customer take no part.

    Sold units lie on a line in the order of their sales, and matched units on the same line in the order of
    their returns; where the stretch of a sale and that of a return overlap, the units match. Running totals
    give the stretches: units without a sale are the most by which returns ever exceeded sales so far.
    """
    moved = (lines.where("customer_id is not null").distinct().groupBy(*ITEM, "invoice_no")
             .agg(F.sum("quantity").alias("quantity"), F.min("invoice_ts").alias("ts")).where("quantity <> 0"))
    order = ["ts", "invoice_no"]
    flow = running(moved, ITEM, order, {"sold": ("sum", F.greatest("quantity", F.lit(0))),
                                        "returned": ("sum", F.greatest(-F.col("quantity"), F.lit(0)))})
    flow = running(flow.withColumn("short", F.col("returned") - F.col("sold")), ITEM, order,
                   {"known": ("max", F.col("short"))}, before=True)
    known = F.greatest("known", F.lit(0))
    lost = F.greatest(F.col("short") - known, F.lit(0))
    is_return = F.col("quantity") < 0
    end = F.when(is_return, F.col("returned") - known - lost).otherwise(F.col("sold"))
    stretches = flow.select(*ITEM, "invoice_no", is_return.alias("is_return"), F.when(is_return, lost).otherwise(0).alias("lost"),
                            (end - F.abs("quantity") + F.when(is_return, lost).otherwise(0)).alias("start"), end.alias("end"))
    stretch = F.struct("start", "end", "invoice_no")
    laid = running(stretches, ITEM, ["start", "end", "is_return", "invoice_no"], {
        "sale": ("max", F.when(~F.col("is_return"), stretch)),
        "back": ("max", F.when(F.col("is_return") & (F.col("start") < F.col("end")), stretch))})
    units = F.least("sale.end", "back.end") - F.col("start")
    matched = laid.where(F.col("sale").isNotNull() & F.col("back").isNotNull() & (F.col("start") < F.col("end"))).select(
        *ITEM, F.col("back.invoice_no").alias("return_no"), F.col("sale.invoice_no").alias("sale_no"), units.alias("units"))
    unmatched = laid.where("lost > 0").select(*ITEM, F.col("invoice_no").alias("return_no"),
                                              F.lit(None).cast("string").alias("sale_no"), F.col("lost").alias("units"))
    return matched.where("units > 0").unionByName(unmatched)


def returns_to_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Match all returns to sales and keep the matches as the table ``returns``."""
    return result_table(matched_returns(read_table(spark, data_dir, "invoice_lines")), "returns", out_dir)


RETURNS_SQL = """
WITH moved AS (
  SELECT customer_id, stock_code, invoice_no, sum(quantity) AS quantity, min(invoice_ts) AS ts
  FROM (SELECT DISTINCT * FROM invoice_lines) WHERE customer_id IS NOT NULL GROUP BY ALL HAVING sum(quantity) <> 0
), flow AS (
  SELECT *, sum(greatest(quantity, 0)) OVER w AS sold, sum(greatest(-quantity, 0)) OVER w AS returned
  FROM moved WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY ts, invoice_no ROWS UNBOUNDED PRECEDING)
), met AS (
  SELECT *, returned - greatest(0, max(returned - sold) OVER w) AS matched
  FROM flow WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY ts, invoice_no ROWS UNBOUNDED PRECEDING)
), back AS (
  SELECT *, coalesce(lag(matched) OVER (PARTITION BY customer_id, stock_code ORDER BY ts, invoice_no), 0) AS earlier FROM met
)
SELECT r.customer_id, r.stock_code, r.invoice_no AS return_no, s.invoice_no AS sale_no,
       CAST(least(r.matched, s.sold) - greatest(r.earlier, s.sold - s.quantity) AS BIGINT) AS units
FROM back r JOIN back s ON r.customer_id = s.customer_id AND r.stock_code = s.stock_code AND r.quantity < 0 AND s.quantity > 0
  AND r.matched > s.sold - s.quantity AND r.earlier < s.sold AND r.matched > r.earlier
UNION ALL
SELECT customer_id, stock_code, invoice_no, NULL, CAST(-quantity - (matched - earlier) AS BIGINT)
FROM back WHERE quantity < 0 AND -quantity > matched - earlier
"""
