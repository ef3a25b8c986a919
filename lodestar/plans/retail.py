"""Retail popularity jobs over the ``invoice_lines`` table.

Each job is a function of (spark, data_dir) returning a DataFrame. The SQL constants state
the same results in DuckDB over the tables registered as views under their names; tests
compare the two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import popularity as pop
from lodestar.sources import text
from lodestar.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def filter_transactions(spark: SparkSession, data_dir: str,
                        arguments: tuple[str, ...] = ("germany", "ALL")) -> DataFrame:
    """Kept lines for a country argument and for the 'all' rule, one block per argument."""
    lines = _lines(spark, data_dir)
    parts = [pop.filter_transactions(lines, s) for s in arguments]
    return reduce(DataFrame.unionByName, parts)


KEPT_LINES_SQL = """
SELECT 'germany' AS s, * FROM invoice_lines WHERE quantity > 0 AND lower(country) = 'germany'
UNION ALL
SELECT 'ALL' AS s, * FROM invoice_lines
"""


def product_customer_pairs(spark: SparkSession, data_dir: str, s: str = "United Kingdom") -> DataFrame:
    """Distinct buyer pairs among the kept lines of one country."""
    return pop.product_customer_pairs(_lines(spark, data_dir), s)


BUYER_PAIRS_SQL = """
SELECT DISTINCT stock_code, customer_id FROM invoice_lines
WHERE quantity > 0 AND lower(country) = lower('United Kingdom') AND customer_id IS NOT NULL
"""


def dataset_counts(spark: SparkSession, data_dir: str,
                   arguments: tuple[str, ...] = ("all", "france", "Atlantis")) -> DataFrame:
    """Line count and distinct buyer pairs for each country argument."""
    return pop.dataset_counts(_lines(spark, data_dir), list(arguments))


LINE_AND_PAIR_COUNTS_SQL = """
SELECT s, (SELECT count(*) FROM invoice_lines) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT stock_code, customer_id FROM invoice_lines
         WHERE customer_id IS NOT NULL AND (lower(s) = 'all'
           OR (quantity > 0 AND lower(country) = lower(s))))) AS pairs
FROM (VALUES ('all'), ('france'), ('Atlantis')) t(s)
"""


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers per product under the 'all' argument."""
    return pop.product_popularity(_lines(spark, data_dir), "all")


ALL_LINES_POPULARITY_SQL = """
SELECT stock_code, count(DISTINCT customer_id) AS popularity FROM invoice_lines
WHERE customer_id IS NOT NULL GROUP BY stock_code
"""


def product_popularity_positive_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers per product over positive lines of every country."""
    return pop.product_popularity(_lines(spark, data_dir), "all", positive_only=True)


POSITIVE_POPULARITY_SQL = """
SELECT stock_code, count(DISTINCT customer_id) AS popularity FROM invoice_lines
WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY stock_code
"""


def top_products(spark: SparkSession, data_dir: str, s: str = "United Kingdom", h: int = 10) -> DataFrame:
    """The ``h`` most popular products of one country."""
    return pop.top_products(pop.product_popularity(_lines(spark, data_dir), s), h)


COUNTRY_TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, stock_code) AS INT) AS rank, stock_code, popularity
FROM (SELECT stock_code, count(DISTINCT customer_id) AS popularity FROM invoice_lines
      WHERE quantity > 0 AND customer_id IS NOT NULL AND lower(country) = lower('United Kingdom')
      GROUP BY stock_code)
QUALIFY rank <= 10
"""


def popularity_listing(spark: SparkSession, data_dir: str, s: str = "Netherlands") -> DataFrame:
    """All products of one country with popularity counted two ways, in code-point order."""
    return pop.popularity_listing(_lines(spark, data_dir), s)


COUNTRY_LISTING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY stock_code) AS INT) AS position, stock_code,
       popularity, popularity AS popularity_direct
FROM (SELECT stock_code, count(DISTINCT customer_id) AS popularity FROM invoice_lines
      WHERE quantity > 0 AND customer_id IS NOT NULL AND lower(country) = lower('Netherlands')
      GROUP BY stock_code)
"""


def popularity_report(spark: SparkSession, data_dir: str,
                      runs: tuple[tuple[str, int], ...] = (("all", 5), ("Japan", 0))) -> DataFrame:
    """The popularity report for each (country, H) run."""
    lines = _lines(spark, data_dir)
    return reduce(DataFrame.unionByName, [pop.popularity_report(lines, s, h) for s, h in runs])


POPULARITY_REPORT_SQL = """
WITH pop_all AS (SELECT stock_code, count(DISTINCT customer_id) AS popularity FROM invoice_lines
                 WHERE customer_id IS NOT NULL GROUP BY stock_code),
     pop_jp AS (SELECT stock_code, count(DISTINCT customer_id) AS popularity FROM invoice_lines
                WHERE customer_id IS NOT NULL AND quantity > 0 AND lower(country) = 'japan'
                GROUP BY stock_code),
     n AS (SELECT count(*) AS rows FROM invoice_lines)
SELECT 'all' AS s, 5 AS h, (SELECT rows FROM n) AS rows,
       (SELECT sum(popularity) FROM pop_all) AS pairs, position, stock_code, popularity
FROM (SELECT CAST(row_number() OVER (ORDER BY popularity DESC, stock_code) AS INT) AS position, *
      FROM pop_all) WHERE position <= 5
UNION ALL
SELECT 'Japan', 0, (SELECT rows FROM n), (SELECT sum(popularity) FROM pop_jp),
       CAST(row_number() OVER (ORDER BY stock_code) AS INT), stock_code, popularity FROM pop_jp
"""


def country_product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers per product for every country key at once."""
    return pop.country_product_popularity(_lines(spark, data_dir))


COUNTRY_POPULARITY_SQL = """
SELECT lower(country) AS country_key, stock_code, count(DISTINCT customer_id) AS popularity
FROM invoice_lines WHERE quantity > 0 AND customer_id IS NOT NULL AND country IS NOT NULL
GROUP BY 1, 2
"""


def top_products_per_country(spark: SparkSession, data_dir: str, h: int = 3) -> DataFrame:
    """The ``h`` most popular products of every country key."""
    return pop.top_products_per_country(_lines(spark, data_dir), h)


TOP_PER_COUNTRY_SQL = """
SELECT country_key, CAST(rank AS INT) AS rank, stock_code, popularity FROM (
  SELECT *, row_number() OVER (PARTITION BY country_key ORDER BY popularity DESC, stock_code) AS rank
  FROM (SELECT lower(country) AS country_key, stock_code, count(DISTINCT customer_id) AS popularity
        FROM invoice_lines WHERE quantity > 0 AND customer_id IS NOT NULL AND country IS NOT NULL
        GROUP BY 1, 2))
WHERE rank <= 3
"""


def country_dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line, positive-line and pair counts for every country key."""
    return pop.country_dataset_counts(_lines(spark, data_dir))


COUNTRY_COUNTS_SQL = """
SELECT lower(country) AS country_key, count(*) AS lines,
       count(*) FILTER (WHERE quantity > 0) AS kept_lines,
       count(DISTINCT CASE WHEN quantity > 0 AND customer_id IS NOT NULL
                           THEN (stock_code, customer_id) END) AS pairs
FROM invoice_lines GROUP BY 1
"""


def monthly_product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers per product per calendar month."""
    return pop.monthly_product_popularity(_lines(spark, data_dir))


MONTHLY_POPULARITY_SQL = """
SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month, stock_code,
       count(DISTINCT customer_id) AS popularity
FROM invoice_lines WHERE quantity > 0 AND customer_id IS NOT NULL GROUP BY 1, 2
"""


def weekly_top_products(spark: SparkSession, data_dir: str, h: int = 5) -> DataFrame:
    """The ``h`` most popular products of each Monday-based week."""
    return pop.weekly_top_products(_lines(spark, data_dir), h)


WEEKLY_TOP_SQL = """
SELECT week, CAST(rank AS INT) AS rank, stock_code, popularity FROM (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY popularity DESC, stock_code) AS rank
  FROM (SELECT CAST(date_trunc('week', invoice_ts) AS DATE) AS week, stock_code,
               count(DISTINCT customer_id) AS popularity
        FROM invoice_lines WHERE quantity > 0 AND customer_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5
"""


def approx_product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct buyers per product."""
    return pop.approx_product_popularity(_lines(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str, h: int = 20) -> DataFrame:
    """Sketch-based top ``h`` products."""
    return pop.approx_top_products(_lines(spark, data_dir), h)


def approx_dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lines and estimated distinct pairs under 'all'."""
    return pop.approx_dataset_counts(_lines(spark, data_dir))


def invoice_lines_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sale lines with their number of copies."""
    return pop.invoice_lines_dedup(_lines(spark, data_dir))


LINE_COPIES_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id,
       country, ingest_ts, count(*) AS copies
FROM invoice_lines GROUP BY ALL
"""


def _export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_text")


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions of the raw export lines that parse by position."""
    return text.read_transactions(_export_lines(spark, data_dir))


_FIELDS_SQL = r"""
WITH t AS (SELECT line_id, file_name, line_no, line,
                  string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM invoice_text),
v AS (SELECT *, CASE WHEN len(f) < 8 THEN 'short'
        WHEN NOT (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL) THEN 'bad_quantity'
        WHEN NOT (regexp_full_match(f[7], '-?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL) THEN 'bad_customer'
      END AS reason FROM t)
"""

TYPED_EXPORT_LINES_SQL = _FIELDS_SQL + """
SELECT line_id, file_name, line_no, f[2] AS product_id, CAST(f[4] AS INTEGER) AS quantity,
       CAST(f[7] AS INTEGER) AS customer_id, f[8] AS country FROM v WHERE reason IS NULL
"""


def transaction_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export lines that fail positional parsing, with the first reason."""
    return text.transaction_line_quarantine(_export_lines(spark, data_dir))


EXPORT_QUARANTINE_SQL = _FIELDS_SQL + """
SELECT line_id, file_name, line_no, line, reason FROM v WHERE reason IS NOT NULL
"""


def popularity_job(lines: DataFrame, s: str, h: int, out_dir: str | None = None) -> DataFrame:
    """Parse export lines, keep ``s``'s purchases, and report the top ``h`` with the counts.

    With ``out_dir`` the quarantined lines and the report are written there as parquet
    tables (``quarantine``, ``report``).
    """
    parsed = text.parse_transactions(lines)
    valid = parsed.where(F.col("reason").isNull())
    counts = valid.agg(F.count(F.lit(1)).cast("long").alias("rows"))
    bad = parsed.where(F.col("reason").isNotNull())
    pairs = pop.dataset_counts(valid, [s], product="product_id").select("pairs")
    popularity = pop.product_popularity(valid, s, product="product_id")
    top = pop.top_products(popularity, h, product="product_id")
    bad_count = bad.agg(F.count(F.lit(1)).cast("long").alias("bad_lines"))
    report = top.crossJoin(F.broadcast(counts)).crossJoin(F.broadcast(pairs)).crossJoin(F.broadcast(bad_count))
    report = report.select("rank", "product_id", "popularity", "rows", "pairs", "bad_lines")
    if out_dir:
        bad.select("line_id", "file_name", "line_no", "line", "reason").write.mode("overwrite") \
            .parquet(f"{out_dir}/quarantine")
        report.write.mode("overwrite").parquet(f"{out_dir}/report")
        report = lines.sparkSession.read.parquet(f"{out_dir}/report")
    return report


def product_popularity_job(spark: SparkSession, data_dir: str, s: str = "United Kingdom", h: int = 10,
                           out_dir: str | None = None) -> DataFrame:
    """End-to-end popularity job over the raw export lines."""
    return popularity_job(_export_lines(spark, data_dir), s, h, out_dir)


EXPORT_POPULARITY_JOB_SQL = _FIELDS_SQL + """
, ok AS (SELECT f[2] AS product_id, CAST(f[4] AS INTEGER) AS quantity, CAST(f[7] AS INTEGER) AS customer_id,
                f[8] AS country FROM v WHERE reason IS NULL),
kept AS (SELECT * FROM ok WHERE quantity > 0 AND lower(country) = lower('United Kingdom')),
p AS (SELECT product_id, count(DISTINCT customer_id) AS popularity FROM kept GROUP BY 1)
SELECT CAST(rank AS INT) AS rank, product_id, popularity, (SELECT count(*) FROM ok) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT product_id, customer_id FROM kept)) AS pairs,
       (SELECT count(*) FROM v WHERE reason IS NOT NULL) AS bad_lines
FROM (SELECT *, row_number() OVER (ORDER BY popularity DESC, product_id) AS rank FROM p) WHERE rank <= 10
"""
