"""Product popularity: distinct buyers per product among the lines kept for a country.

A country argument ``s`` keeps lines with quantity > 0 whose country equals ``s`` ignoring
case (spaces and accents count as written, a null country never matches). The argument
``"all"`` (any case) keeps every line whatever its quantity or country, zero and negative
quantities included; ``positive_only=True`` applies the quantity test to ``"all"`` too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.ranking import top_k, top_k_per_group, with_position

LINE_COLUMNS = ["invoice_no", "stock_code", "description", "quantity", "invoice_ts",
                "unit_price", "customer_id", "country", "ingest_ts"]


def is_all(s: str) -> bool:
    return s.lower() == "all"


def keep_condition(s: str, positive_only: bool = False, quantity: str = "quantity",
                   country: str = "country") -> Column:
    """The predicate of lines kept for ``s``; resolved when the plan is built, not per row."""
    if is_all(s):
        return F.col(quantity) > 0 if positive_only else F.lit(True)
    return (F.col(quantity) > 0) & (F.lower(F.col(country)) == F.lower(F.lit(s)))


def filter_transactions(lines: DataFrame, s: str, positive_only: bool = False) -> DataFrame:
    """Kept lines for ``s``, repeats kept, with the argument as column ``s``."""
    kept = lines.where(keep_condition(s, positive_only))
    return kept.select(F.lit(s).alias("s"), *LINE_COLUMNS)


def product_customer_pairs(lines: DataFrame, s: str, positive_only: bool = False,
                           product: str = "stock_code", customer: str = "customer_id") -> DataFrame:
    """Distinct (product, customer) pairs among kept lines with a customer."""
    kept = lines.where(keep_condition(s, positive_only) & F.col(customer).isNotNull())
    return kept.select(product, customer).distinct()


def dataset_counts(lines: DataFrame, arguments: Sequence[str], positive_only: bool = False,
                   product: str = "stock_code", customer: str = "customer_id") -> DataFrame:
    """One row per argument: all lines of the table and distinct pairs among its kept lines.

    Every argument is counted in the same single scan and aggregation.
    """
    pair = F.struct(F.col(product), F.col(customer))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, s in enumerate(arguments):
        keep = keep_condition(s, positive_only) & F.col(customer).isNotNull()
        aggs.append(F.count_distinct(F.when(keep, pair)).alias(f"p{i}"))
    counted = lines.agg(*aggs)
    rows = [F.struct(F.lit(s).alias("s"), F.col("rows").cast("long").alias("rows"),
                     F.col(f"p{i}").cast("long").alias("pairs")) for i, s in enumerate(arguments)]
    return counted.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def product_popularity(lines: DataFrame, s: str = "all", positive_only: bool = False,
                       product: str = "stock_code", customer: str = "customer_id") -> DataFrame:
    """Distinct customers per product among kept lines with a customer.

    Planned as a partial aggregate on (product, customer), a shuffle on the pair, then a
    partial count per product: a product holding a tenth of the lines is spread by customer.
    """
    kept = lines.where(keep_condition(s, positive_only) & F.col(customer).isNotNull())
    return kept.groupBy(product).agg(F.count_distinct(customer).cast("long").alias("popularity"))


def product_popularity_direct(pairs: DataFrame, product: str = "stock_code") -> DataFrame:
    """Popularity as the number of distinct pairs of each product."""
    return pairs.groupBy(product).agg(F.count(F.lit(1)).cast("long").alias("popularity_direct"))


def popularity_order(product: str = "stock_code", value: str = "popularity") -> list[Column]:
    """Most popular first; ties by product code in code-point order."""
    return [F.col(value).desc(), F.col(product).asc()]


def top_products(popularity: DataFrame, h: int, product: str = "stock_code") -> DataFrame:
    """The ``h`` most popular products with rank 1..h."""
    if h < 0:
        raise ValueError("H must be >= 0")
    ranked = top_k(popularity, popularity_order(product), h)
    return ranked.select("rank", product, "popularity")


def popularity_listing(lines: DataFrame, s: str, positive_only: bool = False,
                       product: str = "stock_code", customer: str = "customer_id") -> DataFrame:
    """Every product of ``s`` with both popularity figures, positioned in code-point order."""
    pop = product_popularity(lines, s, positive_only, product, customer)
    direct = product_popularity_direct(
        product_customer_pairs(lines, s, positive_only, product, customer), product)
    both = pop.join(direct, product)
    listed = with_position(both, [product]).withColumn("position", F.col("position").cast("int"))
    return listed.select("position", product, "popularity", "popularity_direct")


def popularity_report(lines: DataFrame, s: str, h: int, product: str = "stock_code",
                      customer: str = "customer_id") -> DataFrame:
    """The report for one argument: counts plus the top ``h`` or, for ``h == 0``, the listing."""
    if h < 0:
        raise ValueError("H must be >= 0; use dataset_counts for the counts alone")
    counts = dataset_counts(lines, [s], product=product, customer=customer).select("rows", "pairs")
    pop = product_popularity(lines, s, product=product, customer=customer)
    if h > 0:
        listed = top_products(pop, h, product).withColumnRenamed("rank", "position")
    else:
        listed = with_position(pop, [product]).withColumn("position", F.col("position").cast("int"))
    # The counts are one row.
    out = listed.crossJoin(F.broadcast(counts))
    return out.select(F.lit(s).alias("s"), F.lit(h).cast("int").alias("h"), "rows", "pairs",
                      F.col("position").cast("int").alias("position"), product, "popularity")


def country_key(country: str = "country") -> Column:
    """Country lower-cased and nothing else: spaces and accents are kept."""
    return F.lower(F.col(country))


def country_product_popularity(lines: DataFrame) -> DataFrame:
    """Distinct customers per (country key, product) over positive lines with a country."""
    kept = lines.where((F.col("quantity") > 0) & F.col("customer_id").isNotNull()
                       & F.col("country").isNotNull())
    return (kept.groupBy(country_key().alias("country_key"), "stock_code")
            .agg(F.count_distinct("customer_id").cast("long").alias("popularity")))


def top_products_per_country(lines: DataFrame, h: int) -> DataFrame:
    """The ``h`` most popular products of every country key."""
    pop = country_product_popularity(lines)
    ranked = top_k_per_group(pop, ["country_key"], popularity_order(), h, salt_key=["stock_code"])
    return ranked.select("country_key", "rank", "stock_code", "popularity")


def country_dataset_counts(lines: DataFrame) -> DataFrame:
    """Per country key (null countries together): lines, positive lines and distinct pairs."""
    positive = F.col("quantity") > 0
    pair = F.when(positive & F.col("customer_id").isNotNull(),
                  F.struct(F.col("stock_code"), F.col("customer_id")))
    return (lines.groupBy(country_key().alias("country_key"))
            .agg(F.count(F.lit(1)).cast("long").alias("lines"),
                 F.count(F.when(positive, F.lit(1))).cast("long").alias("kept_lines"),
                 F.count_distinct(pair).cast("long").alias("pairs")))


def positive_buyer_lines(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("quantity") > 0) & F.col("customer_id").isNotNull())


def monthly_product_popularity(lines: DataFrame) -> DataFrame:
    """Distinct customers per product and calendar month of sale."""
    month = F.trunc(F.to_date("invoice_ts"), "month").alias("month")
    return (positive_buyer_lines(lines).groupBy(month, "stock_code")
            .agg(F.count_distinct("customer_id").cast("long").alias("popularity")))


def weekly_top_products(lines: DataFrame, h: int) -> DataFrame:
    """The ``h`` most popular products of each week (weeks start on Monday)."""
    week = F.date_trunc("week", F.col("invoice_ts")).cast("date").alias("week")
    pop = (positive_buyer_lines(lines).groupBy(week, "stock_code")
           .agg(F.count_distinct("customer_id").cast("long").alias("popularity")))
    ranked = top_k_per_group(pop, ["week"], popularity_order(), h, salt_key=["stock_code"])
    return ranked.select("week", "rank", "stock_code", "popularity")


def approx_product_popularity(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per product; one small sketch per product."""
    return (positive_buyer_lines(lines).groupBy("stock_code")
            .agg(F.greatest(F.approx_count_distinct("customer_id", rsd), F.lit(1))
                 .cast("long").alias("popularity_estimate")))


def approx_top_products(lines: DataFrame, h: int, rsd: float = 0.01) -> DataFrame:
    """The top ``h`` products by estimated distinct buyers."""
    est = approx_product_popularity(lines, rsd)
    ranked = top_k(est, popularity_order(value="popularity_estimate"), h)
    return ranked.select("rank", "stock_code", "popularity_estimate")


def approx_dataset_counts(lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact line count and a HyperLogLog++ estimate of distinct pairs under ``"all"``."""
    pair = F.when(F.col("customer_id").isNotNull(),
                  F.concat_ws("\u0001", F.col("stock_code"), F.col("customer_id").cast("string")))
    return lines.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                     F.approx_count_distinct(pair, rsd).cast("long").alias("pairs_estimate"))


def invoice_lines_dedup(lines: DataFrame) -> DataFrame:
    """One row per distinct line (nulls equal) with its number of copies."""
    return lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).cast("long").alias("copies"))
