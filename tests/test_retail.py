"""Popularity jobs against their DuckDB statements, plus the laws between them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodestar.plans import retail
from tests.conftest import duck, sf_dir, spark_vs_sql

CASES = [
    (retail.filter_transactions, retail.KEPT_LINES_SQL),
    (retail.product_customer_pairs, retail.BUYER_PAIRS_SQL),
    (retail.dataset_counts, retail.LINE_AND_PAIR_COUNTS_SQL),
    (retail.product_popularity, retail.ALL_LINES_POPULARITY_SQL),
    (retail.product_popularity_positive_only, retail.POSITIVE_POPULARITY_SQL),
    (retail.top_products, retail.COUNTRY_TOP_PRODUCTS_SQL),
    (retail.popularity_listing, retail.COUNTRY_LISTING_SQL),
    (retail.popularity_report, retail.POPULARITY_REPORT_SQL),
    (retail.country_product_popularity, retail.COUNTRY_POPULARITY_SQL),
    (retail.top_products_per_country, retail.TOP_PER_COUNTRY_SQL),
    (retail.country_dataset_counts, retail.COUNTRY_COUNTS_SQL),
    (retail.monthly_product_popularity, retail.MONTHLY_POPULARITY_SQL),
    (retail.weekly_top_products, retail.WEEKLY_TOP_SQL),
    (retail.invoice_lines_dedup, retail.LINE_COPIES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    spark_vs_sql(job(spark, sf_dir(sf)), sql, sf_dir(sf))


def test_popularity_sums_to_pairs(spark):
    d = sf_dir("odd")
    total = retail.product_popularity(spark, d).agg(F.sum("popularity")).first()[0]
    pairs = {r.s: r.pairs for r in retail.dataset_counts(spark, d).collect()}
    assert total == pairs["all"]
    assert pairs["Atlantis"] == 0


def test_negative_h_is_an_error(spark):
    with pytest.raises(ValueError):
        retail.popularity_report(spark, sf_dir("odd"), runs=(("all", -1),))


def _exact(d):
    return {r[0]: r[1] for r in duck(d).execute(retail.POSITIVE_POPULARITY_SQL).fetchall()}


def test_approx_popularity_bounds(spark):
    d = sf_dir("odd")
    exact = _exact(d)
    est = {r.stock_code: r.popularity_estimate for r in retail.approx_product_popularity(spark, d).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[p] - c) <= 0.15 * c + 1 for p, c in exact.items())
    assert sum(abs(est[p] - c) <= 0.05 * c + 1 for p, c in exact.items()) >= 0.99 * len(exact)


def test_approx_top_products_bounds(spark):
    d = sf_dir("odd")
    exact = _exact(d)
    h = 20
    c_star = sorted(exact.values(), reverse=True)[h - 1]
    rows = retail.approx_top_products(spark, d, h).collect()
    listed = [r.stock_code for r in rows]
    assert len(listed) == len(set(listed)) == h
    assert all(exact[p] >= 0.9 * c_star for p in listed)
    assert all(p in listed for p, c in exact.items() if c >= 1.1 * c_star)


def test_approx_dataset_counts_bounds(spark):
    d = sf_dir("odd")
    row = retail.approx_dataset_counts(spark, d).first()
    n, p = duck(d).execute(
        "SELECT (SELECT count(*) FROM invoice_lines), count(*) FROM (SELECT DISTINCT stock_code, "
        "customer_id FROM invoice_lines WHERE customer_id IS NOT NULL)").fetchall()[0]
    assert row.rows == n
    assert abs(row.pairs_estimate - p) <= 0.02 * p
