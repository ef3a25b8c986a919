"""Running totals, returns matched to sales, and detector runs compared. All rows that tests build are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from lodestar.functions.ranking import running
from lodestar.plans import detectors, returns
from pyspark.sql import functions as F
from tests.conftest import sf_dir, spark_vs_sql


@pytest.mark.parametrize("job, sql", [(returns.returns_to_sales, returns.RETURNS_SQL),
                                      (detectors.detector_run_check, detectors.RUN_GAPS_SQL)])
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_jobs_equal_sql(spark, job, sql, sf):
    spark_vs_sql(job(spark, sf_dir(sf)), sql, sf_dir(sf))


@pytest.mark.parametrize("before", [False, True])
def test_running_totals_of_a_key_in_many_partitions(spark, before):
    r = random.Random(3)
    rows = [("big" if i % 5 else f"k{i}", i, r.randint(-9, 9)) for i in range(600)]
    found = running(spark.createDataFrame(rows, "key string, at int, v int"), ["key"], ["at"],
                    {"total": ("sum", F.col("v")), "most": ("max", F.col("v"))}, before).collect()
    for key, at, _, total, most in found:
        own = [v for k, a, v in rows if k == key and (a < at if before else a <= at)]
        assert (total, most) == (sum(own), max(own, default=None))
    assert len(found) == len(rows)


def plain_matches(moves):
    """Serve each return of one item from a queue of the sales before it."""
    queue, found = [], []
    for _, invoice, quantity in sorted(moves):
        if quantity > 0:
            queue.append([invoice, quantity])
        while quantity < 0 and queue:
            units = min(-quantity, queue[0][1])
            found.append((invoice, queue[0][0], units))
            quantity += units
            queue[0][1] -= units
            if not queue[0][1]:
                queue.pop(0)
        if quantity < 0:
            found.append((invoice, None, -quantity))
    return found


def test_returns_equal_a_queue(spark):
    r = random.Random(5)
    start = dt.datetime(2031, 1, 1)
    moves = {(c, p): [(start + dt.timedelta(days=r.randrange(40)), f"i{i:03}", r.choice([-7, -3, -2, -1, 1, 2, 3, 5]))
                      for i in range(n)] for c, p, n in [(1, "a", 300), (1, "A", 40), (2, "a", 1), (3, "b", 25)]}
    rows = [(i, p, q, ts, c) for (c, p), own in moves.items() for ts, i, q in own]
    lines = spark.createDataFrame(rows + rows[:9] + [("x", "a", 4, start, None)],
                                  "invoice_no string, stock_code string, quantity int, invoice_ts timestamp, customer_id int")
    expected = [(c, p, *found) for (c, p), own in moves.items() for found in plain_matches(own)]
    assert sorted(map(tuple, returns.matched_returns(lines).collect()), key=str) == sorted(expected, key=str)
    assert returns.matched_returns(lines.limit(0)).count() == 0


def test_a_single_run_has_no_others(spark):
    events = spark.createDataFrame([(1, [0.0, 1.0]), (1, [2.0, 1.0])], "run_no int, features array<double>")
    assert detectors.run_gaps(events).count() == 0
    both = detectors.run_gaps(events.union(spark.createDataFrame([(2, [-0.0, 3.0])], events.schema)))
    assert sorted(map(tuple, both.collect())) == [(1, 1, 2, 0.5), (1, 2, 2, 1.0), (2, 1, 1, 0.5), (2, 2, 1, 1.0)]
