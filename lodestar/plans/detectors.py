"""Checks of detector events before they are clustered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.ranking import running
from lodestar.sources.tables import read_table, stored
from lodestar.sources.text import vector_reason


def run_gaps(events: DataFrame) -> DataFrame:
    """``run_no, feature, events, gap``: how far each run's values of a feature lie from those of all other runs.

    The gap is the largest difference, at any value, between the shares of events up to that value (the two-sample
    Kolmogorov-Smirnov distance). Takes ``run_no, features``, vectors of one length. A single run gives no rows.

    While a run's own share stands still, that of the others only grows, so the gap lies at one of the run's
    values or just below one. Equal values of a run are counted before they are sorted.
    """
    values = events.select("run_no", F.posexplode("features").alias("place", "x")).select(
        "run_no", (F.col("place") + 1).alias("feature"), (F.col("x") + F.lit(0.0)).alias("x"))
    held = stored(values.groupBy("feature", "x", "run_no").agg(F.count(F.lit(1)).alias("n")))
    of_all = running(held.groupBy("feature", "x").agg(F.sum("n").alias("n_x")), ["feature"], ["x"], {"upto": ("sum", F.col("n_x"))})
    of_run = running(held, ["feature", "run_no"], ["x"], {"own": ("sum", F.col("n"))})
    sizes = events.groupBy("run_no").agg(F.count(F.lit(1)).alias("events"))
    total = sizes.agg(F.sum("events").alias("total"))

    def difference(own, upto):
        return F.abs(own / F.col("events") - (upto - own) / (F.col("total") - F.col("events")))

    at = difference(F.col("own"), F.col("upto"))
    below = difference(F.col("own") - F.col("n"), F.col("upto") - F.col("n_x"))
    return (of_run.join(of_all, ["feature", "x"]).join(sizes.crossJoin(total).where("events < total"), "run_no")
            .groupBy("run_no", "feature", "events").agg(F.max(F.greatest(at, below)).alias("gap")))


def detector_run_check(spark: SparkSession, data_dir: str, dim: int = 7) -> DataFrame:
    """The gap of every run and feature, over all events with a valid vector."""
    events = read_table(spark, data_dir, "detector_events")
    return run_gaps(events.where(vector_reason(F.col("features"), dim).isNull()).select("run_no", "features"))


RUN_GAPS_SQL = """
WITH valid AS (
  SELECT run_no, features FROM detector_events
  WHERE len(features) = 7 AND list_count(features) = 7 AND len(list_filter(features, lambda x: NOT isfinite(x))) = 0
), vals AS (
  SELECT run_no, i AS feature, features[i] + 0.0 AS x FROM valid, range(1, 8) t(i)
), sizes AS (SELECT run_no, count(*) AS events, (SELECT count(*) FROM valid) AS total FROM valid GROUP BY run_no),
shares AS (
  SELECT p.feature, p.x, s.run_no, s.events, s.total, count(*) FILTER (WHERE v.run_no = s.run_no) AS own, count(*) AS upto
  FROM (SELECT DISTINCT feature, x FROM vals) p JOIN vals v ON v.feature = p.feature AND v.x <= p.x CROSS JOIN sizes s
  WHERE s.events < s.total GROUP BY ALL
)
SELECT run_no, CAST(feature AS INT) AS feature, events, max(abs(own / events - (upto - own) / (total - events))) AS gap
FROM shares GROUP BY run_no, feature, events
"""
