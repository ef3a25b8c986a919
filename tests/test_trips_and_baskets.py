"""Clean trips, new hub sites, companions and the sales table. All rows that tests build are made up."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from lodestar.operators import coverage
from lodestar.plans import baskets, exports, trips
from tests.conftest import duck, sf_dir, spark_vs_sql


@pytest.mark.parametrize("job, sql", [(trips.clean_pickups, trips.CLEAN_PICKUPS_SQL),
                                      (baskets.products_bought_together, baskets.COMPANIONS_SQL)])
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_jobs_equal_sql(spark, job, sql, sf):
    spark_vs_sql(job(spark, sf_dir(sf)), sql, sf_dir(sf))


def test_bad_fixes_and_trips_are_kept_as_tables(spark, tmp_path):
    found = trips.clean_pickups(spark, sf_dir("odd"), out_dir=str(tmp_path))
    bad = spark.read.parquet(f"{tmp_path}/bad_fixes.parquet").count()
    assert bad > 0 and spark.read.parquet(f"{tmp_path}/trips.parquet").count() == found.count()
    assert found.agg({"reports": "sum"}).first()[0] + bad == spark.read.parquet(f"{sf_dir('odd')}/pickups.parquet").count()


def test_sites_equal_plain_greedy(spark, monkeypatch):
    monkeypatch.setattr(coverage, "RESCORED", 2)
    r = random.Random(1)
    points = list({(r.randrange(40), r.randrange(40)) for _ in range(250)})
    weight = {p: r.randint(0, 4) for p in points}
    expected, left = [], {p for p in points if weight[p]}
    for _ in range(6):
        def covered(p):
            return {q for q in left if ((p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2) ** 0.5 <= 5}
        best = min(range(len(points)), key=lambda i: (-sum(weight[q] for q in covered(points[i])), i))
        gained = sum(weight[q] for q in covered(points[best]))
        left -= covered(points[best])
        expected.append((best, gained, sum(weight[q] for q in left)))
    rows = [(i, [float(x) for x in p], weight[p]) for i, p in enumerate(points)]
    df = spark.createDataFrame(rows, "ord long, features array<double>, weight long")
    found = coverage.greedy_sites(df, df.where("weight > 0"), 6, 5.0, 2)
    assert [(ord_, gained, left) for ord_, _, gained, left in found] == expected


def test_new_hub_sites_serve_what_no_hub_reaches(spark):
    found = trips.new_hub_sites(spark, sf_dir("sf0.001")).orderBy("site_rank").collect()
    near = "sqrt((t.lat - x.lat) * (t.lat - x.lat) + (t.lon - x.lon) * (t.lon - x.lon)) <= 0.030005"
    con = duck(sf_dir("sf0.001"))
    con.execute(f"CREATE TABLE trips AS {trips.CLEAN_PICKUPS_SQL}")
    con.execute(f"CREATE TABLE unserved AS SELECT * FROM trips t WHERE NOT EXISTS (SELECT 1 FROM hubs x WHERE {near})")
    for site in found:
        score = f"(SELECT count(*) FROM unserved t WHERE {near})"
        best = con.sql(f"SELECT point_id, {score} AS s FROM trips x ORDER BY s DESC, point_id LIMIT 1").fetchall()
        assert best == [(site.point_id, site.gained)]
        con.execute(f"DELETE FROM unserved t WHERE EXISTS (SELECT 1 FROM trips x WHERE point_id = {site.point_id} AND {near})")
        assert con.sql("SELECT count(*) FROM unserved").fetchall() == [(site.unserved_after,)]


def plain_sale(line_id, file_name, line):
    f = line.removesuffix("\r").split(",")
    if len(f) < 8:
        return None
    title, (quantity, ts, price, customer, country) = ",".join(f[2:-5]), f[-5:]
    title = title[1:-1] if len(title) > 1 and title[0] == title[-1] == '"' else title

    def whole(x):
        m = re.fullmatch(r" *(-?[0-9]+)(\.0)? *", x)
        return int(m[1]) if m and -2 ** 31 <= int(m[1]) < 2 ** 31 else None

    try:
        ts = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M") if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}", ts) else None
    except ValueError:
        ts = None
    if whole(quantity) is None or not ts or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", price) or (customer.strip(" ") and whole(customer) is None):
        return None
    return line_id, file_name, f[0], f[1], title, whole(quantity), ts, float(price), whole(customer), country


def test_sales_equal_plain_parsing(spark, tmp_path):
    found = exports.sales_export_load(spark, sf_dir("odd"), str(tmp_path)).collect()
    lines = duck(sf_dir("odd")).sql("SELECT line_id, file_name, line FROM invoice_text").fetchall()
    expected = [s for x in lines if (s := plain_sale(*x))]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert exports.SalesTable(spark, str(tmp_path)).rejected().count() == len(lines) - len(expected)


def test_new_and_changed_files_are_loaded(spark, tmp_path):
    def lines(*rows):
        return spark.createDataFrame([(i, f, i, line) for i, (f, line) in enumerate(rows)],
                                     "line_id long, file_name string, line_no int, line string")

    def sale(month, title):
        return f"1,A,{title},2,2031-{month}-01 10:00,1.5,,France"

    table = exports.SalesTable(spark, str(tmp_path / "sales"))
    first = [("a", sale("01", '"x, y"')), ("a", sale("02", "z")), ("b", sale("01", "b")), ("b", "junk")]
    assert table.load(lines(*first)) == 2
    assert table.load(lines(*first)) == 0
    assert sorted(r.title for r in table.sales().collect()) == ["b", "x, y", "z"]
    assert table.load(lines(("a", sale("03", "new")), *first[2:], ("c", sale("01", "c")))) >= 2
    assert sorted(r.title for r in table.sales().collect()) == ["b", "c", "new"]
    assert [(r.file_name, r.reason) for r in table.rejected().collect()] == [("b", "fields")]
