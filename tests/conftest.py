"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from lodestar.session import build_session, ensure_checkpoint_dir

TABLES = ["invoice_lines", "invoice_text", "pickups", "hubs", "detector_events", "point_text"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("lodestar-tests", master="local[8]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.driver.memory": "8g"})
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="lodestar-ckpt-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes, list, tuple)) and getattr(value, "ndim", 1) == 0:
        return _norm(value.item())
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return _norm(value.tolist())
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    return value


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Equal as multisets of rows; floats compared with a relative tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted(rows_of(actual), key=_key)
    e = sorted(rows_of(expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, (ra, re_)
                else:
                    assert math.isclose(va, ve, rel_tol=tol, abs_tol=tol), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def spark_vs_sql(spark_df, sql: str, data_dir: str, tol: float = 1e-9) -> None:
    actual = spark_df.toPandas()
    expected = duck(data_dir).sql(sql).to_arrow_table().to_pandas()
    expected.columns = list(actual.columns) if len(expected.columns) == len(actual.columns) else expected.columns
    assert_same_rows(actual, expected, tol)
