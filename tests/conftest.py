"""Shared fixtures: a local Spark session, test-data folders and a DuckDB checker.

The folder holding the sf0.001 / sf0.01 / sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as _dt
import math
import os
import pathlib
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="aulytics-test-")
    s = (SparkSession.builder.master("local[8]").appName("aulytics-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.driver.memory", "8g")
         .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    d = os.path.join(_data_root(), "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd-row table set")
    return d


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in pathlib.Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return _dt.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_matches_sql(spark_df, data_dir: str, sql: str, key: list[str] | None = None,
                       tol: float = 1e-6, ordered: bool = False) -> int:
    """Compare a Spark result with DuckDB running ``sql`` over the same tables."""
    got = spark_df.toPandas()
    want = duck(data_dir).execute(sql).fetchdf()
    cols = list(got.columns)
    assert list(want.columns) == cols, f"columns differ: {list(want.columns)} vs {cols}"
    g, w = _rows(got, cols), _rows(want, cols)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    if not ordered:
        if key:
            idx = [cols.index(k) for k in key]
            g.sort(key=lambda r: _sort_key([r[i] for i in idx] + list(r)))
            w.sort(key=lambda r: _sort_key([r[i] for i in idx] + list(r)))
        else:
            g.sort(key=_sort_key)
            w.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(g, w)):
        assert _close(a, b, tol), f"row {i} differs:\n spark {a}\n sql   {b}"
    return len(g)
