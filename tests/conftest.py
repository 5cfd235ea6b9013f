"""Shared fixtures: one local Spark session, the test-data folders, DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("pings", "uploads", "osm_nodes", "osm_ways", "roads", "track_files",
          "saved_edge_results")


def data_dir(name: str) -> str:
    """A folder of test tables (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``) under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = (SparkSession.builder.master("local[*]").appName("roadtrace-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.adaptive.enabled", "true")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadtrace-test-"))
    yield s


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET enable_progress_bar = false")
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        t = pd.Timestamp(v)
        return t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row: tuple):
    return tuple((0, "") if x is None else (1, x) if not isinstance(x, float)
                 else (1, round(x, 6)) for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     abs_tol: float = 1e-9, ordered: bool = False) -> None:
    """Equal multisets of rows (or equal sequences when ``ordered``), doubles within tolerance."""
    cols = list(expected.columns)
    assert list(actual.columns) == cols, (list(actual.columns), cols)
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    assert len(a) == len(e), (len(a), len(e))
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    bad = []
    for ra, re_ in zip(a, e):
        for x, y, c in zip(ra, re_, cols):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                if not math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol):
                    bad.append((c, ra, re_))
                    break
            elif x != y:
                bad.append((c, ra, re_))
                break
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
