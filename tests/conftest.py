"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pandas as pd
import pytest

from botwatch.session import build_session

PROJECT_TABLES = ["wiki_edits", "change_lines", "edit_log", "bot_filters"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[4]", 8, checkpoint_dir=str(tmp_path_factory.mktemp("checkpoint")))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the project tables of ``folder`` as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def canonical(df: pd.DataFrame) -> pd.DataFrame:
    """Order-free, type-tolerant form of a result: rounded doubles, None for nulls, sorted rows."""
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("float"):
            df[c] = df[c].round(9)
        elif str(df[c].dtype).startswith("datetime"):
            s = pd.to_datetime(df[c])
            df[c] = s.dt.tz_convert(None) if s.dt.tz is not None else s
    df = df.astype(object).where(df.notna(), None)
    df = df.map(lambda v: pd.Timestamp(v) if type(v) is dt.date else v)
    df = df.map(lambda v: int(v) if isinstance(v, float) and v.is_integer() else v)
    df = df.map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, (str, bytes)) else v)
    return df.sort_values(list(df.columns), key=lambda s: s.astype(str)).reset_index(drop=True)


def assert_same_rows(a: pd.DataFrame, b: pd.DataFrame) -> None:
    b = b.copy()
    b.columns = list(a.columns)
    ca, cb = canonical(a), canonical(b)
    assert len(ca) == len(cb), (len(ca), len(cb))
    for c in ca.columns:
        bad = ca[c].astype(str).values != cb[c].astype(str).values
        assert not bad.any(), (c, ca[c][bad].head(5).tolist(), cb[c][bad].head(5).tolist())
