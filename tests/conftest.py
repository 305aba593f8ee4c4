"""Shared fixtures: one local Spark session and DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from laptrace.session import local_session

TABLES = ["samples", "sessions", "cars", "tracks", "drivers", "track_corners"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="laptrace-tests")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="laptrace-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request) -> str:
    """The regular tables, and a small copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).df()


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(df: pd.DataFrame, cols: list[str], key: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    idx = [cols.index(k) for k in key]
    return sorted(out, key=lambda r: tuple((r[i] is None, r[i] if r[i] is not None else 0) for i in idx))


def assert_frames_match(spark_df, sql_df: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_: float = 1e-9,
                        rounding: dict[str, int] | None = None):
    """Same columns, same keys and values equal within tolerance.

    ``rounding`` names columns rounded to n decimals; a value may then differ
    by one unit in the last place, where two engines break a decimal tie
    differently.
    """
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert list(sql_df.columns) == cols, f"columns differ: {cols} vs {list(sql_df.columns)}"
    assert len(got) == len(sql_df), f"row counts differ: spark {len(got)} vs sql {len(sql_df)}"
    a = rows_of(got, cols, key)
    b = rows_of(sql_df, cols, key)
    rounding = rounding or {}
    bad = []
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            tol = abs_ + (10.0 ** -rounding[c] * 1.0000001 if c in rounding else 0.0)
            if isinstance(x, tuple) or isinstance(y, tuple):
                ok = x == y
            else:
                ok = _close(x, y, rel, tol)
            if not ok:
                bad.append((c, ra, rb))
                break
        if len(bad) > 5:
            break
    assert not bad, f"{len(bad)}+ mismatches, first: {bad[:3]}"
