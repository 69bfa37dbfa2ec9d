"""Helpers for comparing job results with SQL run in DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(data_dir: str, sql: str):
    """Run ``sql`` in DuckDB with every Parquet table of ``data_dir`` as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    """Make Spark and DuckDB values comparable: dates and timestamps as ISO
    text, numpy scalars and arrays as Python values, NaN and NA as None."""
    import datetime as dt

    import numpy as np
    import pandas as pd

    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    return v


def rows_of(pdf, columns):
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same_rows(spark_df, oracle_pdf, key=None, rel=1e-6):
    """Compare a Spark result with an oracle result as multisets of rows,
    floats within a relative tolerance."""
    cols = spark_df.columns
    got = spark_df.toPandas()
    assert list(oracle_pdf.columns) == cols or set(oracle_pdf.columns) >= set(cols), (oracle_pdf.columns, cols)
    a = sorted(rows_of(got, cols), key=lambda r: tuple((x is None, str(x)) for x in r))
    b = sorted(rows_of(oracle_pdf, cols), key=lambda r: tuple((x is None, str(x)) for x in r))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} oracle {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            assert _close(x, y, rel), (ra, rb)


def _close(x, y, rel):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool) and not isinstance(y, bool):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-6)
    return x == y
