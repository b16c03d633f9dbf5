"""Compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("adverts", "result_pages", "page_log", "detail_fields", "csv_exports",
          "valuation_requests", "region_codes", "category_codes")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    return v


def _same(a, b, rel=1e-6, abs_tol=1e-6):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _same(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df, con, sql: str, key: list[str] | None = None, rel=1e-6,
                     abs_tol=1e-6):
    """Rows of ``spark_df`` equal those of ``sql`` (as multisets, or keyed by ``key``)."""
    got = spark_df.toPandas()
    want = con.execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    order = key or cols
    def sort(df):
        keys = df[order].map(lambda v: (v is None or (isinstance(v, float) and math.isnan(v)), str(_norm(v))))
        idx = sorted(range(len(df)), key=lambda i: tuple(keys.iloc[i]))
        return df.iloc[idx].reset_index(drop=True)
    got, want = sort(got), sort(want)
    bad = []
    for i in range(len(got)):
        for c in cols:
            if not _same(got.at[i, c], want.at[i, c], rel, abs_tol):
                bad.append((i, c, got.at[i, c], want.at[i, c]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
