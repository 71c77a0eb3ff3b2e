"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["price_marks", "storage_contracts", "contract_legs", "loan_book", "loan_updates",
          "pd_scores"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    frame = con.execute(sql).df()
    con.close()
    return frame


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns].astype(object).where(frame[columns].notna(), None)
    return [tuple(_norm(v) for v in row) for row in frame.itertuples(index=False)]


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, datetime.date) and isinstance(b, datetime.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(spark_df, sql: str, data_dir: str, key: list[str] | None = None,
                rel: float = 1e-9, abs_tol: float = 1e-6) -> int:
    """Assert that ``spark_df`` and the DuckDB result hold the same rows.

    Rows are matched after sorting on ``key`` (all columns when omitted);
    numbers compare with a relative and an absolute tolerance. Returns the row
    count.
    """
    got = spark_df.toPandas()
    want = duckdb_frame(sql, data_dir)
    columns = list(got.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    key = key or columns
    order = key + [c for c in columns if c not in key]
    got_rows = sorted(_rows(got, order), key=_sort_key)
    want_rows = sorted(_rows(want, order), key=_sort_key)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    for g, w in zip(got_rows, want_rows):
        for name, a, b in zip(order, g, w):
            assert _close(a, b, rel, abs_tol), (name, g, w)
    return len(got_rows)
