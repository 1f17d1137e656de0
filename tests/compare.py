"""Canonical comparison of a Spark result with a reference SQL result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        return float(v)
    if isinstance(v, int):
        return float(v) if abs(v) >= 10**15 else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        return tuple(_canon(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if hasattr(v, "item"):
        return _canon(v.item())
    return v


def _coarse(x):
    if isinstance(x, float):
        return f"{x:.5g}"
    return str(x)


def _sort_key(row):
    return tuple((x is None, _coarse(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def canonical_rows(records) -> list[tuple]:
    rows = [tuple(_canon(v) for v in r) for r in records]
    return sorted(rows, key=_sort_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, canonical_rows([tuple(r) for r in rows])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, canonical_rows(rel.fetchall())


def assert_same(spark_df, con, sql: str, label: str = "") -> int:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"{label}: columns {s_cols} != {d_cols}"
    if not same_rows(s_rows, d_rows):
        s_set, d_set = set(s_rows), set(d_rows)
        only_s = [r for r in s_rows if r not in d_set][:5]
        only_d = [r for r in d_rows if r not in s_set][:5]
        raise AssertionError(f"{label}: {len(s_rows)} vs {len(d_rows)} rows\n"
                             f"only spark: {only_s}\nonly sql: {only_d}")
    return len(s_rows)
