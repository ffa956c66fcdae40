"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck(sql: str, data_dir: str, tables: list[str] | None = None) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    names = tables or [f[:-8] for f in os.listdir(data_dir) if f.endswith(".parquet")]
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{data_dir}/{n}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        vals = []
        for v in rec:
            if v is pd.NaT:
                v = None
            elif not isinstance(v, (list, dict)) and pd.isna(v) if not hasattr(v, "__len__") or isinstance(v, str) else False:
                v = None
            v = _norm_value(v)
            if hasattr(v, "isoformat") and not isinstance(v, str):
                v = pd.Timestamp(v).to_pydatetime()
                if getattr(v, "tzinfo", None) is not None:
                    v = v.replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return out


def _key(t):
    return tuple((0, "") if x is None else (1, str(x)) for x in t)


def same(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df, duck_df: pd.DataFrame, ordered: bool = False) -> None:
    left = rows(spark_df.toPandas())
    right = rows(duck_df)
    assert len(left) == len(right), f"row counts differ: spark={len(left)} duckdb={len(right)}"
    if not ordered:
        left = sorted(left, key=_key)
        right = sorted(right, key=_key)
    for i, (x, y) in enumerate(zip(left, right)):
        assert len(x) == len(y), f"column counts differ at row {i}"
        for a, b in zip(x, y):
            assert same(a, b), f"row {i} differs: spark={x} duckdb={y}"
