"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _flatten_spark(row, prefix=""):
    out = {}
    for k, v in row.asDict(recursive=False).items():
        name = f"{prefix}{k}"
        if hasattr(v, "asDict"):
            out.update(_flatten_spark(v, name + "__"))
        else:
            out[name] = v.asDict(recursive=True) if hasattr(v, "asDict") else v
    return out


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = [_flatten_spark(r) for r in df.collect()]
    cols = sorted(rows[0]) if rows else sorted(df.columns)
    return cols, Counter(tuple(_norm(r[c]) for c in cols) for r in rows)


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    cols = sorted(names)
    idx = [names.index(c) for c in cols]
    return cols, Counter(tuple(_norm(r[i]) for i in idx) for r in data)


def assert_same(df, con, sql: str, ignore: tuple[str, ...] = ()) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = sql_rows(con, sql)
    if ignore:
        keep_s = [i for i, c in enumerate(s_cols) if c not in ignore]
        keep_d = [i for i, c in enumerate(d_cols) if c not in ignore]
        s_rows = Counter({tuple(r[i] for i in keep_s): n for r, n in s_rows.items()})
        d_rows = Counter({tuple(r[i] for i in keep_d): n for r, n in d_rows.items()})
        s_cols = [s_cols[i] for i in keep_s]
        d_cols = [d_cols[i] for i in keep_d]
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    only_spark = s_rows - d_rows
    only_sql = d_rows - s_rows
    assert not only_spark and not only_sql, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_sql.values())} only in SQL, e.g. {list(only_sql)[:3]}")
