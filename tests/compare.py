"""Order-insensitive comparison of a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "calendario", "asignaciones", "deudas", "gestiones_bot", "gestiones_humanas", "gestiones_legado", "pagos",
    "homologacion_bot", "homologacion_humana", "homologacion_usuarios", "registro_ejecuciones",
]


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def diff(spark_df, con, sql: str) -> str | None:
    """None when both give the same columns and the same multiset of rows; else a short description."""
    names, expected = rows_of_sql(con, sql)
    if list(spark_df.columns) != names:
        return f"columns differ: spark={spark_df.columns} sql={names}"
    got = rows_of_spark(spark_df)
    a, b = Counter(got), Counter(expected)
    if a == b:
        return None
    extra, missing = list((a - b).elements()), list((b - a).elements())
    return f"rows spark={len(got)} sql={len(expected)}; only spark {extra[:3]}; only sql {missing[:3]}"
