"""Helpers for checking Spark jobs against SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import types as T

TABLES = ("raw_events", "intraday_lines", "session_store")


def duckdb_rows(sql: str, data_dir: str, columns: list[str], tables: dict[str, str] | None = None) -> list[tuple]:
    """Run `sql` in DuckDB with the folder's tables, and stored `tables` by name, as views; return the given columns."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, path in (tables or {}).items():
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    rel = con.sql(f"SELECT {', '.join(_quote(c) for c in columns)} FROM ({sql}) q")
    return rel.fetchall()


def _quote(c: str) -> str:
    return '"' + c.replace('"', '""') + '"'


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def flat_columns(df: DataFrame) -> list[str]:
    """Columns of atomic type (nested columns are compared separately, if at all)."""
    nested = (T.ArrayType, T.StructType, T.MapType)
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, nested)]


def compare(df: DataFrame, sql: str, data_dir: str, columns: list[str] | None = None, tables: dict[str, str] | None = None) -> dict:
    """Multiset comparison of a Spark result and a DuckDB result on the given columns."""
    columns = columns or flat_columns(df)
    left = Counter(tuple(_norm(v) for v in r) for r in df.select(*columns).collect())
    right = Counter(tuple(_norm(v) for v in r) for r in duckdb_rows(sql, data_dir, columns, tables))
    only_spark = left - right
    only_sql = right - left
    return {
        "spark_rows": sum(left.values()),
        "sql_rows": sum(right.values()),
        "only_spark": list(only_spark.items())[:5],
        "only_sql": list(only_sql.items())[:5],
        "equal": not only_spark and not only_sql,
    }
