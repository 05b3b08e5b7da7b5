"""Run reference SQL in DuckDB over the same Parquet tables and compare with a Spark result."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per ``<table>.parquet`` in ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(root).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def differences(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> list[str]:
    """Rows found on one side only, at most ``limit`` per side."""
    from collections import Counter

    a, b = Counter(spark_rows), Counter(sql_rows)
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    out = []
    if only_spark or only_sql:
        out.append(f"spark rows={len(spark_rows)} sql rows={len(sql_rows)}")
        out += [f"  spark only: {r}" for r in only_spark]
        out += [f"  sql only:   {r}" for r in only_sql]
    return out
