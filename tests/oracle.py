"""Compare a Spark job with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = [
    "src_users", "users_before", "src_repositories", "user_loads", "user_changes",
    "change_messages", "raw_events", "doc_users", "kv_strings", "kv_members",
    "replica_docs", "replica_strings", "replica_members",
]


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, as_json: bool = False):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if as_json and isinstance(value, str):
        try:
            return json.dumps(json.loads(value), sort_keys=True, ensure_ascii=False)
        except ValueError:
            return ("bad-json", value)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.value // 1000
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((value - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bytes):
        return value
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(records: list[dict], columns: list[str], json_columns: set[str]) -> Counter:
    out = Counter()
    for rec in records:
        out[tuple(_norm(rec[c], c in json_columns) for c in columns)] += 1
    return out


def spark_rows(df, json_columns: set[str]) -> tuple[list[str], Counter]:
    columns = df.columns
    records = [r.asDict() for r in df.collect()]
    return columns, rows_of(records, columns, json_columns)


def duck_rows(con, sql: str, columns: list[str], json_columns: set[str]) -> Counter:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    records = [dict(zip(names, row)) for row in rel.fetchall()]
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}"
    return rows_of(records, columns, json_columns)


def compare(df, con, sql: str, json_columns: set[str] = frozenset()) -> list[str]:
    """Differences between the Spark result and the SQL result, as readable lines."""
    columns, got = spark_rows(df, set(json_columns))
    want = duck_rows(con, sql, columns, set(json_columns))
    problems = []
    extra = got - want
    lost = want - got
    if extra or lost:
        problems.append(f"{sum(got.values())} rows from Spark, {sum(want.values())} from SQL")
        for row in list(extra)[:5]:
            problems.append(f"only Spark: {row}")
        for row in list(lost)[:5]:
            problems.append(f"only SQL:   {row}")
    return problems
