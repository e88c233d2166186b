"""Comparing a Spark query with the DuckDB SQL of its expected result.

Both results are normalised to plain Python values (timestamps as naive UTC,
floats rounded, nested rows as tuples) and compared as multisets of rows.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from importlib import resources

import duckdb

_EPOCH = dt.datetime(1970, 1, 1)

TABLES = ["voter_profiles", "candidate_profiles", "voter_feed", "ballot_casts", "vote_feed", "roll_changes"]


def expected_sql(name: str) -> str:
    return resources.files("ballotbox.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def expected_names() -> list[str]:
    folder = resources.files("ballotbox.plans").joinpath("sql")
    return sorted(p.name.removesuffix(".sql") for p in folder.iterdir() if p.name.endswith(".sql"))


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return int(value)
    if isinstance(value, (tuple, list)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Collect a DataFrame with timestamps as naive UTC, whatever the session zone."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    rows = df.select(*cols).collect()
    ts_fields = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    out = []
    for row in rows:
        values = []
        for name in df.columns:
            v = row[name]
            if name in ts_fields and v is not None:
                v = _EPOCH + dt.timedelta(microseconds=v)
            values.append(v)
        out.append(tuple(values))
    return df.columns, out


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_side, duck_side, limit: int = 5) -> str:
    """Empty when equal, else a short description of the differences."""
    (s_cols, s_rows), (d_cols, d_rows) = spark_side, duck_side
    if list(s_cols) != list(d_cols):
        return f"columns differ: {s_cols} vs {d_cols}"
    a, b = as_multiset(s_rows), as_multiset(d_rows)
    if a == b:
        return ""
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (f"rows: spark {sum(a.values())} duckdb {sum(b.values())}; "
            f"only in spark {only_s}; only in duckdb {only_d}")
