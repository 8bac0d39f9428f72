"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = (
    "beacons", "messages", "products", "ratings", "members", "follows",
    "profile_cells", "census_lines", "news", "lexicon",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6, structs: bool = False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        if structs:
            return tuple(norm(x, digits, structs) for x in v.values())
        return tuple(sorted((norm(k), norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits, structs) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(norm(float(x), digits) for x in v.toArray())
    return v


def rows_of_spark(df, digits: int = 6):
    return sorted((tuple(norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(root: str, sql: str, digits: int = 6):
    con = duck(root)
    cur = con.execute(sql)
    structs = ["STRUCT" in str(d[1]).upper() and "MAP" not in str(d[1]).upper() for d in cur.description]
    return sorted((tuple(norm(x, digits, st) for x, st in zip(r, structs)) for r in cur.fetchall()), key=repr)


def assert_same(df, root: str, sql: str, digits: int = 6):
    got = rows_of_spark(df, digits)
    want = rows_of_sql(root, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark  {g}\n duckdb {w}"
