"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("song_feed", "feed_deliveries", "load_runs", "load_run_log", "table_contracts")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _key(row):
    # Lists may hold None, which has no order, so they sort by their text.
    return tuple((x is None, repr(type(x)), 0 if x is None else repr(x) if isinstance(x, tuple) else x) for x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def diff(spark_df, con, sql, limit=5):
    """None when equal; otherwise a short description of the first differences."""
    cols, expected = duck_rows(con, sql)
    if list(spark_df.columns) != list(cols):
        return f"columns differ: spark={spark_df.columns} sql={cols}"
    got = normalise(spark_rows(spark_df))
    exp = normalise(expected)
    if got == exp:
        return None
    gs, es = set(got), set(exp)
    only_got = [r for r in got if r not in es][:limit]
    only_exp = [r for r in exp if r not in gs][:limit]
    return f"rows differ: spark={len(got)} sql={len(exp)}\n only spark: {only_got}\n only sql: {only_exp}"
