"""Shared test helpers: DuckDB views over a snapshot and order-free comparison."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

from shelflife.sources.tables import ALL_TABLES


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(values) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in values)


def spark_rows(df) -> Counter:
    return rows([tuple(r) for r in df.collect()])


def assert_same(spark_df, con, sql):
    got = spark_rows(spark_df)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = rows(cur.fetchall())
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
