"""Rows in comparable form, and DuckDB results over the test tables."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

TABLES = (
    "movie_ratings", "movies", "hero_lines", "hero_names", "access_lines", "book_lines", "friends",
    "shop_orders", "station_obs", "tweets", "houses", "xy_points", "station_lines",
)


def normalize(v):
    """A comparable, hashable form of one value (floats to 10 significant digits)."""
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((normalize(k), normalize(x)) for k, x in v.items()))
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalize(x) for x in r) for r in records), key=repr)


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rows_of(rel.fetchall())


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, rows_of(df.collect())


def assert_same(df, sql: str, data_dir: str) -> None:
    cols, got = spark_rows(df)
    dcols, want = duck_rows(sql, data_dir)
    assert [c.lower() for c in cols] == [c.lower() for c in dcols]
    assert len(got) == len(want)
    assert got == want
