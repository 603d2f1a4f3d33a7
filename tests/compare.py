"""Run expected-result SQL in DuckDB over a folder of tables and compare with Spark."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

TABLES = (
    "users", "profiles", "workspaces", "workspace_memberships", "workspace_invitations",
    "channels", "channel_memberships", "channel_invitations", "messages",
    "write_requests", "search_requests",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_sql(root: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duck(root)
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q")
    return sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=repr)


def rows_of_df(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def assert_same(df, root: str, sql: str):
    got = rows_of_df(df)
    want = rows_of_sql(root, sql, df.columns)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(want)} from SQL\nmissing: {missing}\nextra: {extra}"
        )
