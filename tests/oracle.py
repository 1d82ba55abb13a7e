"""Comparison of Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import duckdb
from pyspark.sql import DataFrame

TABLES = ("members", "member_events", "member_attributes", "devices", "daily_activity", "geo_states",
          "device_activity", "mail_events", "member_panels", "locations", "campaigns", "connector_mappings",
          "mapping_snapshots", "device_logins")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)


def assert_matches(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    got = rows(df)
    assert len(got) == len(expected)
    assert got == expected
