"""Helpers shared by the tests: data folders, DuckDB views and row normalisation."""

import datetime
import os

import duckdb

DATA_DIR = os.environ["TEST_DATA_DIR"]

TABLES = ["call_records", "call_lines", "login_events", "text_lines", "topic_messages", "phone_book"]


def data_folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
