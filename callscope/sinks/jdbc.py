"""Appending calls to a relational table over JDBC, without duplicates on retry.

Each micro-batch is first written to a staging table tagged with its stream and batch id
(overwriting any earlier attempt of that batch).  A single statement run in
the database then copies the batch into the target unless the batch id is
already in the log table, and records it, in one transaction.  Rows flow
from the executors to the database; only the short commit statement is sent
from the Spark driver.  Address and credentials are arguments.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.schemas import CALL_TABLE_COLUMNS


def jdbc_properties(user: str | None, password: str | None, driver: str | None = None) -> dict:
    props = {}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    return props


def call_table_rows(calls: DataFrame) -> DataFrame:
    """Calls in the target table's column order: the callee before the caller."""
    return calls.select(*CALL_TABLE_COLUMNS)


def commit_statements(table: str, staging: str, log: str, stream_id: str, batch_id: int) -> list[str]:
    """SQL run in one transaction to move a staged batch into the target exactly once."""
    cols = ", ".join(CALL_TABLE_COLUMNS)
    name = "'" + stream_id.replace("'", "''") + "'"
    this = f"stream_id = {name} AND batch_id = {int(batch_id)}"
    return [
        f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} "
        f"WHERE {this} AND NOT EXISTS (SELECT 1 FROM {log} WHERE {this})",
        f"INSERT INTO {log} (stream_id, batch_id) SELECT {name}, {int(batch_id)} "
        f"WHERE NOT EXISTS (SELECT 1 FROM {log} WHERE {this})",
        f"DELETE FROM {staging} WHERE {this}",
    ]


def jdbc_append_writer(url: str, table: str, connect: Callable[[], Any], stream_id: str,
                       user: str | None = None, password: str | None = None,
                       driver: str | None = None, staging: str | None = None,
                       log: str | None = None):
    """A ``foreachBatch`` function appending each batch of calls once.

    ``connect`` returns a DB-API connection to the same database; it runs the
    commit statements.  Batch ids start at 0 with every checkpoint, so
    ``stream_id`` names the stream and its checkpoint; streams may share a
    table.  The staging table has the target's columns plus ``stream_id`` and
    ``batch_id``; the log table has these two.
    """
    staging = staging or f"{table}_staging"
    log = log or f"{table}_batches"
    props = jdbc_properties(user, password, driver)

    def write(batch: DataFrame, batch_id: int) -> None:
        staged = (call_table_rows(batch).withColumn("stream_id", F.lit(stream_id))
                  .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        *_, clear = commit_statements(table, staging, log, stream_id, batch_id)
        conn = connect()
        try:
            cur = conn.cursor()
            cur.execute(clear)
            conn.commit()
            staged.write.jdbc(url, staging, mode="append", properties=props)
            for stmt in commit_statements(table, staging, log, stream_id, batch_id):
                cur.execute(stmt)
            conn.commit()
        finally:
            conn.close()

    return write
