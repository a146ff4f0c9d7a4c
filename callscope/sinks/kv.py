"""Key-value store sinks: a hash of word counts and a latest-value-per-key store.

The store is reached through a small client with ``hset``, ``hmget`` and
``pipeline`` methods, the subset of the Redis client used here.  Writes run
in ``foreachPartition``: one client per partition, closed at its end, and one
pipelined round trip per ``BATCH_ROWS`` rows, never through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from itertools import islice
from typing import Any, Protocol

from pyspark.sql import DataFrame, Row


#: Rows held in a task and sent to the store together.
BATCH_ROWS = 10_000


class HashClient(Protocol):
    def hset(self, name: str, key: str, value: str) -> Any: ...

    def hmget(self, name: str, keys: list[str]) -> list[Any]: ...

    def pipeline(self) -> Any: ...

    def close(self) -> None: ...


ClientFactory = Callable[[], HashClient]


def redis_factory(host: str = "localhost", port: int = 6379, db: int = 0,
                  password: str | None = None) -> ClientFactory:
    """A factory of Redis clients; host, port and database are arguments."""
    def make() -> HashClient:
        import redis
        return redis.Redis(host=host, port=port, db=db, password=password, decode_responses=True)
    return make


def _batches(rows: Iterable[Row]) -> Iterator[list[Row]]:
    rows = iter(rows)
    while batch := list(islice(rows, BATCH_ROWS)):
        yield batch


def upsert_hash(df: DataFrame, hash_name: str, field_col: str, value_col: str,
                factory: ClientFactory) -> None:
    """Overwrite ``field -> value`` in one hash for every row (last value per field wins).

    Values are written as text.  For a stream call it from ``foreachBatch`` on
    update-mode output: every batch carries absolute totals, so a replayed
    batch rewrites the same values.
    """
    def write(rows: Iterable[Row]) -> None:
        with closing(factory()) as client:
            for batch in _batches(rows):
                pipe = client.pipeline()
                for r in batch:
                    pipe.hset(hash_name, r[field_col], str(r[value_col]))
                pipe.execute()

    df.select(field_col, value_col).foreachPartition(write)


def upsert_latest(df: DataFrame, hash_name: str, key_col: str, value_col: str,
                  order_cols: list[str], factory: ClientFactory) -> None:
    """Keep the latest value per key; a replayed or older record never replaces a newer one.

    Each key's order (for example message time, partition and offset) is kept
    in a companion hash ``<hash_name>:order``; a value is written only when
    its order is larger.  Rows are first reduced to the latest per key and
    partitioned by key, so one task owns each key.
    """
    from callscope.operators.dedup import latest_by_key
    order_hash = f"{hash_name}:order"
    cols = [key_col, value_col, *order_cols]
    latest = latest_by_key(df.select(*cols).withColumn("__o", _order_text(order_cols)),
                           [key_col], "__o").repartition(key_col)

    def write(rows: Iterable[Row]) -> None:
        with closing(factory()) as client:
            for batch in _batches(rows):
                current = client.hmget(order_hash, [r[key_col] for r in batch])
                pipe = client.pipeline()
                for r, cur in zip(batch, current):
                    if cur is None or r["__o"] > cur:
                        pipe.hset(hash_name, r[key_col], r[value_col])
                        pipe.hset(order_hash, r[key_col], r["__o"])
                pipe.execute()

    latest.foreachPartition(write)


def _order_text(order_cols: list[str]):
    """A text that sorts like the order columns (fixed-width numbers joined by '|')."""
    from pyspark.sql import functions as F
    parts = []
    for c in order_cols:
        parts.append(F.lpad(F.unix_micros(F.col(c)).cast("string"), 20, "0")
                     if c.endswith("_ts") else F.lpad(F.col(c).cast("string"), 20, "0"))
    return F.concat_ws("|", *parts)
