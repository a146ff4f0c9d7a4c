"""Streaming ingest of call lines and log records with a quarantine.

Each micro-batch is classified once and written to two tables, the typed
calls and the quarantine, both partitioned by batch id and written with
overwrite, so a batch retried after a failure replaces its own output.  The
stream's checkpoint stores the consumed file list or log offsets, so a
restart neither skips nor repeats input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callscope.schemas import CALL_FIELDS
from callscope.sources.call_lines import classify_lines
from callscope.sources.topics import topic_calls


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def call_line_ingest_writer(calls_path: str, quarantine_path: str,
                            keep: tuple[str, ...] = ("seq", "arrival_ts"), strict: bool = False):
    """``foreachBatch`` function splitting raw lines into calls and quarantine.

    In strict mode the first bad line of a batch stops the query with an error
    before anything of that batch is written.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist()
        try:
            bad = classified.filter(~F.col("is_good")).select(*keep, "line")
            if strict:
                first = bad.orderBy(*keep[:1]).limit(1).collect()
                if first:
                    raise ValueError(f"line does not parse: {first[0].asDict()}")
            _write_batch(classified.filter("is_good").select(*keep, *CALL_FIELDS), calls_path, batch_id)
            _write_batch(bad, quarantine_path, batch_id)
        finally:
            classified.unpersist()
    return write


def start_call_line_ingest(lines: DataFrame, calls_path: str, quarantine_path: str,
                           checkpoint: str, strict: bool = False,
                           available_now: bool = False) -> StreamingQuery:
    """Run the call-line ingest on a stream of lines (``seq, arrival_ts, line``)."""
    writer = (lines.writeStream.foreachBatch(call_line_ingest_writer(calls_path, quarantine_path,
                                                                     strict=strict))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def topic_call_ingest_writer(calls_path: str, quarantine_path: str, topic: str = "station-feed"):
    """``foreachBatch`` function parsing call lines carried in a topic's values."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            calls, bad = topic_calls(batch, topic)
            _write_batch(calls, calls_path, batch_id)
            _write_batch(bad, quarantine_path, batch_id)
        finally:
            batch.unpersist()
    return write
