"""Rolling text files in time-bucket folders from a stream of calls."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callscope.functions.timefmt import utc_text
from callscope.schemas import CALL_FIELDS
from callscope.sinks.folders import publish_folders

# Folder name of a bucket: the hour of the clock column, in UTC.
BUCKET_FORMAT = "yyyy-MM-dd--HH"


def call_lines_by_bucket(calls: DataFrame, clock_col: str = "arrival_ts") -> DataFrame:
    """``bucket`` and ``line``: each call rendered as ``StationLog(...)``, nulls as ``null``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in CALL_FIELDS]
    line = F.concat(F.lit("StationLog("), F.concat_ws(",", *parts), F.lit(")"))
    return calls.select(utc_text(clock_col, BUCKET_FORMAT).alias("bucket"), line.alias("line"))


def write_hour_files(calls: DataFrame, path: str, batch: str, clock_col: str = "arrival_ts") -> None:
    """Write calls as UTF-8 lines into ``path/<hour>/<batch>/``, all files of an hour at once.

    Files are written out of sight and moved when they are complete.  Writing a
    batch again changes nothing.  Calls without arrival time go to ``unknown``.
    """
    staging = os.path.join(path, f"_{batch}-{uuid.uuid4().hex}")
    rows = call_lines_by_bucket(calls, clock_col).select(F.coalesce("bucket", F.lit("unknown")).alias("bucket"), "line")
    rows.write.partitionBy("bucket").option("lineSep", "\n").text(staging)
    publish_folders(calls.sparkSession, staging, path, batch)


def start_rolling_files(calls: DataFrame, path: str, checkpoint: str,
                        roll_interval: str = "2 seconds",
                        clock_col: str = "arrival_ts", available_now: bool = False) -> StreamingQuery:
    """Write UTF-8 lines under ``path/<hour>/``, closing files every ``roll_interval``.

    Every micro-batch writes and closes its own files, so no reader ever sees a
    partial file or line, and a batch repeated after a failure is written once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_hour_files(batch, path, f"batch-{batch_id:08d}", clock_col)

    trigger = {"availableNow": True} if available_now else {"processingTime": roll_interval}
    return (calls.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())
