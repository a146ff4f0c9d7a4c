"""Lines of text files, as a table or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``line``) of the text files under ``path`` (local or HDFS)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def stream_text_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files appearing under ``path`` as an unbounded stream of lines.

    Unlike a socket, a file source can replay after a restart: the checkpoint
    records which files were read.  Use ``trigger(availableNow=True)`` to read
    the files present and stop, a finite stream.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).withColumnRenamed("value", "line")
