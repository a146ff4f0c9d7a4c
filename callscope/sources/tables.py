"""Read the named Parquet tables of a data folder with their fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from callscope import schemas


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; known tables get their declared schema."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_stream_table(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None,
                      table_is_folder: bool = False) -> DataFrame:
    """Read one table as a stream of Parquet files.

    A stream cannot start from a single file path, so a single-file table is
    read from its folder with a glob filter on the file name.  With
    ``table_is_folder`` the table path is a folder of part files, and new
    files appearing in it are streamed.
    """
    schema = schemas.TABLES[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if table_is_folder:
        return reader.parquet(table_path(folder, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
