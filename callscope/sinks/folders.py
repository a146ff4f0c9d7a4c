"""Publish folders of finished files with one rename each."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def publish_folders(spark: SparkSession, staging: str, target: str, name: str) -> None:
    """Move each folder ``staging/<column>=<value>`` to ``target/<value>/<name>`` and remove ``staging``.

    ``staging`` must have been written by the caller in this run.  A folder
    that is already there was published by an earlier try of the same work, so
    it is kept.  Readers see a folder whole or not at all, as long as the file
    system renames in one step.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    files = path(staging).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in files.listStatus(path(staging)):
        if status.isDirectory():
            value = status.getPath().getName().partition("=")[2]
            folder, final = path(os.path.join(target, value)), path(os.path.join(target, value, name))
            files.mkdirs(folder)
            if not files.exists(final) and not files.rename(status.getPath(), final):
                raise OSError(f"cannot publish {final}")
    files.delete(path(staging), True)
