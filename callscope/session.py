"""Session helpers: a tuned local or cluster session and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "callscope", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with UTC time, AQE and skew-join handling switched on.

    On a cluster, leave ``master`` unset and let spark-submit choose it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster setting always wins.  ``fallback`` is used only where the
    setting is unset, and is then stored in the session so that
    ``DataFrame.checkpoint`` writes there as well.  A session that runs in a
    single process falls back to a temporary folder; on a cluster, where
    machines would not see each other's files, a missing setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if fallback is None and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            fallback = tempfile.mkdtemp(prefix="callscope-")
        if fallback is None:
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.conf.set("spark.checkpoint.dir", fallback)
        configured = fallback
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str, fallback: str | None = None) -> str:
    """A path below the shared checkpoint folder for lineage cuts and job state."""
    return os.path.join(checkpoint_dir(spark, fallback), name)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where a costly intermediate result feeds several branches: it is
    computed once, later stages read it back, and a lost executor does not
    send them back to the start of the lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and return the written copy.

    Like ``materialize``, but Spark knows the size of the copy when it plans:
    it broadcasts a small one, and splits the hot keys of a join with a large
    one, which it does not do for a side that is still an aggregate.
    """
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
