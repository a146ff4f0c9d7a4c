"""Publishing to a partitioned message log (Kafka), or to a folder in its place, from streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def count_records(counts: DataFrame, key_col: str = "word", value_col: str = "n") -> DataFrame:
    """Records to publish: the key as UTF-8 and the count as base-10 text."""
    return counts.select(F.col(key_col).cast("string").alias("key"),
                         F.col(value_col).cast("string").alias("value"))


def publish_stream(records: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                   output_mode: str = "update", options: dict[str, str] | None = None,
                   trigger: dict | None = None) -> StreamingQuery:
    """Write ``key, value`` records to a topic.

    Delivery is at least once; running counts are absolute totals, so a record
    repeated after a failure carries the same value and readers keeping the
    last value per key see no difference.
    """
    writer = (records.writeStream.format("kafka").outputMode(output_mode)
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic).option("checkpointLocation", checkpoint))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def publish_to_folder(records: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
                      trigger: dict | None = None) -> StreamingQuery:
    """Write ``key, value`` records to a folder that stands in for a topic, one part for each batch.

    A batch repeated after a failure replaces its part.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    writer = records.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def last_published(spark: SparkSession, path: str) -> DataFrame:
    """The last record of each key in a folder written by ``publish_to_folder``."""
    parts = spark.read.schema("key string, value string, batch_id bigint").parquet(path)
    return parts.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))
