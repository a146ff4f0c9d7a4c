"""Partitioned message-log records (Kafka-shaped): reading and decoding.

A record has ``topic, partition_id, msg_offset, msg_ts, key, value`` with
binary key and value.  Live reads use Spark's Kafka source, whose columns are
renamed to this shape; the decoders below work on any frame of this shape,
batch or stream.  On a stream the checkpoint stores consumed offsets, so a
restart neither skips nor repeats records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.text import strict_int, utf8_or_null_text, utf8_text
from callscope.sources.call_lines import classify_lines


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: str,
               starting_offsets: str = "latest", stream: bool = True,
               options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to topics; with no stored position a stream starts at the latest offset."""
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        "topic",
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        "key", "value")


def topic_values(records: DataFrame, topic: str) -> DataFrame:
    """Values of one topic as text; a null value stays null; keys are ignored."""
    return (records.filter(F.col("topic") == topic)
            .select("partition_id", "msg_offset", utf8_text("value").alias("value")))


def topic_pairs(records: DataFrame, topic: str) -> DataFrame:
    """Key and value of one topic as text; a missing key or value becomes ``null`` text."""
    return (records.filter(F.col("topic") == topic)
            .select("partition_id", "msg_offset",
                    utf8_or_null_text("key").alias("key"),
                    utf8_or_null_text("value").alias("value")))


def topic_calls(records: DataFrame, topic: str = "station-feed") -> tuple[DataFrame, DataFrame]:
    """Call lines carried in a topic's values, parsed into (calls, quarantine).

    A null value is bad.  Calls carry ``partition_id, msg_offset, msg_ts`` and the
    six call fields; the quarantine carries ``partition_id, msg_offset, value``.
    """
    lines = (records.filter(F.col("topic") == topic)
             .select("partition_id", "msg_offset", "msg_ts",
                     utf8_text("value").alias("line"), F.col("value").alias("raw_value")))
    classified = classify_lines(lines)
    calls = classified.filter("is_good").select(
        "partition_id", "msg_offset", "msg_ts",
        "sid", "call_out", "call_in", "call_type", "call_time", "duration")
    bad = classified.filter(~F.col("is_good")).select(
        "partition_id", "msg_offset", F.col("raw_value").alias("value"))
    return calls, bad


def int_pairs(records: DataFrame, topic: str) -> DataFrame:
    """Records whose key and value are valid UTF-8 and whose value is a base-10 INT."""
    rows = records.filter((F.col("topic") == topic) & F.col("key").isNotNull() & F.col("value").isNotNull())
    key_text = F.col("key").cast("string")
    value_text = F.col("value").cast("string")
    valid = F.is_valid_utf8(key_text) & F.is_valid_utf8(value_text)
    return (rows.filter(valid)
            .select(key_text.alias("word"), strict_int(value_text).alias("n"))
            .filter(F.col("n").isNotNull()))
