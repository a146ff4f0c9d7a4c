"""Jobs over records of the partitioned message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.text import utf8_or_null_text, utf8_text
from callscope.operators import routing, words
from callscope.sources import topics
from callscope.sources.tables import read_table

STATION_FEED = "station-feed"
WORD_FEED = "word-feed"
KV_FEED = "kv-feed"


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def topic_value_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return topics.topic_values(records(spark, folder), WORD_FEED)


def topic_pair_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return topics.topic_pairs(records(spark, folder), KV_FEED)


def topic_call_ingest(spark: SparkSession, folder: str) -> DataFrame:
    calls, _ = topics.topic_calls(records(spark, folder), STATION_FEED)
    return calls


def topic_call_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per parsed station in 5 s event-time windows (no record late)."""
    calls, _ = topics.topic_calls(records(spark, folder), STATION_FEED)
    t = F.col("call_time")
    start = t - F.pmod(t, F.lit(5000))
    return (calls.groupBy("sid", start.alias("s")).agg(F.count(F.lit(1)).alias("n"))
            .select("sid", F.timestamp_millis("s").alias("window_start"),
                    F.timestamp_millis(F.col("s") + 5000).alias("window_end"), "n"))


def topic_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    kv = records(spark, folder).filter(F.col("topic") == KV_FEED)
    return (kv.groupBy(utf8_or_null_text("key").alias("key"))
            .agg(F.count(F.lit(1)).alias("n")))


def latest_pairs(pairs: DataFrame) -> DataFrame:
    """Latest value per key by (msg_ts, partition_id, msg_offset); a partial aggregate."""
    order = F.struct("msg_ts", "partition_id", "msg_offset")
    best = F.max_by(F.struct("value", "msg_ts"), order)
    return pairs.groupBy("key").agg(best.alias("b")).select("key", "b.value", "b.msg_ts")


def topic_pair_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The key-value store's final content: latest value and time of every key."""
    kv = records(spark, folder).filter(F.col("topic") == KV_FEED).select(
        utf8_or_null_text("key").alias("key"), utf8_or_null_text("value").alias("value"),
        "msg_ts", "partition_id", "msg_offset")
    return latest_pairs(kv)


def connect_word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Word-count pairs from the key-value topic merged with bare words counting one."""
    recs = records(spark, folder)
    pairs = topics.int_pairs(recs, KV_FEED)
    bare = recs.filter((F.col("topic") == WORD_FEED) & F.col("value").isNotNull())
    return routing.connect_map(pairs, [F.col("word"), F.col("n")],
                               bare, [utf8_text("value").alias("word"),
                                      F.lit(1).cast("int").alias("n")])


def word_count_topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Last record published per word: the word and its total count as decimal text."""
    recs = records(spark, folder).filter(
        (F.col("topic") == WORD_FEED) & F.col("value").isNotNull())
    counts = words.word_counts(recs.select(utf8_text("value").alias("line")))
    return counts.select(F.col("word").alias("key"), F.col("n").cast("string").alias("value"))
