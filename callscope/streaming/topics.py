"""Streams that read a topic of the message log: running word counts and window counts.

The input has the shape of ``callscope.sources.topics``, from Kafka or from
files.  The checkpoint stores how far it was read, so a restart neither skips
nor repeats records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import utf8_text
from callscope.sinks.topic import count_records
from callscope.sources.topics import topic_calls
from callscope.streaming.windows import tumbling_counts_stream
from callscope.streaming.wordcount import word_count_stream


def word_count_records(records: DataFrame, topic: str = "word-feed") -> DataFrame:
    """Records to publish: each word of a topic with its count so far, whenever it changes (update mode)."""
    lines = records.filter((F.col("topic") == topic) & F.col("value").isNotNull())
    return count_records(word_count_stream(lines.select(utf8_text("value").alias("line"))))


def call_window_counts(records: DataFrame, topic: str = "station-feed", delay: str = "3 hours") -> DataFrame:
    """Calls per station and 5-second window of call time, from the call lines of a topic (append mode).

    A window is emitted when no call may come that started more than ``delay``
    before the latest one; later calls are dropped.
    """
    return tumbling_counts_stream(topic_calls(records, topic)[0], delay=delay)
