"""Catalog of stream jobs by name, and a command line to run one until it is stopped.

    python -m callscope.stream_jobs <job> --input <folder of tables> --output <path> --checkpoint <path>
    python -m callscope.stream_jobs resumable_word_count --text-input <folder> --output <path> --checkpoint <path>
    python -m callscope.stream_jobs <job> --kafka <servers> --topic <name> --output <path> --checkpoint <path>

A job reads new files of its table, the folder ``<input>/<table>.parquet``, new
text files (jobs on ``text_lines``) or a Kafka topic (jobs on ``topic_messages``).  Started again with the same paths
it goes on where it stopped.  With ``--once`` it ends when it has read what is
there.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from callscope.session import build_session
from callscope.sinks.files import start_rolling_files
from callscope.sinks.topic import publish_stream, publish_to_folder
from callscope.sources.tables import read_stream_table
from callscope.sources.text_files import stream_text_lines
from callscope.sources.topics import read_kafka
from callscope.streaming import patterns, topics, wordcount
from callscope.streaming.alerts import failure_alerts_stream, use_rocksdb_state
from callscope.streaming.exact import start_window_counts
from callscope.streaming.ingest import start_call_line_ingest


class Place(NamedTuple):
    """Where a job writes, and how often."""

    output: str
    checkpoint: str
    every: str
    once: bool

    @property
    def trigger(self) -> dict:
        return {"availableNow": True} if self.once else {"processingTime": self.every}


def appended(result: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, Place], StreamingQuery]:
    """A job that adds the rows of ``result`` to a Parquet table."""
    def start(stream: DataFrame, place: Place) -> StreamingQuery:
        use_rocksdb_state(stream.sparkSession)
        return (result(stream).writeStream.format("parquet").option("path", place.output)
                .option("checkpointLocation", place.checkpoint).trigger(**place.trigger).start())
    return start


# For each job its table and how it starts.
STREAMS: dict[str, tuple[str, Callable[[DataFrame, Place], StreamingQuery]]] = {
    "failed_call_alerts": ("call_records", appended(failure_alerts_stream)),
    "failed_call_runs": ("call_records", appended(patterns.failed_call_runs_stream)),
    "failed_login_runs": ("login_events", appended(patterns.failed_login_runs_stream)),
    "login_break_ins": ("login_events", appended(patterns.login_break_ins_stream)),
    "topic_call_window_counts": ("topic_messages", appended(topics.call_window_counts)),
    "parse_call_lines": ("call_lines", lambda stream, place: start_call_line_ingest(
        stream, os.path.join(place.output, "calls"), os.path.join(place.output, "refused"), place.checkpoint,
        available_now=place.once)),
    "resumable_window_counts": ("call_records", lambda stream, place: start_window_counts(
        stream, os.path.join(place.output, "state"), os.path.join(place.output, "windows"), place.checkpoint,
        place.every, place.once)),
    "resumable_word_count": ("text_lines", lambda stream, place: wordcount.start_word_count(
        stream, place.checkpoint, place.output, place.every, place.once)),
    "rolling_call_files": ("call_records", lambda stream, place: start_rolling_files(
        stream, place.output, place.checkpoint, place.every, available_now=place.once)),
    "word_count_topic_publish": ("topic_messages", lambda stream, place: publish_to_folder(
        topics.word_count_records(stream), place.output, place.checkpoint, trigger=place.trigger)),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(STREAMS))
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="folder holding the job's table as a folder of Parquet files")
    source.add_argument("--text-input", help="folder of text files (word counts)")
    source.add_argument("--kafka", help="servers of the message log")
    parser.add_argument("--topic", help="topic to read, with --kafka")
    parser.add_argument("--publish", help="topic to publish to, with --kafka (word_count_topic_publish)")
    parser.add_argument("--output", help="where the result is written")
    parser.add_argument("--checkpoint", required=True, help="where the job keeps how far it has come")
    parser.add_argument("--every", default="5 seconds", help="time between two batches")
    parser.add_argument("--once", action="store_true", help="stop when the input that is there has been read")
    args = parser.parse_args(argv)
    table, start = STREAMS[args.job]
    if args.kafka and not (args.topic and table == "topic_messages"):
        parser.error("--kafka needs --topic and a job on topic_messages")
    if args.text_input and table != "text_lines":
        parser.error(f"{args.job} does not read text files")
    if args.publish and not (args.kafka and args.job == "word_count_topic_publish"):
        parser.error("--publish needs --kafka and word_count_topic_publish")
    if not args.output and not args.publish:
        parser.error("--output is missing")
    spark = build_session(f"callscope-{args.job}")
    place = Place(args.output, args.checkpoint, args.every, args.once)
    stream = (read_kafka(spark, args.kafka, args.topic, starting_offsets="earliest") if args.kafka
              else stream_text_lines(spark, args.text_input) if args.text_input
              else read_stream_table(spark, args.input, table, table_is_folder=True))
    if args.publish:
        query = publish_stream(topics.word_count_records(stream, args.topic), args.kafka, args.publish, args.checkpoint,
                               trigger=place.trigger)
    else:
        query = start(stream, place)
    query.awaitTermination()


if __name__ == "__main__":
    main()
