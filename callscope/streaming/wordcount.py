"""Streaming word counts: continuous, resumable, published and observed.

The running count per word is Spark's own streaming aggregate in update mode;
its state is kept in the checkpoint (readable with the ``statestore`` data
source), so a stopped query restarts from the last committed batch with no
line lost or counted twice.  Outputs are written per batch id with overwrite,
which makes a replayed batch harmless.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from callscope.functions.text import jvm_split
from callscope.operators.words import tokenize


def word_count_stream(lines: DataFrame, line_col: str = "line", sep: str = " ",
                      trim: bool = False) -> DataFrame:
    """Running count per word of a stream of lines (use update or complete mode)."""
    toks = tokenize(lines, line_col, sep, trim, keep=[], token_col="word")
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _batch_writer(output_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(output_path, f"batch_id={batch_id}"))
    return write


def start_word_count(lines: DataFrame, checkpoint: str, output_path: str,
                     trigger_interval: str | None = "5 seconds", available_now: bool = False,
                     line_col: str = "line", sep: str = " ") -> StreamingQuery:
    """Start the resumable word count; each batch's updated counts go to ``output_path``.

    The checkpoint is written every ``trigger_interval``.  Restart with the
    same ``checkpoint`` to continue where the last committed batch ended.
    """
    counts = word_count_stream(lines, line_col, sep)
    writer = (counts.writeStream.outputMode("update").foreachBatch(_batch_writer(output_path))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    return writer.start()


def latest_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Final count per word across all batches written so far (counts only grow)."""
    return spark.read.parquet(output_path).groupBy("word").agg(F.max("n").alias("n"))


def read_count_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The running counts held in the checkpoint's state store (``word, n``)."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key.word").alias("word"), F.col("value.*"))


def observed_line_counters(lines: DataFrame, name: str = "line_counters",
                           line_col: str = "line", sep: str = " ") -> DataFrame:
    """Attach per-batch counters (``n_lines``, ``n_tokens``) to a stream of lines.

    Read them after each batch from ``query.lastProgress["observedMetrics"][name]``
    or with ``CounterListener``.
    """
    return lines.observe(name, F.count(F.lit(1)).alias("n_lines"),
                         F.sum(F.size(jvm_split(F.col(line_col), sep))).cast("bigint").alias("n_tokens"))


class CounterListener(StreamingQueryListener):
    """Collects the observed counters of every finished micro-batch."""

    def __init__(self, name: str):
        self.name = name
        self.batches: list[dict] = []

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        row = event.progress.observedMetrics.get(self.name)
        if row is not None:
            self.batches.append(row.asDict())

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass
