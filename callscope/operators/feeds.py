"""Load calls that arrive over several feeds into one table, each call once, with an outcome for every record.

A record comes from a line file or from a topic of the message log.  The same
call may come over both, and more than once over each; its first record is the
one with the smallest time, then a file before a topic, then the smallest
partition and position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.text import utf8_text
from callscope.functions.timefmt import MS_PER_DAY, utc_date_of_millis
from callscope.operators.dedup import append_new
from callscope.schemas import CALL_FIELDS
from callscope.sources.call_lines import classify_lines

#: First and last day that a date partition can name, the years 1 to 9999.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896
#: Tells the records of all feeds apart; ``partition_id`` is null for files.
RECORD_ID = ["source", "partition_id", "position"]


def feed_records(lines: DataFrame, messages: DataFrame, topic: str = "station-feed") -> DataFrame:
    """Records of both feeds: ``source, partition_id, position, at, raw`` and the text ``line``."""
    from_files = lines.select(F.lit("file").alias("source"), F.lit(None).cast("int").alias("partition_id"),
                              F.col("seq").alias("position"), F.col("arrival_ts").alias("at"),
                              F.col("line").cast("binary").alias("raw"), "line")
    from_topic = messages.filter(F.col("topic") == topic).select(
        F.lit("topic").alias("source"), "partition_id", F.col("msg_offset").alias("position"),
        F.col("msg_ts").alias("at"), F.col("value").alias("raw"), utf8_text("value").alias("line"))
    return from_files.unionByName(from_topic)


def first_records(parsed: DataFrame) -> DataFrame:
    """The first record of each distinct call, with its call date.

    A call that comes again and again is reduced before the shuffle.  The date
    is null for a call time outside the years 1 to 9999.
    """
    has_date = F.col("call_time").between(FIRST_DAY * MS_PER_DAY, (LAST_DAY + 1) * MS_PER_DAY - 1)
    first = F.min(F.struct("at", *RECORD_ID)).alias("first")
    return (parsed.filter("is_good").groupBy(*CALL_FIELDS).agg(first)
            .select(*[f"first.{c}" for c in (*RECORD_ID, "at")], *CALL_FIELDS,
                    F.when(has_date, utc_date_of_millis("call_time")).alias("call_date")))


def record_outcomes(parsed: DataFrame, loaded: DataFrame) -> DataFrame:
    """``loaded``, ``copy`` or ``rejected`` for every record, by the records that the call table holds."""
    mine, theirs = parsed.select(*RECORD_ID, "is_good").alias("r"), loaded.select(*RECORD_ID).alias("l")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"l.{c}")) for c in RECORD_ID]
    outcome = (F.when(~F.col("is_good"), "rejected").when(F.col("l.source").isNotNull(), "loaded").otherwise("copy"))
    return mine.join(theirs, same, "left").select(*[f"r.{c}" for c in RECORD_ID], outcome.alias("outcome"))


def first_load_outcomes(records: DataFrame) -> DataFrame:
    """What a load into an empty table does with every record."""
    parsed = classify_lines(records)
    return record_outcomes(parsed, first_records(parsed))


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that do not parse, with their raw value."""
    return classify_lines(records).filter("not is_good").select(*RECORD_ID, "at", "raw")


def load_call_feed(spark: SparkSession, records: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Add new calls to ``table``, by call date, and bad records to ``quarantine``; returns all outcomes.

    A call that the table already holds keeps its row, so a load that is run
    again, or that overlaps an earlier one, adds nothing.  A load that stopped
    between its two writes is completed by the next run.
    """
    calls = first_records(classify_lines(records))
    append_new(spark, calls, table, CALL_FIELDS, partition_by=["call_date"])
    append_new(spark, rejected_records(records), quarantine, RECORD_ID)
    return record_outcomes(classify_lines(records), spark.read.schema(calls.schema).parquet(table))
