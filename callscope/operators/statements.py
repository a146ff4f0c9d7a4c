"""Itemised daily statements of each caller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.timefmt import utc_date_of_millis
from callscope.operators.dedup import first_deliveries
from callscope.operators.enrich import attach_directory
from callscope.operators.ordered import plan_buckets, running_count, running_sum


def caller_statements(calls: DataFrame, directory: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Every successful call once, numbered per caller and UTC date, with the talk time so far.

    Items are ordered by call time, then by their first delivery.  The callee's
    name is null where the directory lists none.  Desks that place very many
    calls are numbered in several tasks.
    """
    items = first_deliveries(calls.filter((F.col("call_type") == "success") & F.col("call_out").isNotNull()
                                          & F.col("call_time").isNotNull() & (F.col("duration") > 0)))
    items = items.select("seq", "call_out", utc_date_of_millis("call_time").alias("call_date"), "call_in", "call_time",
                         "duration")
    statement, order = ["call_out", "call_date"], ["call_time", "seq"]
    buckets = plan_buckets(items, "call_time", rows_per_bucket)
    totals = running_sum(running_count(items, statement, order, "item_no", buckets), statement, order, "duration",
                         "total", buckets)
    return attach_directory(totals, directory, "call_in").select(
        "seq", "call_out", "call_date", "item_no", "call_in", F.col("name").alias("callee_name"), "call_time", "duration",
        "total")
