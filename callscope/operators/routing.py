"""Tagging, branching and merging of call rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.operators.aggregates import is_success

SUCCESS_TAG = "Success"
NOT_SUCCESS_TAG = "Not Success"


def project(df: DataFrame, columns: list[str], constants: dict | None = None) -> DataFrame:
    """Pick columns and add constant columns (``{name: value}``)."""
    extra = [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*columns, *extra)


def register_calls_view(df: DataFrame, name: str, columns: list[str] | None = None,
                        time_col: str | None = "call_time", time_name: str = "event_ts") -> DataFrame:
    """Expose calls (a table or a stream) as the temp view ``name``.

    ``columns`` picks a subset; with ``time_col`` the epoch-millisecond column is
    also offered as a timestamp ``time_name`` for window functions in SQL.
    Returns the registered frame.
    """
    out = df.select(*(columns or df.columns))
    if time_col:
        out = out.withColumn(time_name, F.timestamp_millis(F.col(time_col)))
    out.createOrReplaceTempView(name)
    return out


def tag_success(calls: DataFrame, tag_col: str = "branch") -> DataFrame:
    """Tag each row ``Success`` (type exactly ``success``) or ``Not Success``."""
    return calls.withColumn(
        tag_col, F.when(is_success(), F.lit(SUCCESS_TAG)).otherwise(F.lit(NOT_SUCCESS_TAG)))


def with_tags(df: DataFrame, tags: dict[str, Column], tags_col: str = "tags") -> DataFrame:
    """Give each row the list of tag names whose condition holds (a row may carry several)."""
    parts = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in tags.items()]
    return df.withColumn(tags_col, F.filter(F.array(*parts), lambda x: x.isNotNull()))


def select_branch(tagged: DataFrame, tag: str, tag_col: str = "branch") -> DataFrame:
    """The rows of one branch; works for a single tag column or a tag list."""
    dtype = dict(tagged.dtypes)[tag_col]
    if dtype.startswith("array"):
        return tagged.filter(F.array_contains(tag_col, tag))
    return tagged.filter(F.col(tag_col) == tag)


def route_success(calls: DataFrame, route_col: str = "route") -> DataFrame:
    """Route successful calls to ``main`` and every other row to ``side``."""
    return calls.withColumn(
        route_col, F.when(is_success(), F.lit("main")).otherwise(F.lit("side")))


def write_routes(routed: DataFrame, path: str, route_col: str = "route",
                 fmt: str = "parquet", mode: str = "append") -> None:
    """Write every route to its own folder (``route=main``, ``route=side``) in one job.

    For streams call this from ``foreachBatch``; one write per batch keeps the
    single read.
    """
    routed.write.mode(mode).format(fmt).partitionBy(route_col).save(path)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Multiset union by column name; duplicates are kept.  Batch or stream."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def connect_map(first: DataFrame, first_cols: list[Column],
                second: DataFrame, second_cols: list[Column]) -> DataFrame:
    """Merge two frames of different shapes, each mapped its own way to one schema."""
    return first.select(*first_cols).unionByName(second.select(*second_cols))
