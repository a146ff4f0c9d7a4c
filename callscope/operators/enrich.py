"""Lookups of subscriber names for call numbers.

The directory is first reduced to one row per number, so a number listed twice
never multiplies calls, and written down.  Then Spark broadcasts it if it is
small; else it shuffles both sides and splits the calls of a busy number
(hotlines, outbound desks) over several tasks, and of these only.  On a stream
of calls the same code is a stream-static join against the directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators.aggregates import is_success
from callscope.session import written
from callscope.sources.directory import dedup_directory


def _names(reduced: DataFrame, prefix: str) -> DataFrame:
    return reduced.select(F.col("phone_number").alias(f"{prefix}_number"),
                          F.col("name").alias(f"{prefix}_name"),
                          F.lit(True).alias(f"{prefix}_listed"))


def lookup_names(calls: DataFrame, directory: DataFrame,
                 only_success: bool = True) -> DataFrame:
    """Replace caller and callee numbers with directory names.

    A listed number becomes its name even when that name is null; an unlisted
    number is kept; a null number stays null.  Output keeps the call columns.
    """
    rows = calls.filter(is_success()) if only_success else calls
    cols = rows.columns
    reduced = written(dedup_directory(directory), "directory")
    joined = (rows.join(_names(reduced, "o"), F.col("call_out") == F.col("o_number"), "left")
              .join(_names(reduced, "i"), F.col("call_in") == F.col("i_number"), "left"))
    replaced = {
        "call_out": F.when(F.col("o_listed"), F.col("o_name")).otherwise(F.col("call_out")),
        "call_in": F.when(F.col("i_listed"), F.col("i_name")).otherwise(F.col("call_in")),
    }
    return joined.select(*[replaced.get(c, F.col(c)).alias(c) for c in cols])


def directory_misses(calls: DataFrame, directory: DataFrame) -> DataFrame:
    """Numbers in successful calls that the directory does not list, with their use counts.

    Uses are counted per number before the anti-join, so the shuffle carries
    one partial row per number and partition rather than every call.
    """
    ok = calls.filter(is_success())
    uses = ok.select(F.explode(F.array(
        F.struct(F.col("call_out").alias("number"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("call_in").alias("number"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    )).alias("u")).select("u.*").filter(F.col("number").isNotNull())
    per_number = uses.groupBy("number").agg(F.sum("o").cast("bigint").alias("as_caller"),
                                            F.sum("i").cast("bigint").alias("as_callee"))
    listed = directory.select(F.col("phone_number").alias("number")).distinct()
    return per_number.join(listed, on="number", how="left_anti")


def attach_directory(rows: DataFrame, directory: DataFrame, number_col: str) -> DataFrame:
    """Add ``listed`` and ``name`` for the number in ``number_col``."""
    names = _names(written(dedup_directory(directory), "directory"), "d")
    joined = rows.join(names, F.col(number_col) == F.col("d_number"), "left")
    return joined.withColumn("listed", F.coalesce(F.col("d_listed"), F.lit(False))) \
        .withColumn("name", F.col("d_name")).drop("d_number", "d_name", "d_listed")


def directory_conflicts(directory: DataFrame) -> DataFrame:
    """Numbers listed under more than one distinct non-null name, with the names sorted.

    Distinct names are reduced per number before they are gathered, so a
    number's list holds each name once.
    """
    names = directory.filter(F.col("name").isNotNull()).select("phone_number", "name").distinct()
    return (names.groupBy("phone_number")
            .agg(F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("name")).alias("names"))
            .filter(F.col("n_names") > 1))
