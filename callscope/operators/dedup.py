"""Copies of calls and logins: reporting them, loading once, and merging into an archive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from callscope.functions.timefmt import utc_date_of_millis
from callscope.schemas import CALL_FIELDS
from callscope.session import materialize
from callscope.sources.call_lines import parse_call_lines

# More partitions than this are not listed in a filter.
MAX_PARTITION_VALUES = 10_000


def first_deliveries(calls: DataFrame) -> DataFrame:
    """Each distinct call once (equal in all six fields, null equal to null), with its smallest ``seq``."""
    return (calls.groupBy(*CALL_FIELDS).agg(F.min(F.struct("seq", "arrival_ts")).alias("first"))
            .select("first.seq", *CALL_FIELDS, "first.arrival_ts"))


def redelivered_calls(calls: DataFrame) -> DataFrame:
    """Calls seen two or more times (equal in all six fields, null equal to null)."""
    return (calls.groupBy(*CALL_FIELDS)
            .agg(F.count(F.lit(1)).alias("n_copies"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"))
            .filter(F.col("n_copies") >= 2))


def distinct_calls_from_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse call lines and keep one row per distinct call (the copy with the smallest seq).

    Returns ``(calls with call_date, quarantine)``.  The dedup is a partial
    aggregate on the six fields.
    """
    calls, bad = parse_call_lines(lines)
    first = (calls.groupBy(*CALL_FIELDS)
             .agg(F.min(F.struct("seq", "arrival_ts")).alias("f")))
    out = first.select("f.seq", "f.arrival_ts", *CALL_FIELDS,
                       utc_date_of_millis("call_time").alias("call_date"))
    return out, bad


def append_new(spark: SparkSession, rows: DataFrame, path: str, keys: list[str],
               partition_by: list[str] | None = None) -> None:
    """Append the rows whose ``keys`` the table at ``path`` does not hold yet (null equals null).

    ``partition_by`` columns must follow from the keys: then only partitions
    that ``rows`` touch are compared and written, in few large files each.
    """
    if table_exists(spark, path):
        seen = spark.read.parquet(path)
        if partition_by:
            rows = materialize(rows)
            seen = _touched_partitions(seen, rows, partition_by[0])
        seen = seen.select(*keys)
        rows = rows.join(seen, [rows[k].eqNullSafe(seen[k]) for k in keys], "left_anti")
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.mode("append").partitionBy(*(partition_by or [])).parquet(path)


def _touched_partitions(table: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """The part of ``table`` in partitions that ``rows`` have too, all of it if these are very many."""
    values = [r[0] for r in rows.select(column).distinct().limit(MAX_PARTITION_VALUES + 1).collect()]
    if len(values) > MAX_PARTITION_VALUES:
        return table
    wanted = F.col(column).isin([v for v in values if v is not None])
    return table.filter(wanted | F.col(column).isNull() if None in values else wanted)


def load_calls_by_date(spark: SparkSession, lines: DataFrame, table_path: str,
                       quarantine_path: str) -> DataFrame:
    """Load new distinct calls into a table partitioned by ``call_date``; safe to re-run.

    Calls already in the table (equal six fields) are skipped, so a re-run or a
    later run over overlapping input adds nothing twice.  Bad lines are
    appended to the quarantine once (by ``seq``).  Each write is one Spark job
    whose files become visible only when the job commits.
    """
    calls, bad = distinct_calls_from_lines(lines)
    append_new(spark, calls, table_path, CALL_FIELDS, partition_by=["call_date"])
    append_new(spark, bad, quarantine_path, ["seq"])
    return spark.read.parquet(table_path)


def latest_by_key(rows: DataFrame, keys: list[str], order_col: str = "seq") -> DataFrame:
    """Whole row with the largest ``order_col`` per key (nulls in it kept)."""
    cols = rows.columns
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col))
    return rows.groupBy(*keys).agg(best.alias("r")).select(*[F.col(f"r.{c}").alias(c) for c in cols])


ARCHIVE_KEYS = ["call_out", "call_time"]


def merge_calls(archive: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch of call records into an archive keyed by caller and call start.

    Returns ``(new archive, quarantine)``.  Rows with a null key go to the
    quarantine.  For each key the row with the largest seq wins, so merging in
    one batch, in several batches in seq order, or a batch twice gives the
    same archive.
    """
    key_ok = F.col("call_out").isNotNull() & F.col("call_time").isNotNull()
    quarantine = batch.filter(~key_ok)
    good = batch.filter(key_ok)
    combined = good if archive is None else archive.select(*batch.columns).unionByName(good)
    return latest_by_key(combined, ARCHIVE_KEYS), quarantine


def merge_into_archive(spark: SparkSession, batch: DataFrame, archive_root: str,
                       quarantine_path: str) -> int:
    """Merge ``batch`` into the newest archive version and write it as the next version.

    The archive is a Parquet table partitioned by version (``v=<n>`` folders);
    readers take the largest ``v`` (see ``read_archive``).  Older versions stay
    for the caller's retention policy.  Merging a batch again changes neither
    archive nor quarantine.  Returns the new version number.
    """
    latest = _latest_version(spark, archive_root)
    current = None
    if latest is not None:
        current = spark.read.parquet(archive_root).filter(F.col("v") == latest).drop("v")
    merged, quarantine = merge_calls(current, batch)
    nxt = 0 if latest is None else latest + 1
    merged.write.mode("errorifexists").parquet(os.path.join(archive_root, f"v={nxt}"))
    append_new(spark, quarantine, quarantine_path, ["seq"])
    return nxt


def read_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """The newest version of the archive (partition pruning reads only that folder)."""
    latest = _latest_version(spark, archive_root)
    if latest is None:
        raise FileNotFoundError(archive_root)
    return spark.read.parquet(archive_root).filter(F.col("v") == latest).drop("v")


def dedup_logins(logins: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per login id, and the quarantine of ids without user or time.

    Rows sharing an id are identical copies; ``event_ts`` reads ``event_time``
    as epoch seconds.
    """
    once = logins.dropDuplicates(["id"])
    ok = F.col("user_name").isNotNull() & F.col("event_time").isNotNull()
    good = once.filter(ok).select("id", "user_name", "event_type", "event_time",
                                  F.timestamp_seconds("event_time").alias("event_ts"))
    return good, once.filter(~ok)


def load_logins(spark: SparkSession, logins: DataFrame, table_path: str,
                quarantine_path: str) -> None:
    """Append logins not yet loaded (by id); a re-run adds no rows."""
    good, bad = dedup_logins(logins)
    append_new(spark, good, table_path, ["id"])
    append_new(spark, bad, quarantine_path, ["id"])


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was ever written to the table at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def _latest_version(spark: SparkSession, root: str) -> int | None:
    if not table_exists(spark, root):
        return None
    row = spark.read.parquet(root).agg(F.max("v").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])
