"""Turn many small hourly text files of calls into one typed table by hour.

A run reads the files that no earlier run has committed and writes its rows to
a folder of its own.  It is committed by a single file that lists what it has
read; readers only take committed runs.  So a run that stops half-way leaves
nothing behind that counts, and the next one reads its files again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from callscope.functions.text import strict_long
from callscope.schemas import CALL_FIELDS

#: Names of files that their writer has not finished; names that begin with "_" or "." are never read.
UNFINISHED = r"\.(in-?progress|pending|tmp)$"
#: The folder that names the hour of a file.
HOUR = r".*/(\d{4}-\d\d-\d\d--\d\d|unknown)/"
OPEN, CLOSE = "StationLog(", ")"

TABLE_SCHEMA = "sid string, call_out string, call_in string, call_type string, call_time long, duration long, run string, bucket string"
REFUSED_SCHEMA = "line string, run string, bucket string"


def _commits(table: str) -> str:
    return os.path.join(table, "_compacted", "files")


def parse_written_lines(lines: DataFrame) -> DataFrame:
    """Add the six call fields and ``is_good`` to rows with a ``line`` as ``call_lines_by_bucket`` writes it.

    Other columns stay.  The text ``null`` becomes null; all other texts stay
    as they are, spaces included.
    """
    inner = F.substring("line", len(OPEN) + 1, F.length("line") - len(OPEN) - len(CLOSE))
    marked = F.col("line").startswith(OPEN) & F.col("line").endswith(CLOSE)
    rows = lines.withColumn("fields", F.when(marked, F.split(inner, ",", -1)))

    def field(i: int):
        return F.nullif(F.get("fields", F.lit(i)), F.lit("null"))

    numbers = {name: strict_long(field(i)) for i, name in enumerate(CALL_FIELDS) if i > 3}
    good = (F.size("fields") == 6)
    for i, name in enumerate(CALL_FIELDS):
        if name in numbers:
            good = good & (field(i).isNull() | numbers[name].isNotNull())
    return (rows.withColumns({name: numbers.get(name, field(i)) for i, name in enumerate(CALL_FIELDS)})
            .withColumn("is_good", F.coalesce(good, F.lit(False))).drop("fields"))


def new_files(spark: SparkSession, source: str, table: str) -> list[str]:
    """Finished files below ``source`` that no run has committed yet."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
             .select("path").filter(~F.col("path").rlike(UNFINISHED)))
    done = committed_files(spark, table)
    return sorted(r.path for r in (files.join(done, "path", "left_anti") if done else files).collect())


def committed_files(spark: SparkSession, table: str) -> DataFrame | None:
    """``path`` and ``run`` of every source file in the table; None before the first run."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(_commits(table))
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.schema("path string, run string").parquet(_commits(table))


def write_run(spark: SparkSession, files: list[str], table: str, quarantine: str, run: str) -> None:
    """Write the rows of ``files`` to the run's folders; they count only once the run is committed."""
    lines = (spark.read.option("lineSep", "\n").text(files)
             .select(F.regexp_extract("_metadata.file_path", HOUR, 1).alias("bucket"), F.col("value").alias("line"),
                     F.col("_metadata.file_path").alias("file")))
    parsed = parse_written_lines(lines)
    # Few files have lines that do not parse; the pass over all files finds them, and only they are read again.
    seen = Observation(f"refused-{run}")
    refused_in = F.collect_set(F.when(~F.col("is_good"), F.col("file"))).alias("refused_in")
    # Each hour ends up in few large files, and a large hour in several tasks.
    target = os.path.join(table, f"run={run}")
    (parsed.observe(seen, refused_in).filter("is_good").select("bucket", *CALL_FIELDS).hint("rebalance", "bucket")
     .write.partitionBy("bucket").parquet(target))
    refused = parsed.filter(~F.col("is_good"))
    if not spark.read.schema(TABLE_SCHEMA).parquet(target).isEmpty():  # Spark observes nothing if no row is left to write
        refused = refused.filter(F.col("file").isin(seen.get["refused_in"]))
    (refused.select("bucket", "line").hint("rebalance", "bucket")
     .write.partitionBy("bucket").parquet(os.path.join(quarantine, f"run={run}")))


def commit_run(spark: SparkSession, files: list[str], table: str, run: str) -> None:
    """Make a run count: a single small file appears with one rename."""
    rows = spark.createDataFrame([(f, run) for f in files], "path string, run string")
    rows.coalesce(1).write.mode("append").parquet(_commits(table))


def compact_call_files(spark: SparkSession, source: str, table: str, quarantine: str) -> int:
    """Add all finished files below ``source`` to ``table`` and ``quarantine``; returns how many were new.

    Files that are still being written are left for a later run.  Source files
    stay where they are.  Start one run at a time.
    """
    files = new_files(spark, source, table)
    if files:
        run = uuid.uuid4().hex
        write_run(spark, files, table, quarantine, run)
        commit_run(spark, files, table, run)
    return len(files)


def read_compacted(spark: SparkSession, table: str) -> DataFrame:
    """The calls of all committed runs, with their hour in ``bucket``."""
    return _committed_rows(spark, table, table, TABLE_SCHEMA).select("bucket", *CALL_FIELDS)


def read_refused(spark: SparkSession, table: str, quarantine: str) -> DataFrame:
    """The lines that did not parse, of all committed runs of ``table``."""
    return _committed_rows(spark, table, quarantine, REFUSED_SCHEMA).select("bucket", "line")


def _committed_rows(spark: SparkSession, table: str, folder: str, schema: str) -> DataFrame:
    done = committed_files(spark, table)
    if done is None:
        return spark.createDataFrame([], schema)
    runs = [r.run for r in done.select("run").distinct().collect()]
    return spark.read.schema(schema).parquet(folder).filter(F.col("run").isin(runs))
