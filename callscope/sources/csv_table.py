"""Read call lines as a headerless CSV table of four text and two integer columns.

Fields are comma separated with no quoting and are not trimmed.  A record
parses when it has exactly six fields (trailing empty fields count) and the
last two are plain optionally signed base-10 64-bit integers.  Empty lines are
skipped.  An empty text field is the empty string, never null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.functions.text import literal_pattern, strict_long

CSV_COLUMNS = ["f1", "f2", "f3", "f4", "f5", "f6"]

CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CSV_COLUMNS[:4]]
    + [T.StructField(c, T.LongType()) for c in CSV_COLUMNS[4:]]
)


def csv_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse every non-empty line; adds f1..f6 and ``parses``. Other columns are kept."""
    fields = F.split(F.col(line_col), literal_pattern(","), -1)
    out = lines.filter(F.col(line_col) != "").withColumn("__f", fields)
    six = F.size("__f") == 6
    out = out.withColumns({
        "f1": F.when(six, F.get("__f", 0)),
        "f2": F.when(six, F.get("__f", 1)),
        "f3": F.when(six, F.get("__f", 2)),
        "f4": F.when(six, F.get("__f", 3)),
        "f5": F.when(six, strict_long(F.get("__f", 4))),
        "f6": F.when(six, strict_long(F.get("__f", 5))),
    })
    parses = six & F.col("f5").isNotNull() & F.col("f6").isNotNull()
    return out.withColumn("parses", F.coalesce(parses, F.lit(False))).drop("__f")


def register_call_table(lines: DataFrame, name: str, line_col: str = "line",
                        keep: list[str] | None = None) -> Observation:
    """Register the parsing records as the temp view ``name``.

    Returns an ``Observation`` whose ``n_bad`` counts the lines that did not
    parse, filled by the first action on the view's query.
    """
    keep = keep if keep is not None else [c for c in ("seq",) if c in lines.columns]
    obs = Observation(f"{name}_counters")
    records = csv_records(lines, line_col).observe(
        obs, F.count_if(~F.col("parses")).alias("n_bad"),
        F.count(F.lit(1)).alias("n_records"))
    records.filter("parses").select(*keep, *CSV_COLUMNS).createOrReplaceTempView(name)
    return obs


def select_changelog(spark: SparkSession, name: str, keep: list[str] | None = None) -> DataFrame:
    """Select all rows of the registered table through SQL as add-only change rows."""
    keep = keep or []
    cols = ", ".join([*keep, "true AS is_add", *CSV_COLUMNS])
    return spark.sql(f"SELECT {cols} FROM {name}")


class BadRecordError(ValueError):
    """Raised in strict mode at the first record that does not parse."""


def check_strict(lines: DataFrame, line_col: str = "line", order_col: str = "seq") -> None:
    """Strict mode: raise at the first line (in ``order_col`` order) that does not parse."""
    bad = csv_records(lines, line_col).filter(~F.col("parses"))
    first = bad.orderBy(order_col).select(order_col, line_col).limit(1).collect()
    if first:
        raise BadRecordError(f"record does not parse: {first[0].asDict()}")


def read_csv_files(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read headerless CSV files with the fixed call schema using Spark's CSV reader.

    Strict mode stops at the first malformed record (FAILFAST); otherwise
    malformed records are dropped.  Values are not trimmed and quotes are off.
    The reader turns an empty field into null; with no quoting that is the
    only way to get one, so text fields are mapped back to the empty string.
    """
    df = (spark.read.schema(CSV_SCHEMA)
            .option("header", "false").option("quote", "\u0000")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("nullValue", "\u0000").option("emptyValue", "")
            .option("mode", "FAILFAST" if strict else "DROPMALFORMED")
            .csv(path))
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CSV_COLUMNS[:4]],
                     *CSV_COLUMNS[4:])
