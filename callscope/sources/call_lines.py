"""Turn raw call lines into typed calls, routing every line that does not parse aside.

A line is ``sid,call_out,call_in,call_type,call_time,duration`` with no quoting.
It is split at every comma and trailing empty fields are dropped (JVM split
rules).  It is good when at least six fields remain and fields five and six,
trimmed of characters up to U+0020, are base-10 64-bit integers; extra fields
are ignored.  The four text fields are trimmed the same way and keep their case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from callscope.functions.text import ctl_trim, jvm_split, strict_long
from callscope.schemas import CALL_FIELDS

_FIELDS = "__fields"


def _field(i: int) -> Column:
    return F.get(F.col(_FIELDS), i)


def classify_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the six parsed call fields, ``n_fields`` and a boolean ``is_good``.

    Works on batch and streaming frames; all work is JVM-side column expressions.
    """
    out = df.withColumn(_FIELDS, jvm_split(F.col(line_col), ","))
    out = out.withColumn("n_fields", F.size(F.col(_FIELDS)))
    long_ok = F.col("n_fields") >= 6
    parsed = {
        "sid": F.when(long_ok, ctl_trim(_field(0))),
        "call_out": F.when(long_ok, ctl_trim(_field(1))),
        "call_in": F.when(long_ok, ctl_trim(_field(2))),
        "call_type": F.when(long_ok, ctl_trim(_field(3))),
        "call_time": F.when(long_ok, strict_long(ctl_trim(_field(4)))),
        "duration": F.when(long_ok, strict_long(ctl_trim(_field(5)))),
    }
    out = out.withColumns(parsed)
    good = long_ok & F.col("call_time").isNotNull() & F.col("duration").isNotNull()
    return out.withColumn("is_good", F.coalesce(good, F.lit(False))).drop(_FIELDS)


class BadLineError(ValueError):
    """Raised in strict mode when a line does not parse."""


def parse_call_lines(df: DataFrame, line_col: str = "line", keep: list[str] | None = None,
                     strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split lines into (typed calls, quarantine).

    ``keep`` names the columns copied to both outputs (default ``seq`` and
    ``arrival_ts`` when present).  Calls carry ``keep`` plus the six call
    fields; the quarantine carries ``keep`` plus the raw line.  In strict mode
    the first bad line (in ``keep[0]`` order) raises ``BadLineError`` instead;
    this runs one job over the input, so use it for batch input.
    """
    if keep is None:
        keep = [c for c in ("seq", "arrival_ts") if c in df.columns]
    classified = classify_lines(df, line_col)
    calls = classified.filter("is_good").select(*keep, *CALL_FIELDS)
    bad = classified.filter(~F.col("is_good")).select(*keep, line_col)
    if strict:
        order = keep[:1] or [line_col]
        first = bad.orderBy(*order).limit(1).collect()
        if first:
            raise BadLineError(f"line does not parse: {first[0].asDict()}")
    return calls, bad


def parse_with_counters(df: DataFrame, line_col: str = "line",
                        name: str = "call_line_counters") -> tuple[DataFrame, Observation]:
    """Classify lines and attach run counters gathered by the same read.

    Returns the classified frame (``is_good``, ``n_fields`` and the call fields)
    and an ``Observation`` filled once an action runs on that frame:
    ``n_lines``, ``n_good``, ``n_bad`` and ``n_short`` (bad lines with fewer
    than six fields).
    """
    obs = Observation(name)
    classified = classify_lines(df, line_col).observe(
        obs,
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("is_good")).alias("n_good"),
        F.count_if(~F.col("is_good")).alias("n_bad"),
        F.count_if(F.col("n_fields") < 6).alias("n_short"),
    )
    return classified, obs
