"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# What Spark makes of an instant without a fraction of a second; years may have more digits.
_FULL = "yyyy-MM-dd HH:mm:ss"

# Parts of a format, the longest first, that are cut from this text in one piece.
_PARTS = re.compile("(yyyy-MM-dd HH:mm:ss|yyyy-MM-dd|HH:mm:ss|yyyy|MM|dd|HH|mm|ss)")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_ts(c: Column | str) -> Column:
    """Epoch milliseconds to a TIMESTAMP instant."""
    return F.timestamp_millis(_col(c))


def floor_to(c: Column | str, step_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``step_ms`` (floor, also below 0)."""
    col = _col(c)
    return col - F.pmod(col, F.lit(step_ms))


def utc_text(ts: Column | str, fmt: str) -> Column:
    """Format an instant as UTC wall-clock text, whatever the session time zone.

    ``fmt`` may use yyyy, MM, dd, HH, mm and ss.  The text is built from the
    epoch value: going through local time would merge the two hours of a
    clock change.
    """
    micros = F.unix_micros(_col(ts))
    seconds = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        secs=((micros - F.pmod(micros, F.lit(1_000_000))) / 1_000_000).cast("decimal(18,6)"))
    text = seconds.cast("string")

    def cut(part: str) -> Column:
        behind = len(_FULL) - _FULL.index(part) - len(part)
        if part.startswith("yyyy"):
            return F.left(text, F.length(text) - behind) if behind else text
        return F.substring(text, -behind - len(part), len(part))

    return F.concat(*[cut(piece) if piece in _FULL and piece[0].isalpha() else F.lit(piece)
                      for piece in _PARTS.split(fmt) if piece])


def utc_millis_text(c: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format epoch milliseconds as UTC text; milliseconds below a second are dropped."""
    return utc_text(millis_to_ts(c), fmt)


def utc_date_of_millis(c: Column | str) -> Column:
    """The UTC calendar date of epoch milliseconds; null for a time beyond the range of dates."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(MS_PER_DAY)).try_cast("int"))


def ts_to_micros(c: Column | str) -> Column:
    return F.unix_micros(_col(c))
