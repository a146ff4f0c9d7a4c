"""Column expressions for text: JVM-style trimming and splitting, strict numbers, UTF-8."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a JVM-style trim: every code point up to U+0020.
_CTL_CHARS = "".join(chr(i) for i in range(0x21))

# Characters with a meaning in Java regular expressions.
_REGEX_META = ".$|()[{^?*+\\"

# An optionally signed run of decimal digits, and nothing else.
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ctl_trim(c: Column | str) -> Column:
    """Remove all characters up to U+0020 (spaces, tabs, CR, LF, ...) from both ends.

    Spark's one-argument ``trim`` removes spaces only; this matches a JVM
    ``String.trim``.  It uses ``trim`` with an explicit character set, no regex.
    """
    return F.trim(_col(c), F.lit(_CTL_CHARS))


def literal_pattern(sep: str) -> str:
    """A Java regex matching the literal text ``sep``.

    One ordinary character, or a backslash and one punctuation character, keeps
    the JVM's non-regex split fast path.
    """
    if not sep:
        raise ValueError("separator must not be empty")
    if len(sep) == 1:
        return "\\" + sep if sep in _REGEX_META else sep
    return r"\Q" + sep.replace(r"\E", r"\E\\E\Q") + r"\E"


def jvm_split(c: Column | str, sep: str = " ") -> Column:
    """Split at every occurrence of one literal separator, with JVM ``String.split`` rules.

    Leading and inner empty tokens are kept and trailing ones dropped; an empty
    string gives one empty token and a string made only of separators gives none.
    Spark's own ``split`` keeps trailing empty tokens, so trailing separators
    are first removed with ``rtrim``.
    """
    if len(sep) != 1:
        raise ValueError("the separator is one literal character")
    col = _col(c)
    stripped = F.rtrim(col, F.lit(sep))
    return (F.when(col == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, literal_pattern(sep), -1)))


def strict_long(c: Column | str) -> Column:
    """Parse base-10 text with an optional sign into BIGINT; anything else, or overflow, is null."""
    col = _col(c)
    return F.when(col.rlike(_INTEGER_TEXT), col.try_cast("bigint"))


def strict_int(c: Column | str) -> Column:
    """Parse base-10 text with an optional sign into INT; anything else, or overflow, is null."""
    col = _col(c)
    return F.when(col.rlike(_INTEGER_TEXT), col.try_cast("int"))


def utf8_text(c: Column | str) -> Column:
    """Decode UTF-8 bytes to text; each maximal ill-formed subpart becomes U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def utf8_or_null_text(c: Column | str) -> Column:
    """Like ``utf8_text`` but a missing value becomes the four-letter text ``null``."""
    return F.coalesce(utf8_text(c), F.lit("null"))
