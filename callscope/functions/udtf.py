"""Table functions that turn one line into word rows.

``split_words`` is a SQL table function, so Spark inlines it into a
``Generate`` and it runs JVM-side like ``explode``.  Its body is a single
select over ``explode``: a nested sub-select would make Spark decorrelate
``LATERAL`` into a distinct-and-join plan, costly on large inputs and wrong on
streams.  It trims the line of
characters up to U+0020, splits it at single spaces with JVM rules (trailing
empty tokens dropped, an empty line gives one empty token) and emits each word
with count 1.  It works in batch and streaming SQL with ``LATERAL``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SPLIT_WORDS = "split_words"

_DEFINITION = r"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(line STRING)
RETURNS TABLE (word STRING, c INT)
RETURN SELECT w AS word, 1 AS c FROM (
  SELECT explode(
    CASE
      WHEN trim(BOTH '{ctl}' FROM line) = '' THEN array('')
      ELSE split(trim(BOTH '{ctl}' FROM line), ' ', -1)
    END) AS w
)
"""


# Every code point up to U+0020, written as SQL escapes.
_CTL_LITERAL = "".join(f"\\u{i:04x}" for i in range(0x21))


def register_split_words(spark: SparkSession, name: str = SPLIT_WORDS) -> str:
    """Create (or replace) the temporary table function and return its name."""
    spark.sql(_DEFINITION.format(name=name, ctl=_CTL_LITERAL))
    return name


def register_python_split(spark: SparkSession, split, name: str = "split_words_py") -> str:
    """Register a user split function ``str -> iterable of words`` as a table function.

    The function runs in Python (Arrow-batched), so prefer ``split_words`` when
    the built-in rules fit.  Each word is emitted with count 1.
    """
    from pyspark.sql.functions import udtf

    @udtf(returnType="word: string, c: int", useArrow=True)
    class SplitWords:
        def eval(self, line: str):
            if line is None:
                return
            for word in split(line):
                yield word, 1

    spark.udtf.register(name, SplitWords)
    return name
