"""Approximate answers with stated error bounds and bounded memory.

* Distinct callers per station: HyperLogLog sketches (``hll_sketch_agg``,
  Apache DataSketches).  With ``lg_config_k = 14`` the relative standard error
  is about 0.8%; small sets stay in an exact list mode.  Sketches are
  mergeable, so per-batch sketches can be kept and unioned later.
* Duration quantiles per station: Greenwald-Khanna style summaries
  (``percentile_approx``), whose answers are values of the data with rank
  error at most ``1 / accuracy``.
* Frequent words: Misra-Gries summaries.  Each partition folds its tokens
  batch by batch into at most ``capacity`` counters; a summary undercounts a
  word by at most ``tokens / (capacity + 1)``.  Summaries merge by summing, so
  the merged undercount is at most ``N / (capacity + 1)`` for ``N`` tokens in
  all.  Adding that bound back gives an estimate that never undercounts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import jvm_split
from callscope.operators.aggregates import is_success
from callscope.session import materialize


def distinct_caller_sketches(calls: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One mergeable HLL sketch of callers per station (``sid, callers_sketch``)."""
    return (calls.filter(F.col("sid").isNotNull() & F.col("call_out").isNotNull())
            .groupBy("sid").agg(F.hll_sketch_agg("call_out", lg_config_k).alias("callers_sketch")))


def approx_distinct_callers(calls: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct callers per station."""
    sketches = distinct_caller_sketches(calls, lg_config_k)
    return sketches.select("sid", F.hll_sketch_estimate("callers_sketch").cast("double")
                           .alias("approx_callers"))


def merge_caller_sketches(sketches: DataFrame) -> DataFrame:
    """Union sketches of several batches into one estimate per station."""
    return (sketches.groupBy("sid").agg(F.hll_union_agg("callers_sketch").alias("callers_sketch"))
            .select("sid", F.hll_sketch_estimate("callers_sketch").cast("double")
                    .alias("approx_callers")))


def approx_duration_quantiles(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 95th percentile of successful durations."""
    rows = calls.filter(is_success() & F.col("sid").isNotNull() & F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.95], accuracy)
    return (rows.groupBy("sid").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("sid", "n", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p95")))


def _misra_gries(capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            words = pdf["word"]
            total += len(words)
            counters = counters.add(words.value_counts(), fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"word": counters.index.astype(object), "cnt": counters.to_numpy(),
                            "tokens": 0})
        yield pd.concat([out, pd.DataFrame({"word": [None], "cnt": [0], "tokens": [total]})],
                        ignore_index=True)
    return summarise


def frequent_words(lines: DataFrame, line_col: str = "line", sep: str = " ",
                   support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Words with count at least ``support * N`` and none below ``(support - error) * N``.

    ``est_n`` lies in ``[n, n + error * N]``.  Memory per task is bounded by
    the summary capacity, ``ceil(1 / error)`` counters kept at every merge.
    """
    capacity = math.ceil(round(1 / error, 9))
    toks = lines.select(F.explode(jvm_split(F.col(line_col), sep)).alias("word"))
    # At most capacity + 1 rows per partition: the summary and its token total.
    summaries = materialize(toks.mapInPandas(_misra_gries(capacity),
                                             "word string, cnt long, tokens long"))
    total = summaries.agg(F.sum("tokens")).first()[0] or 0
    merged = (summaries.filter(F.col("word").isNotNull())
              .groupBy("word").agg(F.sum("cnt").alias("cnt")))
    est = (F.col("cnt") + F.lit(total // (capacity + 1))).cast("bigint")
    return (merged.select("word", est.alias("est_n"))
            .filter(F.col("est_n") >= F.lit(support * total)))
