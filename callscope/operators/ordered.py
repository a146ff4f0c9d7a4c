"""Per-key ordered computations that stay parallel when one key holds most rows.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one
task, so a hot key (a busy station, a frequent word, a probing user) becomes one
huge sort.  The functions here split the order column into ranges ("buckets"),
run the window inside ``(key, bucket)``, and carry what earlier buckets contribute
through a small per-``(key, bucket)`` table.  The bucket table has at most one row
per key and bucket, so its own per-key window holds at most ``n_buckets`` rows
even for the hottest key.

The ranges come from quantiles of the order column, so buckets hold about
``rows_per_bucket`` rows however the values are spread; only rows that share one
order value stay together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 1_000_000

# Session setting that overrides the bucket size for every ordered operator.
ROWS_PER_BUCKET_CONF = "callscope.ordered.rowsPerBucket"

# Buckets added for parallelism alone never hold fewer rows than this.
MIN_ROWS_PER_BUCKET = 20_000

# A table of per-bucket values is broadcast only below this many buckets.
MAX_BROADCAST_BUCKETS = 200_000

# Ranges planned by one aggregate; larger inputs cut each of them again.
QUANTILES = 1_000

# Up to this many ranges are told apart by comparisons that Spark compiles.
MAX_COMPARED_BUCKETS = 64

_B = "__bucket"


@dataclass(frozen=True)
class Buckets:
    """Ranges of an integer order column: ``lows`` are the lowest values of all ranges but the first.

    Where a plan was asked to look at keys, ``busy`` are the hashes of those with
    too many rows for one task, and ``tasks`` says how many tasks all rows fill.
    """

    order_col: str
    lows: tuple[int, ...] = ()
    busy: tuple[int, ...] = ()
    tasks: int = 1

    @property
    def n(self) -> int:
        return len(self.lows) + 1

    def expr(self) -> Column:
        """Bucket number, found by a binary search; 0 for null."""
        value = F.col(self.order_col)
        if self.n > MAX_COMPARED_BUCKETS:
            lows = F.from_json(F.lit(str(list(self.lows))), "array<bigint>")  # becomes a constant of the plan
            steps = F.array(*[F.lit(1 << i) for i in reversed(range(self.n.bit_length()))])
            found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(lows, at + step - 1) <= value, at + step)
                                .otherwise(at)).cast("bigint")
        else:
            found = self._compare(value, 0, len(self.lows))
        return F.when(value.isNull(), F.lit(0).cast("bigint")).otherwise(found)

    def _compare(self, value: Column, first: int, last: int) -> Column:
        if first == last:
            return F.lit(first).cast("bigint")
        mid = (first + last) // 2
        return (F.when(value < self.lows[mid], self._compare(value, first, mid))
                .otherwise(self._compare(value, mid + 1, last)))


def bucket_stats(order_col: str) -> list[Column]:
    """Aggregates ``buckets_from_stats`` needs: evenly spaced quantiles and the count."""
    return [_quantiles(order_col, QUANTILES).alias("__q"), F.count(order_col).alias("__n")]


def _quantiles(order_col: Column | str, parts: int) -> Column:
    """Values that cut a column into ``parts`` of equal size, each right to a ten-thousandth of all rows."""
    return F.percentile_approx(order_col, [i / parts for i in range(1, parts)], 10_000)


def _wanted(count: int, rows_per_bucket: int, min_buckets: int) -> int:
    return max(1, math.ceil(count / max(1, rows_per_bucket)), min(min_buckets, count // MIN_ROWS_PER_BUCKET))


def buckets_from_stats(order_col: str, quantiles, count: int, rows_per_bucket: int,
                       min_buckets: int = 1) -> Buckets:
    """Bucket ranges from the results of ``bucket_stats``, ``QUANTILES`` at most."""
    wanted = min(_wanted(count, rows_per_bucket, min_buckets), QUANTILES)
    lows = {int(quantiles[i * QUANTILES // wanted - 1]) for i in range(1, wanted)}
    return Buckets(order_col, tuple(sorted(lows)))


def rows_per_bucket_setting(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, str(DEFAULT_ROWS_PER_BUCKET)))


def _busy_keys(df: DataFrame, key: str, quantiles, count: int, rows_per_bucket: int, tasks: int) -> tuple[int, ...]:
    """Hashes of keys with more rows than a task's even share, within a tenth and the whole of ``rows_per_bucket``.

    A key with many rows takes up several neighbouring quantiles of the hashes,
    which have 32 bits because quantiles are only exact up to 53.
    """
    if count > QUANTILES * rows_per_bucket:  # one quantile already stands for more rows than a bucket
        sizes = df.groupBy(F.hash(key).alias("__key")).count().filter(F.col("count") > rows_per_bucket)
        return tuple(r["__key"] for r in sizes.collect())
    limit = min(rows_per_bucket, max(rows_per_bucket // 10, count // tasks))
    return tuple(h for h, times in Counter(quantiles).items() if times * count > limit * QUANTILES)


def plan_buckets(df: DataFrame, order_col: str,
                 rows_per_bucket: int | None = None, min_buckets: int = 1, key: str | None = None) -> Buckets:
    """Choose bucket ranges over ``order_col`` with one small aggregate job.

    All ranges end at quantiles, so none grows above twice its target however
    unevenly the values are spread, unless one value alone does.  An input of
    more than ``QUANTILES`` buckets takes a second job, which cuts each range by
    its own quantiles.  ``rows_per_bucket`` defaults to the session setting
    ``callscope.ordered.rowsPerBucket`` or, when unset,
    ``DEFAULT_ROWS_PER_BUCKET``.  ``min_buckets`` asks for at least that many
    buckets (for parallelism) as long as each keeps ``MIN_ROWS_PER_BUCKET`` rows.
    With ``key``, the plan also has the busy values of that column, for
    ``apart_when_busy``.
    """
    if rows_per_bucket is None:
        rows_per_bucket = rows_per_bucket_setting(df)
    keys = [_quantiles(F.hash(key), QUANTILES).alias("__keys")] if key else []
    row = df.agg(*bucket_stats(order_col), *keys).first()
    count = int(row["__n"])
    buckets = buckets_from_stats(order_col, row["__q"], count, rows_per_bucket, min_buckets)
    if key:
        tasks = _wanted(count, rows_per_bucket, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        busy = _busy_keys(df, key, row["__keys"], count, rows_per_bucket, tasks) if buckets.n > 1 else ()
        buckets = replace(buckets, busy=busy, tasks=tasks)
    parts = math.ceil(_wanted(count, rows_per_bucket, min_buckets) / QUANTILES)
    if parts == 1:
        return buckets
    inner = (df.filter(F.col(order_col).isNotNull()).groupBy(buckets.expr().alias(_B))
             .agg(_quantiles(order_col, parts).alias("__q")).collect())
    return replace(buckets, lows=tuple(sorted({*buckets.lows, *(int(low) for r in inner for low in r["__q"])})))


def apart_when_busy(df: DataFrame, key: str, buckets: Buckets,
                    work: Callable[[DataFrame, Buckets], DataFrame]) -> DataFrame:
    """Do ``work`` on the rows of each key, in order ranges only for the keys in ``buckets.busy``.

    ``work(rows, ranges)`` must treat every key by itself.  The rows of all
    other keys are shuffled once, by ``key``; windows and aggregates whose keys
    include it then find them in place, and a single range needs no totals.
    The number of tasks follows from the rows, as ``work`` may hold more than
    the size of what was shuffled suggests.
    """
    if not buckets.busy:
        return work(df.repartition(buckets.tasks, key), Buckets(buckets.order_col))
    is_busy = F.hash(key).isin(*buckets.busy)
    return (work(df.filter(~is_busy).repartition(buckets.tasks, key), Buckets(buckets.order_col))
            .unionByName(work(df.filter(is_busy), buckets)))


def _bucketed(df: DataFrame, buckets: Buckets) -> DataFrame:
    if buckets.n == 1:
        return df.withColumn(_B, F.lit(0).cast("bigint"))
    return df.withColumn(_B, buckets.expr())


def _order(order_cols: list[str]) -> list[Column]:
    return [F.col(c) for c in order_cols]


def running_sum(df: DataFrame, keys: list[str], order_cols: list[str], value: Column | str,
                out_col: str, buckets: Buckets | None = None,
                rows_per_bucket: int | None = None, with_ties: bool = False) -> DataFrame:
    """Inclusive running sum of ``value`` per key in ``order_cols`` order.

    ``order_cols[0]`` must be an integer column; it is the one split into
    buckets.  Rows with a null key should be removed first.  ``with_ties``
    gives rows that are equal in ``order_cols`` the sum after all of them.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    buckets = buckets or plan_buckets(df, order_cols[0], rows_per_bucket)
    x = _bucketed(df, buckets).withColumn("__v", value_col)
    w = Window.partitionBy(*keys, _B).orderBy(*_order(order_cols))
    frame = w.rangeBetween if with_ties else w.rowsBetween
    local = x.withColumn("__local", F.sum("__v").over(frame(Window.unboundedPreceding, Window.currentRow)))
    if buckets.n == 1:
        return local.withColumn(out_col, F.col("__local")).drop(_B, "__v", "__local")
    totals = x.groupBy(*keys, _B).agg(F.sum("__v").alias("__tot"))
    carry_w = (Window.partitionBy(*keys).orderBy(_B)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(*keys, _B, F.sum("__tot").over(carry_w).alias("__carry"))
    joined = local.join(carry, on=[*keys, _B], how="left")
    total = F.coalesce(F.col("__carry"), F.lit(0)) + F.col("__local")
    return joined.withColumn(out_col, total).drop(_B, "__v", "__local", "__carry")


def running_count(df: DataFrame, keys: list[str], order_cols: list[str], out_col: str,
                  buckets: Buckets | None = None,
                  rows_per_bucket: int | None = None) -> DataFrame:
    """1-based position of each row within its key, in ``order_cols`` order."""
    return running_sum(df, keys, order_cols, F.lit(1).cast("bigint"), out_col,
                       buckets, rows_per_bucket)


def previous_value(df: DataFrame, keys: list[str], order_cols: list[str], value_col: str,
                   out_col: str, has_prev_col: str | None = None,
                   buckets: Buckets | None = None,
                   rows_per_bucket: int | None = None) -> DataFrame:
    """``value_col`` of the previous row of the same key (a bucketed ``lag``).

    ``has_prev_col``, when given, is true for every row that has a previous row.
    """
    buckets = buckets or plan_buckets(df, order_cols[0], rows_per_bucket)
    x = _bucketed(df, buckets)
    w = Window.partitionBy(*keys, _B).orderBy(*_order(order_cols))
    local = (x.withColumn("__rn", F.row_number().over(w))
             .withColumn("__lag_local", F.lag(value_col).over(w)))
    if buckets.n == 1:
        out = local.withColumn(out_col, F.col("__lag_local"))
        if has_prev_col:
            out = out.withColumn(has_prev_col, F.col("__rn") > 1)
        return out.drop(_B, "__rn", "__lag_local")
    last = x.groupBy(*keys, _B).agg(
        F.max_by(F.col(value_col), F.struct(*_order(order_cols))).alias("__last"))
    bw = Window.partitionBy(*keys).orderBy(_B)
    carry = last.select(*keys, _B,
                        F.lag("__last").over(bw).alias("__carry"),
                        F.lag(F.lit(True)).over(bw).alias("__carry_exists"))
    joined = local.join(carry, on=[*keys, _B], how="left")
    first = F.col("__rn") == 1
    out = joined.withColumn(out_col, F.when(first, F.col("__carry")).otherwise(F.col("__lag_local")))
    if has_prev_col:
        out = out.withColumn(
            has_prev_col, F.when(first, F.coalesce(F.col("__carry_exists"), F.lit(False)))
            .otherwise(F.lit(True)))
    return out.drop(_B, "__rn", "__lag_local", "__carry", "__carry_exists")


def next_rows(df: DataFrame, keys: list[str], order_cols: list[str], cols: list[str], k: int,
              prefix: str = "next", buckets: Buckets | None = None,
              rows_per_bucket: int | None = None) -> DataFrame:
    """Attach ``cols`` of the next ``k`` rows of the same key (a bucketed ``lead``).

    Adds ``{prefix}{i}_{c}`` for i in 1..k; null where the key has fewer rows
    after this one.  Rows near the end of a bucket take their followers from
    the first ``k`` rows of later buckets, gathered in a table of at most
    ``k`` rows per key and bucket.
    """
    buckets = buckets or plan_buckets(df, order_cols[0], rows_per_bucket)
    x = _bucketed(df, buckets)
    w = Window.partitionBy(*keys, _B).orderBy(*_order(order_cols))
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    x = (x.withColumn("__rn", F.row_number().over(w))
         .withColumn("__cnt", F.count(F.lit(1)).over(w_all)))
    for i in range(1, k + 1):
        for c in cols:
            x = x.withColumn(f"__l{i}_{c}", F.lead(c, i).over(w))
    names = {(i, c): f"{prefix}{i}_{c}" for i in range(1, k + 1) for c in cols}
    if buckets.n == 1:
        for (i, c), name in names.items():
            x = x.withColumn(name, F.col(f"__l{i}_{c}"))
        return x.drop(_B, "__rn", "__cnt", *[f"__l{i}_{c}" for (i, c) in names])
    heads = x.filter(F.col("__rn") <= k).select(*keys, _B, "__rn", "__cnt", *cols)
    hw = Window.partitionBy(*keys).orderBy(_B, "__rn")
    after = heads
    for j in range(1, k + 1):
        for c in cols:
            after = after.withColumn(f"__a{j}_{c}", F.lead(c, j).over(hw))
    boundary = (after.filter(F.col("__rn") == F.least(F.lit(k), F.col("__cnt")))
                .select(*keys, _B, *[f"__a{j}_{c}" for j in range(1, k + 1) for c in cols]))
    joined = x.join(boundary, on=[*keys, _B], how="left")
    for (i, c), name in names.items():
        expr = F.when(F.col("__rn") + i <= F.col("__cnt"), F.col(f"__l{i}_{c}"))
        for j in range(1, i + 1):
            expr = expr.when(F.col("__rn") + i - F.col("__cnt") == j, F.col(f"__a{j}_{c}"))
        joined = joined.withColumn(name, expr)
    drop = [_B, "__rn", "__cnt"] + [f"__l{i}_{c}" for (i, c) in names] \
        + [f"__a{j}_{c}" for j in range(1, k + 1) for c in cols]
    return joined.drop(*drop)


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                      buckets: Buckets | None = None,
                      rows_per_bucket: int | None = None) -> DataFrame:
    """Largest ``value_col`` among all rows with a smaller ``order_col`` (no key).

    This replays a global watermark: the maximum event time seen before each
    arrival.  Inside a bucket a running max gives the local part; the maxima of
    earlier buckets come from a table with one row per bucket, whose size is
    known before it is broadcast.
    """
    buckets = buckets or plan_buckets(
        df, order_col, rows_per_bucket,
        min_buckets=df.sparkSession.sparkContext.defaultParallelism)
    x = _bucketed(df, buckets)
    w = (Window.partitionBy(_B).orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, -1))
    local = x.withColumn("__local", F.max(value_col).over(w))
    if buckets.n == 1:
        return local.withColumn(out_col, F.col("__local")).drop(_B, "__local")
    per_bucket = x.groupBy(_B).agg(F.max(value_col).alias("__bmax"))
    carry = per_bucket.select(
        _B, F.max("__bmax").over(Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1))
        .alias("__carry"))
    if buckets.n <= MAX_BROADCAST_BUCKETS:
        carry = F.broadcast(carry)
    joined = local.join(carry, on=_B, how="left")
    return (joined.withColumn(out_col, F.greatest("__local", "__carry"))
            .drop(_B, "__local", "__carry"))
