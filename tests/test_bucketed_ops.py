"""Bucketed ordered operators against plain pandas, with a hot key and many buckets."""

import datetime
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from callscope.operators.ordered import (apart_when_busy, next_rows, plan_buckets, prefix_max_before, previous_value,
                                         running_sum)
from callscope.operators.sequences import callee_busy_streaks


def _frame(seed: int, n: int = 400):
    rng = np.random.default_rng(seed)
    keys = np.where(rng.random(n) < 0.4, "hot", rng.choice(["a", "b", "c", "d"], n))
    seq = rng.permutation(np.arange(n) * 7 + 3)
    val = rng.integers(-5, 50, n)
    val = np.where(rng.random(n) < 0.05, -1, val)
    return pd.DataFrame({"k": keys, "seq": seq.astype("int64"), "v": val.astype("int64")})


@pytest.mark.parametrize("seed,rows_per_bucket", [(1, 13), (2, 50), (3, 1000)])
def test_running_sum_and_lag(spark, seed, rows_per_bucket):
    pdf = _frame(seed)
    df = spark.createDataFrame(pdf)
    got = running_sum(df, ["k"], ["seq"], "v", "total", rows_per_bucket=rows_per_bucket).toPandas()
    want = pdf.sort_values("seq").assign(total=lambda d: d.groupby("k")["v"].cumsum())
    merged = got.merge(want, on=["k", "seq", "v"], suffixes=("", "_want"))
    assert len(merged) == len(pdf) and (merged["total"] == merged["total_want"]).all()

    got = previous_value(df, ["k"], ["seq"], "v", "prev", "has_prev",
                         rows_per_bucket=rows_per_bucket).toPandas()
    want = pdf.sort_values("seq").assign(prev=lambda d: d.groupby("k")["v"].shift(1))
    merged = got.merge(want, on=["k", "seq", "v"], suffixes=("", "_want"))
    assert (merged["has_prev"] == merged["prev_want"].notna()).all()
    both = merged[merged["has_prev"]]
    assert (both["prev"] == both["prev_want"]).all()


@pytest.mark.parametrize("seed,rows_per_bucket", [(4, 11), (5, 1000)])
def test_next_rows(spark, seed, rows_per_bucket):
    pdf = _frame(seed)
    df = spark.createDataFrame(pdf)
    got = next_rows(df, ["k"], ["seq"], ["v", "seq"], 2, rows_per_bucket=rows_per_bucket).toPandas()
    s = pdf.sort_values("seq")
    want = s.assign(n1=s.groupby("k")["seq"].shift(-1), n2=s.groupby("k")["seq"].shift(-2),
                    w1=s.groupby("k")["v"].shift(-1))
    merged = got.merge(want, on=["k", "seq", "v"])
    assert len(merged) == len(pdf)
    for a, b in (("next1_seq", "n1"), ("next2_seq", "n2"), ("next1_v", "w1")):
        left = merged[a].astype("float")
        right = merged[b].astype("float")
        assert ((left == right) | (left.isna() & right.isna())).all(), a


@pytest.mark.parametrize("rows_per_bucket", [9, 100000])
def test_prefix_max_before(spark, rows_per_bucket):
    pdf = _frame(6)
    df = spark.createDataFrame(pdf)
    got = prefix_max_before(df, "seq", "v", "m", rows_per_bucket=rows_per_bucket).toPandas()
    s = pdf.sort_values("seq")
    want = s.assign(m=s["v"].cummax().shift(1))
    merged = got.merge(want, on=["k", "seq", "v"], suffixes=("", "_want"))
    left, right = merged["m"].astype("float"), merged["m_want"].astype("float")
    assert ((left == right) | (left.isna() & right.isna())).all()


def test_bucket_plan_ignores_outlying_times(spark):
    from callscope.operators.ordered import plan_buckets
    base = 1_772_409_600_000
    times = [0, 0, 0] + [base + i * 37 for i in range(10_000)] + [base * 3]
    df = spark.createDataFrame([(t,) for t in times], "t bigint")
    plan = plan_buckets(df, "t", rows_per_bucket=1000)
    assert plan.n >= 9
    sizes = df.groupBy(plan.expr().alias("b")).count().collect()
    assert max(r["count"] for r in sizes) <= 1500
    # Buckets follow the order of the column.
    ordered = df.select("t", plan.expr().alias("b")).orderBy("t").collect()
    assert all(a["b"] <= b["b"] for a, b in zip(ordered, ordered[1:]))


def test_buckets_stay_near_their_target_with_outlying_values(spark):
    rows = 1_000_000
    value = (F.when(F.col("id") % 5_000 == 0, 0).when(F.col("id") % 7_001 == 0, F.lit(1 << 50))
             .otherwise(F.lit(1_700_000_000_000) + F.col("id") * 3))
    df = spark.range(rows).select((value + F.col("id") % 97).alias("t"))
    buckets = plan_buckets(df, "t", rows_per_bucket=2_000)
    largest = df.groupBy(buckets.expr().alias("b")).count().agg(F.max("count")).first()[0]
    assert largest <= 4_000
    order = (df.groupBy(buckets.expr().alias("b")).agg(F.min("t").alias("low"), F.max("t").alias("high"))
             .orderBy("b").collect())
    assert all(a.high < b.low for a, b in zip(order, order[1:]))


def test_no_range_is_too_full_with_gaps_anywhere(spark):
    # Two long gaps in the middle, and half of all rows within a few values.
    value = (F.when(F.col("id") % 2 == 0, F.lit(5_000_000_000) + F.col("id") % 1_009)
             .when(F.col("id") < 700_000, F.col("id")).otherwise(F.lit(1 << 55) + F.col("id") * 11))
    df = spark.range(1_500_000).select(value.alias("t"))
    for rows_per_bucket in (1_000, 40_000):
        buckets = plan_buckets(df, "t", rows_per_bucket=rows_per_bucket)
        sizes = df.groupBy(buckets.expr().alias("b")).agg(F.count("t").alias("n"), F.min("t").alias("low"),
                                                          F.max("t").alias("high")).orderBy("b").collect()
        assert max(r.n for r in sizes) <= 2 * rows_per_bucket
        assert len(sizes) >= 0.7 * 1_500_000 / rows_per_bucket
        assert all(a.high < b.low for a, b in zip(sizes, sizes[1:]))


@pytest.mark.parametrize("rows_per_bucket", [50, 5_000])
def test_only_busy_keys_are_cut_into_ranges(spark, rows_per_bucket):
    key = F.when(F.col("id") % 5 == 0, "hot").when(F.col("id") % 100 < 99, F.col("id").cast("string"))
    df = spark.range(60_000).select(F.col("id").alias("seq"), key.alias("k"))
    buckets = plan_buckets(df, "seq", rows_per_bucket, key="k")
    seen = []

    def count(rows, ranges):
        seen.append((ranges.n > 1, {r.k for r in rows.select("k").distinct().collect()}))
        return rows.groupBy("k").count()

    counts = {r.k: r["count"] for r in apart_when_busy(df, "k", buckets, count).collect()}
    assert counts == {r.k: r["count"] for r in df.groupBy("k").count().collect()}
    (_, others), (_, busy) = sorted(seen, key=lambda s: s[0])
    assert [in_ranges for in_ranges, _ in seen] == [False, True]
    assert "hot" in busy and len(busy) <= 2 and "hot" not in others
    assert plan_buckets(df, "seq", 1_000_000, key="k").busy == ()


@pytest.mark.parametrize("rows_per_bucket", [20, None])
def test_busy_streaks_of_hot_and_quiet_callees(spark, rows_per_bucket):
    rng = random.Random(9)
    rows = [(i, "s", rng.choice("ab"), rng.choice([*["hot"] * 6, "x", "y", "z", None]),
             rng.choice([*["busy"] * 5, "fail", None]), i // 2, 1, datetime.datetime(2026, 3, 2, 9, i // 60, i % 60))
            for i in range(600)]
    rows += [(1_000 + i, *row[1:7], datetime.datetime(2026, 3, 3)) for i, row in enumerate(rows[::7])]  # delivered again
    want, last, seen = {}, {}, set()
    for seq, *call, ts in rows:
        callee, kind = call[2], call[3]
        if callee is None or tuple(call) in seen:
            continue
        seen.add(tuple(call))
        if kind != "busy":
            last.pop(callee, None)
            continue
        first = last.setdefault(callee, (seq, ts))
        want[first[0]] = (callee, first[0], seq, want.get(first[0], (0,) * 4)[3] + 1, first[1], ts)
    calls = spark.createDataFrame(rows, "seq bigint, sid string, call_out string, call_in string, call_type string, "
                                        "call_time bigint, duration bigint, arrival_ts timestamp")
    assert sorted(map(tuple, callee_busy_streaks(calls, rows_per_bucket).collect())) == sorted(want.values())
