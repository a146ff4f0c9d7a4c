"""Plan shapes that matter at scale: JVM-side work, pruned scans, no raw rows in one task."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from callscope.jobs import JOBS
from callscope.operators import alerts, clones
from callscope.operators.enrich import lookup_names
from callscope.operators.ordered import ROWS_PER_BUCKET_CONF
from callscope.operators.sequences import callee_busy_streaks, gap_from_first
from callscope.session import materialize
from callscope.sources.tables import read_table

from testkit import data_folder

# Jobs whose exact form folds rows in Python (constant-memory pandas functions).
PYTHON_JOBS = {"failed_call_alerts", "alerts_per_hour", "named_failure_alerts", "callee_alert_summary",
               "approx_word_counts"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDTF", "ArrowEvalPythonUDTF")
AGGREGATES = ("HashAggregate", "SortAggregate", "ObjectHashAggregate")


def plan_lines(df) -> list[str]:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    text = out.getvalue().split("== Physical Plan ==")[-1]
    return [line for line in text.splitlines() if line.strip()]


def _depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


def single_partition_over_raw_rows(lines: list[str]) -> list[str]:
    """Exchanges to one partition whose subtree reaches a scan without an aggregate."""
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        base = _depth(line)
        stack: list[tuple[int, bool]] = []
        for sub in lines[i + 1:]:
            d = _depth(sub)
            if d <= base:
                break
            while stack and stack[-1][0] >= d:
                stack.pop()
            is_agg = any(a in sub for a in AGGREGATES)
            if ("Scan" in sub or "Range" in sub) and not any(a for _, a in stack):
                bad.append(line.strip())
                break
            stack.append((d, is_agg))
    return bad


@pytest.mark.parametrize("name", sorted(n for n in JOBS if n not in {"ingest_quality_counts", "observed_counts"}))
def test_plan_shape(spark, name):
    # Small buckets give the plan used on large inputs; with one bucket (inputs
    # of a few ten thousand rows) the ordered helpers sort in a single task.
    spark.conf.set(ROWS_PER_BUCKET_CONF, "300")
    try:
        lines = plan_lines(JOBS[name](spark, data_folder("sf0.001")))
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
    if name not in PYTHON_JOBS:
        assert not [l for l in lines if any(p in l for p in PYTHON_NODES)], name
    assert single_partition_over_raw_rows(lines) == [], name


def test_filters_and_columns_reach_the_scan(spark):
    lines = plan_lines(JOBS["success_duration_by_station"](spark, data_folder("sf0.001")))
    scan = next(l for l in lines if "FileScan parquet" in l)
    assert "EqualTo(call_type,success)" in scan and "IsNotNull(sid)" in scan
    assert "ReadSchema: struct<sid:string,call_type:string,duration:bigint>" in scan
    lines = plan_lines(JOBS["station_call_counts"](spark, data_folder("sf0.001")))
    scan = next(l for l in lines if "FileScan parquet" in l)
    assert "ReadSchema: struct<sid:string>" in scan


def test_aggregates_combine_before_the_shuffle(spark):
    lines = plan_lines(JOBS["station_type_counts"](spark, data_folder("sf0.001")))
    kinds = [l for l in lines if "HashAggregate" in l or "Exchange" in l]
    assert len(kinds) == 3 and "Exchange" in kinds[1]


def test_table_function_is_inlined(spark):
    lines = plan_lines(JOBS["udtf_word_count"](spark, data_folder("sf0.001")))
    assert any("Generate explode" in l for l in lines)
    assert not [l for l in lines if "Join" in l]


def test_failure_runs_are_numbered_without_joins(spark, monkeypatch):
    """Callees with fewer calls than a bucket are numbered in one sort, however many buckets the table would fill."""
    plans = []
    monkeypatch.setattr(alerts, "materialize", lambda df: plans.append(plan_lines(df)) or materialize(df))
    calls = read_table(spark, data_folder("sf0.001"), "call_records")
    assert calls.count() > 5 * 300
    alerts.callee_alert_summary(calls, rows_per_bucket=300)
    assert plans and not [line for lines in plans for line in lines if "Join" in line]


def test_clashes_are_found_with_one_shuffle_of_the_calls(spark, monkeypatch):
    """Callers with few calls are not cut into ranges, and all that is done per caller happens in one place."""
    plans = []
    monkeypatch.setattr(clones, "materialize", lambda df: plans.append(plan_lines(df)) or materialize(df))
    calls = read_table(spark, data_folder("sf0.001"), "call_records")
    clones.cloned_callers(calls, rows_per_bucket=1_000)
    assert len(plans) == 1 and not [line for line in plans[0] if "Join" in line]
    assert len([line for line in plans[0] if "Exchange" in line]) == 1


def test_busy_streaks_move_all_calls_once(spark):
    """Copies are dropped and streaks numbered where a callee's calls are; only busy answers move again."""
    calls = read_table(spark, data_folder("sf0.001"), "call_records")
    lines = plan_lines(callee_busy_streaks(calls, rows_per_bucket=1_000))
    assert not [line for line in lines if "Join" in line]
    moved = [line for line in lines if "Exchange" in line]
    assert len(moved) == 2 and "hashpartitioning(call_in" in moved[1] and "run" in moved[0]


def test_hot_keys_of_lookups_are_split(spark):
    """One caller makes most calls; the join spreads that caller's calls over several tasks and reads them once."""
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB"}
    # Several files, so that the hot key's rows come from several tasks.
    calls = spark.range(0, 400_000, 1, 8).select(
        F.col("id").alias("seq"), F.when(F.col("id") % 3 > 0, "hot").otherwise(F.col("id").cast("string")).alias("call_out"),
        F.col("id").cast("string").alias("call_in"), F.lit("success").alias("call_type"), F.col("id").alias("call_time"))
    names = spark.range(0, 400_000, 7).select(F.col("id").cast("string").alias("phone_number"), F.lit("name").alias("name"))
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        for df in (gap_from_first(calls), lookup_names(calls, names)):
            df.collect()
            assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in small:
            spark.conf.unset(key)
