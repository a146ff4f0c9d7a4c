"""Time text and dates do not depend on the session's time zone and survive absurd values."""

import pytest
from pyspark.sql import functions as F

from callscope.functions.timefmt import utc_date_of_millis, utc_millis_text, utc_text


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_both_hours_of_a_clock_change_stay_apart(new_york):
    # 2026-11-01 05:30 and 06:30 UTC are both 01:30 in New York; 2026-03-08 02:30 does not exist there.
    rows = [(1793511000000,), (1793514600123,), (1772937000000,), (-1,)]
    got = new_york.createDataFrame(rows, "ms long").select(utc_millis_text("ms").alias("t"), utc_text(
        F.timestamp_millis("ms"), "yyyy-MM-dd--HH").alias("h")).collect()
    assert [tuple(r) for r in got] == [
        ("2026-11-01 05:30:00", "2026-11-01--05"), ("2026-11-01 06:30:00", "2026-11-01--06"),
        ("2026-03-08 02:30:00", "2026-03-08--02"), ("1969-12-31 23:59:59", "1969-12-31--23")]


def test_a_call_time_near_the_limit_has_no_date(spark):
    df = spark.createDataFrame([(9 * 10 ** 18,), (0,), (None,)], "ms long")
    got = [r.d for r in df.select(utc_date_of_millis("ms").alias("d")).collect()]
    assert got[0] is None and str(got[1]) == "1970-01-01" and got[2] is None


def test_formats_are_cut_from_years_of_any_length(spark):
    df = spark.createDataFrame([(0,), (253402300800000,), (-62135596800001,)], "ms long")
    ts = F.timestamp_millis("ms")
    got = df.select(utc_text(ts, "dd.MM.yyyy"), utc_text(ts, "yyyy-MM-dd HH:mm:ss"), utc_text(ts, "HHmm")).collect()
    assert [tuple(r) for r in got] == [
        ("01.01.1970", "1970-01-01 00:00:00", "0000"), ("01.01.+10000", "+10000-01-01 00:00:00", "0000"),
        ("31.12.0000", "0000-12-31 23:59:59", "2359")]
