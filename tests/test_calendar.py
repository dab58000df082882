"""Test date arithmetic against a day-by-day reference implementation."""

from datetime import date

import pytest
from pyspark.sql.functions import col, date_add, lit

from daymark.clock import DAY, HOUR, MINUTE, business_date_at
from daymark.functions import calendar
from tests.builders import at, make_df, collect_tuples


def _weekdays(day, offsets):
    return [
        day + offset * DAY for offset in offsets if (day + offset * DAY).weekday() < 5
    ]


@pytest.mark.parametrize("count", [1, 4, 5, 23])
def test_weekday_arithmetic(spark, count):
    days = [
        start + offset * DAY
        for start in (date(1969, 12, 20), date(2026, 2, 25))
        for offset in range(21)
    ]
    day = col("day")
    end_day = date_add("day", count)
    result_df = make_df(spark, "day date", zip(days)).select(
        day,
        calendar.add_weekdays(day, count).alias("after"),
        calendar.subtract_weekdays(day, count).alias("before"),
        calendar.next_weekdays(day, lit(count)).alias("next"),
        calendar.weekdays_between(day, end_day).alias("between"),
    )
    for day, after, before, next_days, between in collect_tuples(result_df):
        assert next_days == _weekdays(day, range(1, 40))[:count]
        assert after == next_days[-1]
        assert before == _weekdays(day, range(-1, -40, -1))[count - 1]
        assert between == _weekdays(day, range(count + 1))


def test_non_positive_weekday_offset_leaves_date_unchanged(spark):
    sunday = lit(date(2026, 3, 15))
    shifted_dates = [
        calendar.subtract_weekdays(sunday, 0),
        calendar.add_weekdays(sunday, -1),
    ]
    row = (
        spark.range(1)
        .select(*shifted_dates, calendar.next_weekdays(sunday, lit(0)))
        .first()
    )
    assert tuple(row) == (date(2026, 3, 15), date(2026, 3, 15), [])


@pytest.mark.parametrize("cutoff", [0, 6, 23])
def test_business_date_column_matches_python_implementation(spark, cutoff):
    timestamps_df = make_df(
        spark, "ts timestamp", [(at("03-12") + hour * HOUR,) for hour in range(24 * 7)]
    )
    for ts, day in collect_tuples(
        timestamps_df.withColumn("day", calendar.business_date(col("ts"), lit(cutoff)))
    ):
        assert day == business_date_at(ts, cutoff)


def test_business_date_is_friday_on_weekends_and_before_monday_cutoff():
    friday = date(2026, 3, 13)
    assert [
        business_date_at(at(text))
        for text in ("03-14 12:00", "03-15 23:00", "03-16 05:59")
    ] == [friday] * 3
    assert business_date_at(at("03-16 06:00")) == date(2026, 3, 16)


def test_parses_dates_and_detects_format(spark):
    expected = [
        ("01/05/25", "invalid", None),
        ("05/13/2025", "mmdd", date(2025, 5, 13)),
        ("1/5/2025", "ddmm_ambiguous", date(2025, 5, 1)),
        ("13/05/2025", "ddmm", date(2025, 5, 13)),
        ("13/05/2025\n", "invalid", None),
        ("31/02/2025", "invalid", None),
    ]
    df = make_df(spark, "text string", expected)
    assert (
        collect_tuples(df.withColumns(calendar.parse_date_with_format(col("text"))))
        == expected
    )


def test_parses_durations_to_seconds(spark):
    expected = [
        (" 2H ", 7200),
        ("1.5h", 60),
        ("30d", 2_592_000),
        ("45m", 2700),
        ("90", 90),
    ]
    df = make_df(spark, "text string", expected)
    assert (
        collect_tuples(
            df.withColumn("seconds", calendar.duration_seconds(col("text"), MINUTE))
        )
        == expected
    )
