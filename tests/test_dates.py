"""Validate date arithmetic against Python's datetime module."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, explode, lit

from ledgermart.functions import dates
from ledgermart.plans.dimensions import build_date_dimension, build_date_spine


@pytest.fixture(scope="module")
def samoan_spark(spark):
    """Return a session in Samoa's time zone, which skipped 30 December 2011 and so exposes reliance on local time."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    return session


def count_sundays_after(start_date: date, end_date: date) -> int:
    return int(end_date.strftime("%U")) - int(start_date.strftime("%U"))


def test_date_dimension_attributes_for_full_calendar(samoan_spark):
    spine_df = build_date_spine(
        samoan_spark, dates.CALENDAR.first_day, dates.CALENDAR.last_day
    )
    rows = build_date_dimension(spine_df).collect()
    assert (len(rows), len(rows[0]), sum(row.is_weekend for row in rows)) == (
        10_958,
        28,
        3_132,
    )
    for row in rows:
        day = row.date_key
        assert (
            f"{row.weekday_name} {row.month_name} {row.mmyyyy} {row.month_year}"
            == f"{day:%A %B %m%Y %b%Y}"
        )
        assert (row.weekday, row.iso_week_of_year) == (
            day.isoweekday() % 7 + 1,
            day.isocalendar().week,
        )
        assert row.week_of_month == 1 + count_sundays_after(day.replace(day=1), day)
        assert row.week_of_year == 1 + count_sundays_after(date(day.year, 1, 1), day)
        assert row.first_day_of_quarter <= day <= row.last_day_of_quarter
        assert row.first_day_of_next_month == (
            day.replace(day=28) + timedelta(days=4)
        ).replace(day=1)


def test_date_attributes_are_independent_of_spine_range(spark):
    (row,) = build_date_dimension(
        build_date_spine(spark, date(2000, 12, 31), date(2000, 12, 31))
    ).collect()
    assert (row.day_suffix, row.dow_in_month, row.week_of_month, row.week_of_year) == (
        "st",
        5,
        6,
        54,
    )
    assert (row.first_day_of_quarter, row.quarter_name) == (date(2000, 10, 1), "Fourth")


def test_period_diff_counts_boundaries_and_add_periods_preserves_day_of_month(spark):
    year_end = lit(date(2023, 12, 31))
    next_year_start = lit(date(2024, 1, 1))
    units = ("day", "month", "quarter", "year")
    assert spark.range(1).select(
        *(dates.period_diff(year_end, next_year_start, unit) for unit in units)
    ).first() == (1, 1, 1, 1)
    shifted_df = spark.range(1).select(
        *(dates.add_periods(lit(date(2024, 2, 29)), unit, 1) for unit in units)
    )
    assert shifted_df.first() == (
        date(2024, 3, 1),
        date(2024, 3, 29),
        date(2024, 5, 29),
        date(2025, 2, 28),
    )


def test_epoch_seconds_ignore_session_time_zone(samoan_spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2011, 12, 30, 12),
        datetime(2019, 9, 29, 3, 30),
    ]
    epoch_seconds = dates.to_epoch_seconds("at")
    timestamps_df = samoan_spark.range(1).select(
        explode(array(*map(dates.wall_clock, timestamps))).alias("at")
    )
    result_df = timestamps_df.select(
        epoch_seconds, dates.from_epoch_seconds(epoch_seconds)
    )
    assert result_df.collect() == [
        ((ts - datetime(1970, 1, 1)).total_seconds(), ts) for ts in timestamps
    ]
