"""Tests for the models' holdout accuracy and for data leakage."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from ledgermart.models import queries
from ledgermart.models.cash import forecast_withdrawals
from ledgermart.models.customers import score_inactivity
from ledgermart.plans.postings import get_atm_locations, get_atm_withdrawals
from ledgermart.sources.bank import Bank
from ledgermart.sources.scratch import Scratch
from tests.support import run_sql, sorted_rows
from tests.tiny_bank import posting, write_tiny_bank


@pytest.fixture
def bank(spark, sample_source):
    return Bank(spark, sample_source)


def area_under_curve(labeled_scores: list[tuple[bool, float]]) -> float:
    positives, negatives = (
        np.array([score for label, score in labeled_scores if label is target])
        for target in (True, False)
    )
    return float(np.mean(np.sign(positives[:, None] - negatives)) + 1) / 2


def unexplained_variance_ratio(rows: list[tuple]) -> float:
    points, segment = np.array([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    inertia = sum(
        ((points[segment == k] - points[segment == k].mean(axis=0)) ** 2).sum()
        for k in range(4)
    )
    return inertia / (points**2).sum()


def test_inactivity_is_predicted_without_label_leakage(spark, bank):
    rows = sorted_rows(queries.customer_inactivity_model(spark, bank.source))
    assert (
        area_under_curve(
            [(not active, score) for _, active, score in rows if active is not None]
        )
        >= 0.7
    )

    first_id, flag, score = rows[0]
    flipped_flag = when(col("customer_id") == first_id, not flag).otherwise(
        col("is_active")
    )
    customers_df = bank.customer.withColumn("is_active", flipped_flag)
    rescored = sorted_rows(
        score_inactivity(bank.ledger, bank.account, customers_df, Scratch(spark))
    )
    assert rescored[0] == (first_id, not flag, score)
    assert rescored[1:] != rows[1:]


def test_every_customer_gets_an_inactivity_score(spark, awkward_source, tmp_path):
    for source in (awkward_source, write_tiny_bank(tmp_path)):
        rows = sorted_rows(queries.customer_inactivity_model(spark, source))
        assert [row[:2] for row in rows] == sorted_rows(
            Bank(spark, source).customer.select("customer_id", "is_active")
        )
        assert all(0 <= row[2] <= 1 for row in rows)


def test_forecast_beats_mean_baseline_without_lookahead(spark, bank):
    start_date = date(2024, 10, 1)
    end_date = date(2024, 12, 31)
    rows = sorted_rows(
        queries.atm_outflow_forecast(spark, bank.source, start_date, end_date)
    )
    actual, forecast = np.array([row[2:] for row in rows]).T
    assert ((actual - forecast) ** 2).sum() <= 0.9 * (
        (actual - actual.mean()) ** 2
    ).sum()

    history_df = get_atm_withdrawals(bank, bank.as_of(datetime(2024, 10, 1)).ledger)
    as_of_forecast_df = forecast_withdrawals(
        history_df, get_atm_locations(bank), start_date, end_date, Scratch(spark)
    )
    assert [row[3] for row in sorted_rows(as_of_forecast_df)] == list(forecast)


def test_forecast_covers_every_atm_and_day(shuffling_spark, awkward_source):
    rows = sorted_rows(queries.atm_outflow_forecast(shuffling_spark, awkward_source))
    sql = """
        SELECT location_id, transaction_date, count(*) FILTER (amount < 0)
        FROM (
            SELECT location_id, DATE '2024-10-01' + unnest(range(92))::INT AS transaction_date
            FROM bank_location JOIN bank_location_type USING (location_type_id) WHERE location_type_name = 'ATM'
        ) LEFT JOIN bank_ledger USING (location_id, transaction_date)
        GROUP BY ALL
    """
    assert [row[:3] for row in rows] == sorted_rows(run_sql(awkward_source, sql))
    assert all(0 <= row[3] < math.inf for row in rows)


def test_forecast_trains_on_full_history(spark, tmp_path):
    start_date = date(2024, 10, 1)
    fridays = [date(2019, 1, 4) + timedelta(weeks=week) for week in range(100)]
    days = fridays * 5 + [start_date - timedelta(age) for age in range(1, 71)]
    ledger = [
        posting(
            10,
            str(day),
            -20,
            location=1,
            posted=datetime.combine(day, datetime.min.time()),
        )
        for day in days
    ]
    ledger.append(posting(10, "1900-01-01", -20, location=1))
    forecast_df = queries.atm_outflow_forecast(
        spark,
        write_tiny_bank(tmp_path, ledger=ledger),
        start_date,
        start_date + timedelta(6),
    )
    by_weekday = {
        row.date_key.strftime("%A"): row.forecast_count for row in forecast_df.collect()
    }
    assert by_weekday["Friday"] > 5 * by_weekday["Thursday"] > 0
