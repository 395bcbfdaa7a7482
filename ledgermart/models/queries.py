"""Model entry points. Each takes a Spark session and a source location, and loads its own inputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgermart.models import cash, customers
from ledgermart.plans.postings import (
    get_atm_locations,
    get_atm_withdrawals,
    with_atm_flag,
)
from ledgermart.sources.bank import Bank
from ledgermart.sources.scratch import Scratch


def customer_inactivity_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict whether each customer is inactive, to impute missing flags and detect stale ones."""
    bank = Bank(spark, source)
    return customers.score_inactivity(
        bank.ledger, bank.account, bank.customer, Scratch(spark)
    )


def atm_outflow_forecast(
    spark: SparkSession,
    source: str,
    start_date: date = date(2024, 10, 1),
    end_date: date = date(2024, 12, 31),
) -> DataFrame:
    """Return forecast and actual daily withdrawal counts for each ATM over a date range."""
    bank = Bank(spark, source)
    withdrawals = get_atm_withdrawals(bank, bank.ledger)
    return cash.forecast_withdrawals(
        withdrawals, get_atm_locations(bank), start_date, end_date, Scratch(spark)
    )
