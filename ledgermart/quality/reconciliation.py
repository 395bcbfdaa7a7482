"""Reconciliation between the source ledger and the loaded fact tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    least,
    lit,
    max_by,
    when,
)

from ledgermart.functions.dates import (
    CALENDAR,
    Calendar,
    period_end,
    period_start,
    wall_clock,
)
from ledgermart.functions.money import (
    TOTAL_TYPE,
    inflow_outflow_measures,
    is_inflow,
    is_nonzero_amount,
    is_outflow,
    coalesce_zero,
    sum_amount_if,
    roll_up,
    total,
)
from ledgermart.operators.joins import star_join
from ledgermart.operators.sequences import closing_totals, cumulative_window
from ledgermart.plans.dimensions import loadable_ids
from ledgermart.plans.snapshots import GRAIN, group_by_period
from ledgermart.plans.star import (
    DIM_ACCOUNT,
    DIM_CURRENCY,
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    Warehouse,
)
from ledgermart.sources.bank import Bank
from ledgermart.sources.tables import Table

# In priority order: the first dimension with a missing member is reported as the exclusion reason.
_MEMBER_DIMENSIONS = {
    "account": DIM_ACCOUNT,
    "customer": DIM_CUSTOMER,
    "currency": DIM_CURRENCY,
    "employee": DIM_EMPLOYEE,
}


def summarize_ledger_outcomes(bank: Bank, calendar: Calendar = CALENDAR) -> DataFrame:
    """Summarize ledger rows by currency and outcome: loaded into the monthly fact's flows, or an exclusion reason."""
    dimension_ids = {
        f"{name}_id": loadable_ids(bank, spec).withColumn(name, lit(True))
        for name, spec in _MEMBER_DIMENSIONS.items()
    }
    exclusion_reason = coalesce(
        *(when(isnull(name), f"no_{name}") for name in _MEMBER_DIMENSIONS)
    )
    accounts = star_join(bank.account, dimension_ids).select(
        "account_id",
        "currency_id",
        lit(True).alias("known"),
        exclusion_reason.alias("gap"),
    )

    posting_totals = bank.ledger.groupBy(
        "account_id",
        calendar.covers("transaction_date").alias("in_calendar"),
        is_nonzero_amount().alias("moves"),
    ).agg(count("*").alias("row_count"), *inflow_outflow_measures())
    outcome = coalesce(
        when(isnull("known"), "unknown_account"),
        when(~col("in_calendar"), "outside_calendar"),
        "gap",
        when(col("moves"), "loaded").otherwise("no_flow"),
    )
    return (
        posting_totals.join(accounts, "account_id", "left")
        .groupBy(outcome.alias("outcome"), "currency_id")
        .agg(
            *roll_up("row_count"),
            count_distinct("account_id").alias("account_count"),
            *roll_up("inflow_amount", "outflow_amount"),
        )
    )


def find_stale_months(
    ledger: DataFrame, first_run: datetime, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Find account-months where the rollup of an append-only daily snapshot differs from the ledger.

    Simulates loading the snapshot at ``first_run`` and again now. Days written by the first run are
    never updated. The snapshot and the true totals are computed in a single ledger scan.
    """
    before_first_run = col("posted_at") < wall_clock(first_run)
    loaded_in_first_run = count_if(before_first_run) > 0
    daily_totals = group_by_period(
        ledger, "day", calendar.first_day, calendar.last_day
    ).agg(
        loaded_in_first_run.alias("stored_early"),
        when(loaded_in_first_run, count_if(before_first_run))
        .otherwise(count("*"))
        .alias("daily_rows"),
        count("*").alias("true_rows"),
        sum_amount_if(before_first_run).alias("early_net"),
        sum_amount_if().alias("true_net"),
    )
    # Repartition by account so the monthly aggregation and the window share one shuffle.
    monthly_totals = (
        daily_totals.withColumnRenamed("date_key", "day")
        .repartition("account_id")
        .groupBy("account_id", period_end("day", "month").alias("date_key"))
        .agg(
            *roll_up("daily_rows", "true_rows"),
            total(
                when(col("stored_early"), col("early_net")).otherwise(col("true_net"))
            ).alias("daily_net"),
            *(total(name).alias(name) for name in ("true_net", "early_net")),
            max_by("stored_early", "day").alias("closed_early"),
        )
    )
    running_window = cumulative_window("account_id", "date_key")
    first_run_balance, true_balance = (
        F.sum(net_col).over(running_window).cast(TOTAL_TYPE)
        for net_col in ("early_net", "true_net")
    )
    daily_balance = when(col("closed_early"), first_run_balance).otherwise(true_balance)
    return (
        monthly_totals.withColumns(
            {"daily_balance": daily_balance, "true_balance": true_balance}
        )
        .filter(col("date_key") >= calendar.first_day)
        .filter(
            "daily_rows <> true_rows OR daily_net <> true_net OR daily_balance <> true_balance"
        )
        .drop("early_net", "closed_early")
    )


def compute_balance_drift(daily_balances: DataFrame) -> DataFrame:
    """Summarize the drift between the stored daily ``balance`` and ``true_balance`` for each account."""
    drift = (coalesce_zero("balance") - coalesce_zero("true_balance")).cast(TOTAL_TYPE)
    return (
        daily_balances.select(*GRAIN, drift.alias("drift"))
        .groupBy("account_id")
        .agg(
            count("*").alias("day_count"),
            count_if(col("drift") != 0).alias("wrong_days"),
            F.min(when(col("drift") != 0, col("date_key"))).alias("first_wrong_date"),
            F.max(F.abs("drift")).alias("largest_drift"),
            max_by("drift", "date_key").alias("final_drift"),
        )
    )


def summarize_drift_by_month(
    warehouse: Warehouse, fact: Table, ledger: DataFrame
) -> DataFrame:
    """Count accounts by the month in which their balance in a stored fact first diverges from the ledger.

    Restating from a given month corrects the accounts counted in that month and all later ones.
    """
    stored_balances = (
        warehouse.with_ids(fact.read(), warehouse.dim_account)
        .select(*GRAIN, "balance")
        .distinct()
    )
    postings = ledger.withColumnRenamed("transaction_date", "date_key")
    true_balances = closing_totals(
        postings, "account_id", "date_key", "amount", "true_balance"
    )
    return (
        compute_balance_drift(stored_balances.join(true_balances, GRAIN, "left"))
        .filter(col("wrong_days") > 0)
        .groupBy(period_start("first_wrong_date", "month").alias("first_wrong_month"))
        .agg(count("*").alias("account_count"), F.sum("wrong_days").alias("wrong_days"))
    )


def find_reversals(ledger: DataFrame) -> DataFrame:
    """Find offsetting postings, returning one row per account, day and absolute amount (``size``).

    Each pair nets to zero in the balance, but inflates both inflows and outflows in the facts;
    ``inflated_amount`` is the total overstatement. Pairs are counted without being materialized.
    """
    amount_groups = (
        ledger.filter(is_nonzero_amount())
        .groupBy("account_id", "transaction_date", F.abs("amount").alias("size"))
        .agg(
            least(count_if(is_inflow()), count_if(is_outflow())).alias("pair_count"),
            count("*").alias("row_count"),
            F.min("posted_at").alias("first_posted_at"),
            F.max("posted_at").alias("last_posted_at"),
        )
    )
    inflated_amount = (col("size") * col("pair_count")).cast(TOTAL_TYPE)
    return amount_groups.filter(col("pair_count") > 0).withColumn(
        "inflated_amount", inflated_amount
    )


def find_purged_accounts(
    dimension: DataFrame, accounts: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Find dimension members missing from the source ``accounts``, with their ledger activity and balance.

    Merges never delete these members, but without a customer and currency they get no new fact rows. Their
    balances are silently excluded from every total, so any nonzero balance should be investigated.
    """
    members = dimension.groupBy("account_id").agg(
        F.max("account_key").alias("account_key"), count("*").alias("version_count")
    )
    activity = ledger.groupBy("account_id").agg(
        count("*").alias("row_count"),
        sum_amount_if().alias("balance"),
        F.max("transaction_date").alias("last_transaction_date"),
    )
    return (
        members.join(accounts, "account_id", "left_anti")
        .join(activity, "account_id", "left")
        .withColumns({name: coalesce_zero(name) for name in ("row_count", "balance")})
    )
