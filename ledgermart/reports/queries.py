"""Report entry points, each taking a Spark session and the source location."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgermart.functions.dates import CALENDAR
from ledgermart.functions.money import is_outflow
from ledgermart.operators.joins import distinct_dates, lookup, lookup_as_of
from ledgermart.operators.sequences import with_closing_total
from ledgermart.plans.postings import (
    get_account_regions,
    get_atm_withdrawals,
    with_atm_flag,
    with_channel,
    with_city,
)
from ledgermart.reports import balances, customers, flows, listings, overdrafts
from ledgermart.sources.bank import STORED_DIM_ACCOUNT, STORED_DIMENSIONS, Bank
from ledgermart.sources.exports import CsvExport, read_in_order, write_in_order
from ledgermart.sources.scratch import Scratch, create_working_folder
from ledgermart.sources.tables import Table

BALANCE_DATES = (
    date(2022, 12, 31),
    date(2023, 12, 31),
    date(2024, 2, 29),
    date(2024, 6, 14),
)


def _get_withdrawals_in_calendar(bank: Bank) -> DataFrame:
    return get_atm_withdrawals(
        bank, bank.ledger.filter(CALENDAR.covers("transaction_date"))
    )


def global_row_number(spark: SparkSession, source: str) -> DataFrame:
    """Assign gapless row numbers to the full ledger in journal order."""
    return listings.build_journal(Bank(spark, source).ledger, Scratch(spark))


def ordered_read(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Export the stored account dimension in key order, and read it back with line numbers."""
    path = f"{destination or create_working_folder(spark)}/account_listing"
    write_in_order(Bank(spark, source).stored_dim_account, "account_key", path)
    return read_in_order(spark, path, STORED_DIM_ACCOUNT.schema)


def fact_listing(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Export the stored fact table with its business keys in key order, and read it back with line numbers."""
    bank = Bank(spark, source)
    dimensions = {key: bank.read(spec) for key, spec in STORED_DIMENSIONS.items()}
    return listings.export_fact_listing(
        bank.stored_fact,
        dimensions,
        f"{destination or create_working_folder(spark)}/fact_listing",
    )


def top_n(spark: SparkSession, source: str, one_in: int = 1_000) -> DataFrame:
    """List the largest outflows for inspection: one for every thousand ledger rows by default."""
    return listings.get_largest_outflows(
        Bank(spark, source).ledger, one_in, Scratch(spark)
    )


def filter_flows(
    spark: SparkSession,
    source: str,
    direction: str = "outflow",
    first: date = date(2023, 1, 1),
    last: date = date(2023, 12, 31),
    channels: Sequence[str] = ("ATM", "Branch"),
) -> DataFrame:
    """Filter postings by direction, date range and channel. Defaults to one year of cash withdrawals."""
    return listings.get_channel_postings(
        Bank(spark, source), direction, first, last, channels
    )


def join_enrich_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each posting with its customer, currency, handling employee and channel."""
    return listings.denormalize_postings(Bank(spark, source), Scratch(spark))


def first_row_per_group(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's first posting of every month."""
    return listings.get_first_posting_per_month(Bank(spark, source).ledger)


def running_balance(spark: SparkSession, source: str) -> DataFrame:
    """Add the account's end-of-day balance to every posting."""
    postings = Bank(spark, source).ledger.select(
        "account_id", "transaction_date", "posted_at", "amount"
    )
    return with_closing_total(
        postings, "account_id", "transaction_date", "amount", "balance"
    )


def ledger_date_attributes(spark: SparkSession, source: str) -> DataFrame:
    """Derive date parts, week numbers, names and labels directly from each posting's transaction date."""
    return listings.with_calendar_columns(Bank(spark, source).ledger)


def date_shift_and_distance(spark: SparkSession, source: str) -> DataFrame:
    """Measure the gaps between an account's active days, and compute follow-up dates."""
    return listings.compute_activity_gaps(Bank(spark, source).ledger)


def point_in_time_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Look up each posting's account number and overdraft limit as of its transaction date."""
    bank = Bank(spark, source)
    postings = bank.ledger.select("account_id", "transaction_date", "amount")
    extract_dates = distinct_dates(bank.account_extract, "extract_date")
    extracts = bank.account_extract.distinct()
    return lookup_as_of(
        postings,
        extracts,
        "account_id",
        "transaction_date",
        "extract_date",
        extract_dates,
    )


def balance_as_of(
    spark: SparkSession, source: str, days: Sequence[date] = BALANCE_DATES
) -> DataFrame:
    """Compute every account's balance on the given dates, both as known now and as known at the time."""
    bank = Bank(spark, source)
    return balances.compute_balances_as_of(bank.ledger, bank.account, days)


def monthly_snapshot_dense(spark: SparkSession, source: str) -> DataFrame:
    """Densify the monthly snapshot, forward-filling balances through months without postings."""
    return balances.densify_monthly_balances(Bank(spark, source).ledger)


def average_daily_balance(spark: SparkSession, source: str) -> DataFrame:
    """Compute each account's average, minimum and maximum end-of-day balance per active month."""
    return balances.summarize_daily_balances(Bank(spark, source).ledger)


def balance_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Report deposits and overdrawn balances by region and currency at each quarter end."""
    bank = Bank(spark, source)
    return balances.compute_regional_balances(
        bank.ledger, get_account_regions(bank, "left")
    )


def balance_roll_forward(
    spark: SparkSession, source: str, unit: str = "month"
) -> DataFrame:
    """Roll the bank's total balance per currency forward by period, for general ledger reconciliation."""
    bank = Bank(spark, source)
    return balances.build_roll_forward(bank.ledger, bank.account, unit)


def account_statement_export(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Export yearly account statements as CSV, partitioned by year, and read the export back."""
    bank = Bank(spark, source)
    export = CsvExport(
        spark,
        destination or f"{create_working_folder(spark)}/account_statements",
        balances.STATEMENTS,
    )
    export.replace(
        balances.build_yearly_statements(bank.ledger, bank.account, bank.customer)
    )
    return export.read()


def overdraft_breaches(spark: SparkSession, source: str) -> DataFrame:
    """List the account-months whose closing balance breached the overdraft limit in effect at the time."""
    bank = Bank(spark, source)
    return overdrafts.find_limit_breaches(bank.ledger, bank.account_extract)


def overdraft_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Find each account's runs of consecutive overdrawn days, with their duration and lowest balance."""
    return overdrafts.find_overdraft_episodes(Bank(spark, source).ledger)


def overdraft_limit_enforcement(spark: SparkSession, source: str) -> DataFrame:
    """Replay the ledger against current limits and summarize the outflows that would have been declined."""
    bank = Bank(spark, source)
    return overdrafts.enforce_overdraft_limits(
        bank.ledger, bank.account, Scratch(spark)
    )


def conditional_measures(
    spark: SparkSession, source: str, unit: str = "quarter"
) -> DataFrame:
    """Count and sum every ledger account's inflows, outflows and ATM outflows per period."""
    return flows.aggregate_account_flows(with_atm_flag(Bank(spark, source)), unit)


def channel_outflow_totals(spark: SparkSession, source: str) -> DataFrame:
    """Break down each account's quarterly outflows by channel."""
    bank = Bank(spark, source)
    return flows.aggregate_channel_outflows(
        with_channel(bank, bank.ledger.filter(is_outflow()))
    )


def join_period_range(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate each account's flows over the validity period of each overdraft limit."""
    bank = Bank(spark, source)
    return flows.aggregate_flows_by_limit_period(bank.ledger, bank.account_extract)


def flows_calendar_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up the six flow measures per currency by month, quarter, year and all time."""
    bank = Bank(spark, source)
    return flows.build_calendar_rollup(with_atm_flag(bank), bank.account)


def flows_customer_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate flows per currency by customer region, gender and active status, with all subtotals."""
    bank = Bank(spark, source)
    return flows.build_customer_cube(
        bank.ledger, bank.account, with_city(bank, bank.customer)
    )


def flows_period_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare each account's monthly outflow month over month and year over year, with a year-to-date total."""
    return flows.compare_period_outflows(Bank(spark, source).ledger)


def rolling_outflow(spark: SparkSession, source: str, days: int = 30) -> DataFrame:
    """Compute each account's outflows and ATM outflows over a trailing window of calendar days."""
    return flows.compute_trailing_outflows(with_atm_flag(Bank(spark, source)), days)


def employee_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Compare posting attribution by handling employee and by account manager."""
    bank = Bank(spark, source)
    return flows.summarize_employee_roles(bank.ledger, bank.account, bank.employee)


def top_accounts_by_region(
    spark: SparkSession, source: str, places: int = 3
) -> DataFrame:
    """Rank the top accounts by total ATM withdrawals per region, currency and year."""
    bank = Bank(spark, source)
    return flows.rank_top_withdrawers(
        _get_withdrawals_in_calendar(bank), get_account_regions(bank, "inner"), places
    )


def atm_calendar_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile cash withdrawals by weekday and week of the month, to plan ATM refills."""
    bank = Bank(spark, source)
    account_currencies = bank.account.select("account_id", "currency_id")
    return flows.build_withdrawal_calendar(
        lookup(
            _get_withdrawals_in_calendar(bank),
            account_currencies,
            "account_id",
            "inner",
            profile=bank.ledger_keys,
        )
    )


def customer_position(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each customer's holdings per currency: accounts, balance, limits and last activity."""
    bank = Bank(spark, source)
    return customers.compute_customer_positions(
        bank.ledger, bank.account, bank.customer
    )


def dormant_accounts(
    spark: SparkSession, source: str, report_date: date = date(2024, 12, 31)
) -> DataFrame:
    """List the accounts with no inflows or outflows for a year, with their remaining balance."""
    bank = Bank(spark, source)
    return customers.find_dormant_accounts(
        bank.ledger, bank.account, bank.customer, report_date
    )


def account_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention for account cohorts defined by their first active month."""
    return customers.compute_cohort_retention(Bank(spark, source).ledger)


def approx_active_customers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate transacting customers per month, quarter and year from stored monthly sketches."""
    bank = Bank(spark, source)
    sketches = Table(spark, create_working_folder(spark), customers.CUSTOMER_SKETCHES)
    sketches.replace(customers.build_monthly_sketches(bank.ledger, bank.account))
    return customers.estimate_active_customers(sketches.read())


def customer_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group customer records that belong to the same person, linked by shared national IDs or phone numbers."""
    return customers.resolve_customer_identities(
        Bank(spark, source).customer, Scratch(spark)
    )
