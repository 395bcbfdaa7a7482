"""Data quality jobs, each taking a SparkSession and the source location."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgermart.functions.texts import Collation, exactly, loosely
from ledgermart.operators.joins import union_all
from ledgermart.plans.dimensions import load_dimensions
from ledgermart.plans.legacy import legacy_balances
from ledgermart.plans.postings import with_channel
from ledgermart.plans.queries import FIRST_RUN
from ledgermart.plans.star import Warehouse
from ledgermart.plans.warehouse import load_incremental
from ledgermart.quality import checks, lateness, migration, profiles, reconciliation
from ledgermart.session import run_concurrently
from ledgermart.sources.bank import ACCOUNT, CUSTOMER, LEDGER, OPERATIONAL_TABLES, Bank
from ledgermart.sources.scratch import Scratch, create_working_folder
from ledgermart.sources.staging import compute_control_totals, stage
from ledgermart.sources.tables import Table


def source_scan(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Snapshot the eight operational tables to a staging area and compute control totals for the copies."""
    staged = stage(Bank(spark, source), destination or create_working_folder(spark))
    return union_all(
        compute_control_totals(staged, spec) for spec in OPERATIONAL_TABLES
    )


def check_primary_key(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate and null values in declared and candidate keys."""
    return checks.find_duplicate_keys(Bank(spark, source))


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find orphaned foreign keys and dates outside the calendar, which would cause fact loads to drop rows."""
    return checks.find_orphan_references(Bank(spark, source))


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Count missing values in the source columns that the loads require."""
    return checks.count_missing_values(Bank(spark, source))


def check_domains(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Check strings and monetary totals against the warehouse's length and precision limits; store violations."""
    violations = Table(
        spark, destination or create_working_folder(spark), checks.OVERSIZED_VALUES
    )
    return checks.oversized_values(Bank(spark, source), violations, Scratch(spark))


def conform_types(spark: SparkSession, source: str) -> DataFrame:
    """Downcast the ledger to narrower types, counting the out-of-range values in each row."""
    return profiles.downcast_ledger(Bank(spark, source).ledger)


def approx_source_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every column of the large source tables with exact null counts and approximate distinct counts."""
    bank = Bank(spark, source)
    return union_all(
        profiles.profile_columns(bank.read(spec)).select(
            lit(spec.name).alias("table_name"), "*"
        )
        for spec in (LEDGER, ACCOUNT, CUSTOMER)
    )


def approx_hot_accounts(
    spark: SparkSession, source: str, share: float = 0.01
) -> DataFrame:
    """Find the accounts that dominate each year's postings and could cause data skew in a load."""
    return profiles.find_hot_accounts(Bank(spark, source).ledger, share)


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper quantiles of absolute transaction amounts per currency and direction."""
    bank = Bank(spark, source)
    return profiles.estimate_amount_quantiles(bank.ledger, bank.account, Scratch(spark))


def late_rows_skipped(spark: SparkSession, source: str) -> DataFrame:
    """Find late-arriving postings that a nightly append-only load skips because their date was already loaded."""
    return lateness.find_skipped_postings(Bank(spark, source).ledger)


def late_posting_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile posting lag per month to help choose the lookback window for restatements."""
    return lateness.profile_posting_lag(Bank(spark, source).ledger)


def restatement_plan(
    spark: SparkSession, source: str, last_load: datetime = FIRST_RUN
) -> DataFrame:
    """List candidate start months for restating the daily fact, and how many accounts each leaves stale."""
    return lateness.compute_restatement_options(Bank(spark, source).ledger, last_load)


def reversed_postings(spark: SparkSession, source: str) -> DataFrame:
    """Find offsetting postings on the same account and day, which inflate inflows and outflows in the facts."""
    return reconciliation.find_reversals(Bank(spark, source).ledger)


def purged_account_balances(spark: SparkSession, source: str) -> DataFrame:
    """List stored accounts purged from the source, with the balances that the fact tables no longer track."""
    bank = Bank(spark, source)
    return reconciliation.find_purged_accounts(
        bank.stored_dim_account, bank.account, bank.ledger
    )


def reconcile_ledger_to_fact(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the ledger to the monthly fact, counting each row as loaded or under one exclusion reason."""
    return reconciliation.summarize_ledger_outcomes(Bank(spark, source))


def reconcile_daily_to_monthly(
    spark: SparkSession, source: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """List the account-months where an append-only daily snapshot differs from the ledger."""
    return reconciliation.find_stale_months(Bank(spark, source).ledger, first_run)


def balance_drift_as_written(
    spark: SparkSession, source: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Measure the drift between each account's legacy and true balances to quantify migration corrections."""
    return reconciliation.compute_balance_drift(
        legacy_balances(Bank(spark, source), first_run)
    )


def lookup_keys_fanout(spark: SparkSession, source: str) -> DataFrame:
    """Measure how a lookup on ``account_id`` alone misses or duplicates fact rows once accounts are versioned."""
    bank = Bank(spark, source)
    return migration.measure_lookup_fanout(bank.ledger, bank.stored_dim_account)


def group_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate transactions, which the legacy fact load counts only once in the balance."""
    bank = Bank(spark, source)
    return migration.find_duplicate_postings(with_channel(bank, bank.ledger))


def double_counted_flows_as_written(spark: SparkSession, source: str) -> DataFrame:
    """Measure the flows that a mixed-grain legacy fact double-counts or misses to quantify migration corrections."""
    return migration.flows_by_times_counted(Bank(spark, source))


def check_collation(spark: SparkSession, source: str) -> DataFrame:
    """Find strings that are equal in a case-insensitive database but distinct under exact comparison."""
    return migration.find_collation_variants(Bank(spark, source))


def collation_drift_as_written(spark: SparkSession, source: str) -> DataFrame:
    """Run the legacy load with exact and loose collations, and list the accounts that differ."""
    bank = Bank(spark, source)

    def run_legacy_load(collation: Collation) -> Warehouse:
        warehouse = Warehouse(spark, create_working_folder(spark))
        load_dimensions(bank, warehouse, bank.stored_dim_account)
        return load_incremental(
            spark, source, warehouse.location, legacy=True, collation=collation
        )

    exact, loose = run_concurrently(
        spark, partial(run_legacy_load, exactly), partial(run_legacy_load, loosely)
    )
    return migration.find_collation_drift(bank.stored_dim_account, exact, loose)
