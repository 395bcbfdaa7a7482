"""Customer and account lifecycle reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    regexp_replace,
    struct,
)

from ledgermart.functions.dates import (
    CALENDAR,
    MONTHS_PER_UNIT,
    Calendar,
    period_diff,
    period_start,
    add_periods,
)
from ledgermart.functions.money import is_nonzero_amount, coalesce_zero, roll_up, total
from ledgermart.functions.sketches import distinct_sketch, lane
from ledgermart.operators.components import connected_components, star_edges
from ledgermart.operators.joins import lookup
from ledgermart.sources.scratch import Scratch
from ledgermart.sources.tables import TableSpec

IDENTIFIERS = ("national_id_number", "phone_number")

CUSTOMER_SKETCHES = TableSpec(
    "monthly_customer_sketches",
    "month DATE NOT NULL, row_count BIGINT NOT NULL, customers BINARY NOT NULL",
)


def compute_customer_positions(
    ledger: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Summarize account count, overdraft limits, balance and last activity per customer and currency."""
    activity = ledger.groupBy("account_id").agg(
        count("*").alias("row_count"),
        F.sum("amount").alias("balance"),
        F.max("transaction_date").alias("last_day"),
    )
    positions = (
        accounts.join(activity, "account_id", "left")
        .groupBy("customer_id", "currency_id")
        .agg(
            count("*").alias("account_count"),
            F.sum(col("allowed_overdraft").cast("decimal(20,3)")).alias(
                "overdraft_total"
            ),
            *roll_up("row_count"),
            total("balance").alias("balance"),
            F.max("last_day").alias("last_transaction_date"),
        )
    )
    all_customers = customers.select("customer_id").join(
        positions, "customer_id", "left"
    )
    return all_customers.withColumns(
        {
            name: coalesce_zero(name)
            for name in ("account_count", "overdraft_total", "row_count", "balance")
        }
    )


def find_dormant_accounts(
    ledger: DataFrame, accounts: DataFrame, customers: DataFrame, report_date: date
) -> DataFrame:
    """Find accounts with no nonzero postings in the year up to ``report_date``."""
    as_of_date = lit(report_date)
    activity = (
        ledger.filter(is_nonzero_amount() & (col("transaction_date") <= as_of_date))
        .groupBy("account_id")
        .agg(
            F.max("transaction_date").alias("last_movement_date"),
            F.sum("amount").alias("balance"),
        )
    )
    customer_status = customers.select(
        "customer_id", col("is_active").alias("customer_is_active")
    )
    dormant_accounts = accounts.join(activity, "account_id", "left").filter(
        isnull("last_movement_date")
        | (col("last_movement_date") <= add_periods(as_of_date, "year", -1))
    )
    return lookup(
        dormant_accounts, customer_status, "customer_id", profile=accounts
    ).select(
        "account_id",
        "customer_id",
        "customer_is_active",
        "last_movement_date",
        datediff(as_of_date, "last_movement_date").alias("idle_days"),
        coalesce_zero("balance").alias("balance"),
    )


def _count_postings_by_account_month(
    ledger: DataFrame, calendar: Calendar
) -> DataFrame:
    month = period_start("transaction_date", "month").alias("month")
    postings_in_range = ledger.filter(calendar.covers("transaction_date"))
    return postings_in_range.groupBy("account_id", month).agg(
        count("*").alias("row_count")
    )


def compute_cohort_retention(
    ledger: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute monthly account retention, with cohorts defined by each account's first active month."""
    # Every account is active in its cohort month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_count").over(Window.partitionBy("cohort_month"))
    return (
        _count_postings_by_account_month(ledger, calendar)
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("account_id"))
        )
        .groupBy(
            "cohort_month",
            period_diff("cohort_month", "month", "month").alias("months_since"),
        )
        .agg(count("*").alias("active_count"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_count",
        )
        .withColumn("active_share", col("active_count") / col("cohort_size"))
    )


def build_monthly_sketches(
    ledger: DataFrame, accounts: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Build one bounded-size row per month with the posting count and an HLL sketch of active customers."""
    account_owners = accounts.select("account_id", "customer_id").dropna()
    return (
        _count_postings_by_account_month(ledger, calendar)
        .join(account_owners, "account_id")
        .groupBy("month", lane())
        .agg(*roll_up("row_count"), distinct_sketch("customer_id").alias("customers"))
        .groupBy("month")
        .agg(*roll_up("row_count"), hll_union_agg("customers").alias("customers"))
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month, quarter and year using only :func:`build_monthly_sketches` output."""
    period_levels = (
        struct(
            lit(unit).alias("period_level"),
            period_start("month", unit).alias("period_start"),
        )
        for unit in MONTHS_PER_UNIT
    )
    return (
        sketches.select(inline(array(*period_levels)), "row_count", "customers")
        .groupBy("period_level", "period_start")
        .agg(
            *roll_up("row_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
        )
    )


def resolve_customer_identities(customers: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign one master ID to customer records linked directly or transitively by shared :data:`IDENTIFIERS`.

    Identifiers are normalized to digits before matching. Placeholder values with no nonzero digit are ignored.
    """
    normalized_ids = (
        customers.unpivot("customer_id", list(IDENTIFIERS), "kind", "digits")
        .withColumn("digits", regexp_replace("digits", "[^0-9]", ""))
        .filter(col("digits").rlike("[1-9]"))
    )
    components = scratch.freeze(
        connected_components(
            star_edges(normalized_ids, "customer_id", ["kind", "digits"]), scratch
        )
    )
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("master"), count("*").alias("size")
    )
    master_mapping = lookup(
        components, component_stats, "component", "inner"
    ).withColumnRenamed("node", "customer_id")
    return customers.join(master_mapping, "customer_id", "left").select(
        "customer_id",
        coalesce("master", "customer_id").alias("master_customer_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )
