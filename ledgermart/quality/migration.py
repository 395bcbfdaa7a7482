"""Impact analysis for migrating a warehouse from the legacy load rules to the current ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    unix_date,
)

from ledgermart.functions.dates import CALENDAR, Calendar, period_end
from ledgermart.functions.money import (
    TOTAL_TYPE,
    inflow_outflow_measures,
    coalesce_zero,
    roll_up,
    total,
)
from ledgermart.functions.texts import loosely
from ledgermart.operators.joins import lookup, union_all
from ledgermart.plans.dimensions import loadable_ids
from ledgermart.plans.legacy import legacy_accounts, legacy_postings
from ledgermart.plans.star import DIM_EMPLOYEE, Warehouse
from ledgermart.sources import bank as tables
from ledgermart.sources.bank import Bank

# String columns that loads compare and reports group by.
COMPARED_TEXT_COLUMNS = {
    tables.ACCOUNT: ("account_number",),
    tables.CUSTOMER: ("gender",),
    tables.EMPLOYEE: ("job_title", "marital_status", "gender"),
    tables.CURRENCY: ("short_name",),
    tables.CITY: ("city_name", "region"),
    tables.LOCATION_TYPE: ("location_type_name",),
}


def find_collation_variants(bank: Bank) -> DataFrame:
    """Find groups of string values that differ only in case or trailing spaces.

    Many SQL databases treat such values as equal, while this project compares strings exactly, so each
    group may change results after migration. ``unusual_rows`` counts rows that differ from ``usual_spelling``.

    Within a column of :data:`COMPARED_TEXT_COLUMNS`, ``usual_spelling`` is the most frequent variant. Merges
    compare each account's number over time, so groups are also reported per ``account_id``: across its stored
    versions and the source, and across its extracts. For those, ``usual_spelling`` is the latest variant.
    """
    account_cols = ["account_id", "account_number"]
    stored = bank.stored_dim_account.select(*account_cols, lit(0).alias("age"))
    stored_and_source = stored.union(bank.account.select(*account_cols, lit(-1)))
    extracts = bank.account_extract.select(
        *account_cols, (-unix_date("extract_date")).alias("age")
    )
    account_variants = (
        _find_account_number_variants(
            stored_and_source, tables.STORED_DIM_ACCOUNT.name
        ),
        _find_account_number_variants(extracts, tables.ACCOUNT_EXTRACT.name),
    )
    return _find_column_variants(bank).unionByName(
        union_all(account_variants), allowMissingColumns=True
    )


def _find_account_number_variants(
    account_numbers: DataFrame, table_name: str
) -> DataFrame:
    return (
        account_numbers.dropna()
        .groupBy("account_id", "account_number")
        .agg(count("*").alias("count"), F.min("age").alias("age"))
        .groupBy("account_id", loosely(col("account_number")).alias("folded_text"))
        .agg(
            F.min(struct("age", "account_number", "count")).alias("newest"),
            count("*").alias("spelling_count"),
            F.sum("count").alias("row_count"),
        )
        .filter(col("spelling_count") > 1)
        .withColumns(
            {
                "table_name": lit(table_name),
                "column_name": lit("account_number"),
                "usual_spelling": col("newest.account_number"),
                "unusual_rows": col("row_count") - col("newest.count"),
            }
        )
        .drop("newest")
    )


def _find_column_variants(bank: Bank) -> DataFrame:
    text_values = union_all(
        bank.read(spec)
        .unpivot([], list(columns), "column_name", "text")
        .withColumn("table_name", lit(spec.name))
        for spec, columns in COMPARED_TEXT_COLUMNS.items()
    )
    most_frequent = F.min(struct(-col("count"), "text"))["text"]
    return (
        text_values.dropna()
        .groupBy("table_name", "column_name", "text")
        .count()
        .groupBy("table_name", "column_name", loosely(col("text")).alias("folded_text"))
        .agg(
            most_frequent.alias("usual_spelling"),
            count("*").alias("spelling_count"),
            F.sum("count").alias("row_count"),
            (F.sum("count") - F.max("count")).alias("unusual_rows"),
        )
        .filter(col("spelling_count") > 1)
    )


def find_collation_drift(
    initial_dim: DataFrame, exact: Warehouse, loose: Warehouse
) -> DataFrame:
    """Find accounts that differ between two legacy loads, both started from the account dimension ``initial_dim``."""
    metrics = ("renumbered", "rows", "atm_amount", "balance")
    warehouses = {"exact": exact, "loose": loose}
    exact_summary, loose_summary = (
        _summarize_legacy_load(initial_dim, warehouse).select(
            "account_id", *(col(name).alias(f"{prefix}_{name}") for name in metrics)
        )
        for prefix, warehouse in warehouses.items()
    )
    metrics_match = expr(
        " AND ".join(f"exact_{name} <=> loose_{name}" for name in metrics)
    )
    metric_cols = (f"{prefix}_{name}" for name in metrics for prefix in warehouses)
    return (
        exact_summary.join(loose_summary, "account_id")
        .filter(~metrics_match)
        .select("account_id", *metric_cols)
    )


def _summarize_legacy_load(initial_dim: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Summarize each account in the dimension: overwritten account numbers, fact rows, ATM outflows, latest balance."""
    grouped_facts = warehouse.fact_legacy.read().groupBy("account_key")
    version_metrics = grouped_facts.agg(
        count("*").alias("rows"),
        F.sum("atm_outflow_amount").alias("atm_amount"),
        F.max("date_key").alias("last_day"),
        max_by("balance", "date_key").alias("balance"),
    )
    return (
        warehouse.dim_account.read()
        .join(
            initial_dim.select("account_key", struct("account_number").alias("was")),
            "account_key",
            "left",
        )
        .join(version_metrics, "account_key", "left")
        .groupBy("account_id")
        .agg(
            count_if(
                isnotnull("was") & ~equal_null("account_number", "was.account_number")
            ).alias("renumbered"),
            coalesce_zero(F.sum("rows")).alias("rows"),
            total("atm_amount").alias("atm_amount"),
            max_by("balance", "last_day").alias("balance"),
        )
    )


def flows_by_times_counted(bank: Bank, calendar: Calendar = CALENDAR) -> DataFrame:
    """Sum the flows that a mixed-grain fact counts twice, once or not at all, per month and currency.

    A mixed-grain fact results from a monthly load followed by a legacy run. The monthly load counts a
    posting if the account's manager is loaded. The legacy run counts it if the employee who handled it is
    loaded and its location has a type, unless a monthly row has the same date. Neither counts postings
    of unknown or unloadable accounts. Every posting within the calendar contributes to exactly one
    output row. No data is written.
    """
    month_end = period_end("transaction_date", "month")
    at_month_end = col("transaction_date") == month_end
    monthly_flows = (
        legacy_postings(bank)
        .filter(calendar.covers("transaction_date"))
        .groupBy(
            "account_id",
            month_end.alias("date_key"),
            "usable",
            at_month_end.alias("at_month_end"),
        )
        .agg(count("*").alias("row_count"), *inflow_outflow_measures())
    )
    managers = loadable_ids(bank, DIM_EMPLOYEE).withColumn("managed", lit(True))
    loadable_accounts = lookup(
        legacy_accounts(bank), managers, "employee_id", profile=bank.account
    )
    account_flags = loadable_accounts.select(
        "account_id", "managed", lit(True).alias("loadable")
    )
    in_monthly = isnotnull("managed")
    in_legacy = (
        isnotnull("loadable") & col("usable") & ~(in_monthly & col("at_month_end"))
    )
    return (
        monthly_flows.join(
            bank.account.join(account_flags, "account_id", "left"), "account_id", "left"
        )
        .groupBy(
            "date_key",
            "currency_id",
            (in_monthly.cast("int") + in_legacy.cast("int")).alias("times_counted"),
        )
        .agg(*roll_up("row_count", "inflow_amount", "outflow_amount"))
    )


def measure_lookup_fanout(
    ledger: DataFrame, dimension: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Count, per month, the account-months that a join on ``account_id`` alone would miss or duplicate.

    Dimension versions are counted before the join, so the fan-out is never materialized.
    """
    account_months = (
        ledger.filter(calendar.covers("transaction_date"))
        .select("account_id", period_end("transaction_date", "month").alias("date_key"))
        .distinct()
    )
    version_count = coalesce_zero("count")
    return (
        account_months.join(
            dimension.groupBy("account_id").count(), "account_id", "left"
        )
        .groupBy("date_key")
        .agg(
            count("*").alias("account_count"),
            count_if(version_count == 0).alias("missing_count"),
            count_if(version_count > 1).alias("multiplied_count"),
            F.sum(version_count).alias("matched_rows"),
            F.max(version_count).alias("most_versions"),
        )
    )


def find_duplicate_postings(postings: DataFrame) -> DataFrame:
    """Find groups of postings with the same account, date, employee, amount and ``channel``.

    ``extra_amount`` is the amount omitted from the balance when the group is deduplicated.
    """
    group_cols = ["account_id", "transaction_date", "employee_id", "amount", "channel"]
    return (
        postings.groupBy(group_cols)
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct("location_id", "posted_at")).alias("distinct_count"),
        )
        .filter(col("row_count") > 1)
        .withColumn(
            "extra_amount", (col("amount") * (col("row_count") - 1)).cast(TOTAL_TYPE)
        )
    )
