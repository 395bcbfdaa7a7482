"""Row-level listings of postings and account-days."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, floor, lag, log2, when

from ledgermart.functions import dates
from ledgermart.functions.money import is_inflow, is_outflow
from ledgermart.operators.joins import star_join
from ledgermart.operators.numbering import first_per_group, number_rows, top_rows
from ledgermart.plans.postings import get_channel_locations, with_channel
from ledgermart.plans.star import MEMBER_KEYS, with_ids
from ledgermart.sources.bank import Bank
from ledgermart.sources.exports import read_in_order, write_in_order
from ledgermart.sources.scratch import Scratch

JOURNAL_ORDER = (
    "transaction_date",
    "posted_at",
    "account_id",
    "amount",
    "employee_id",
    "location_id",
)

DIRECTION_FILTERS = {"inflow": is_inflow, "outflow": is_outflow}


def _journal_order_without(column: str) -> list[str]:
    return [name for name in JOURNAL_ORDER if name != column]


def build_journal(ledger: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the full ledger with a gapless ``row_no`` in journal order."""
    return number_rows(ledger, JOURNAL_ORDER, "row_no", scratch).select(
        "row_no", *ledger.columns
    )


def export_fact_listing(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], path: str
) -> DataFrame:
    """Write facts with their four dimensions' business keys to a new directory in key order, and read them back."""
    business_keys = (key.replace("_key", "_id") for key in MEMBER_KEYS)
    enriched_facts = with_ids(
        facts, {key: dimensions[key] for key in MEMBER_KEYS}
    ).select(*facts.columns, *business_keys)
    write_in_order(enriched_facts, "fact_key", path)
    return read_in_order(facts.sparkSession, path, enriched_facts.schema)


def get_largest_outflows(ledger: DataFrame, one_in: int, scratch: Scratch) -> DataFrame:
    """Return the N largest outflows with their ``rank_no``, where N is the ledger row count / ``one_in``, rounded up."""
    # Sixteen log-scale buckets per power of two cover every possible amount with about a thousand buckets.
    bucket = when(is_outflow(), -floor(log2(-col("amount")) * 16))
    sort_keys = ["amount", *_journal_order_without("amount")]

    def build_prefilter(last_bucket: int) -> Column:
        """Build an amount threshold filter, with a one-bucket margin for rounding errors."""
        return col("amount") <= -int(2 ** (-(last_bucket + 1) / 16))

    ranked = top_rows(
        ledger,
        sort_keys,
        bucket,
        lambda row_count: -(-row_count // one_in),
        "rank_no",
        scratch,
        build_prefilter,
    )
    return ranked.select("rank_no", *ledger.columns)


def get_channel_postings(
    bank: Bank,
    direction: str,
    start_date: date,
    end_date: date,
    channels: Sequence[str],
) -> DataFrame:
    """Return the inflows or outflows for the given channels from ``start_date`` to ``end_date``, inclusive."""
    postings = bank.ledger.filter(
        DIRECTION_FILTERS[direction]()
        & col("transaction_date").between(start_date, end_date)
    )
    return with_channel(
        bank, postings, "inner", get_channel_locations(bank, channels)
    ).select("account_id", "transaction_date", "amount", "location_id", "channel")


def denormalize_postings(bank: Bank, scratch: Scratch) -> DataFrame:
    """Join postings to their customer, currency, handling employee and channel, dropping unmatched rows."""
    customers = bank.customer.select(
        "customer_id", col("last_name").alias("customer_last_name")
    )
    currencies = bank.currency.select("currency_id", col("code").alias("currency_code"))
    accounts = bank.account.select("account_id", "customer_id", "currency_id")
    # Join at account grain, then materialize so the next lookup has accurate size statistics.
    enriched_accounts = scratch.freeze(
        star_join(
            accounts, {"currency_id": currencies, "customer_id": customers}, "inner"
        )
    )
    dimensions = {
        "employee_id": bank.employee.select("employee_id", "job_title"),
        "account_id": enriched_accounts,
    }
    return star_join(
        with_channel(bank, bank.ledger, "inner"), dimensions, "inner", bank.ledger_keys
    ).select(
        "account_id",
        "transaction_date",
        "amount",
        "customer_id",
        "customer_last_name",
        "currency_id",
        "currency_code",
        "employee_id",
        "job_title",
        col("channel").alias("transaction_type"),
    )


def get_first_posting_per_month(ledger: DataFrame) -> DataFrame:
    """Return each account's first posting of every month, by journal order."""
    postings = ledger.withColumn(
        "month_end", dates.period_end("transaction_date", "month")
    )
    return first_per_group(
        postings, ["account_id", "month_end"], _journal_order_without("account_id")
    )


def with_calendar_columns(ledger: DataFrame) -> DataFrame:
    """Derive date parts, week numbers and labels for every posting, including dates outside the calendar dimension."""
    date_column = "transaction_date"
    return ledger.select(
        "account_id",
        date_column,
        *dates.date_attributes(
            date_column,
            "quarter",
            "day_of_year",
            "weekday",
            "is_weekend",
            "dow_in_month",
        ),
        *dates.date_attributes(
            date_column, "week_of_month", "week_of_year", "iso_week_of_year"
        ),
        dates.period_start(date_column, "quarter").alias("quarter_start"),
        dates.period_end(date_column, "month").alias("month_end"),
        *dates.date_attributes(
            date_column, "day_label", "compact_date", "us_date", "month_year"
        ),
    )


def compute_activity_gaps(ledger: DataFrame) -> DataFrame:
    """Compute the gap since the previous active day and three follow-up dates for each active account-day."""
    date_column = "transaction_date"
    previous_date = lag(date_column).over(
        Window.partitionBy("account_id").orderBy(date_column)
    )
    return (
        ledger.select("account_id", date_column)
        .distinct()
        .withColumn("previous_date", previous_date)
        .select(
            "*",
            *(
                dates.period_diff("previous_date", date_column, unit).alias(
                    f"{unit}s_apart"
                )
                for unit in ("day", "month", "year")
            ),
            dates.add_periods(date_column, "day", 30).alias("plus_30_days"),
            dates.add_periods(date_column, "month", 1).alias("plus_month"),
            dates.add_periods(date_column, "year", 1).alias("plus_year"),
        )
    )
