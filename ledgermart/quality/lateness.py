"""Profiling of late-arriving postings and their impact on append-only loads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, datediff, min_by, when

from ledgermart.functions.dates import (
    CALENDAR,
    Calendar,
    to_date,
    period_start,
    wall_clock,
)
from ledgermart.functions.money import TOTAL_TYPE, is_nonzero_amount, roll_up, total
from ledgermart.operators.sequences import cumulative_window
from ledgermart.operators.spreading import repartition_by_key
from ledgermart.plans.snapshots import group_by_period


def find_skipped_postings(
    ledger: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Find account-days with postings that a nightly append-only load never ingests.

    An account-day is loaded on the day its first row is posted; rows posted on later days are skipped.
    """
    grain = ["account_id", "transaction_date"]
    daily_arrivals = (
        ledger.filter(calendar.covers("transaction_date"))
        .groupBy(*grain, to_date("posted_at").alias("posted_on"))
        .agg(count("*").alias("rows"), total("amount").alias("net"))
    )
    return (
        repartition_by_key(daily_arrivals, *grain)
        .groupBy(grain)
        .agg(
            F.min("posted_on").alias("loaded_on"),
            min_by("rows", "posted_on").alias("loaded_count"),
            (F.sum("rows") - min_by("rows", "posted_on")).alias("skipped_count"),
            (F.sum("net") - min_by("net", "posted_on"))
            .cast(TOTAL_TYPE)
            .alias("skipped_amount"),
            F.max("posted_on").alias("last_posted_on"),
        )
        .filter(col("skipped_count") > 0)
    )


def profile_posting_lag(ledger: DataFrame) -> DataFrame:
    """Summarize the lag from transaction date to posting date per posting month, with exact p95 and p99.

    Lags are whole days, so their histogram stays small however many rows a month has.
    """
    posted_month = period_start(to_date("posted_at"), "month")
    lag = col("lag")
    histogram = (
        ledger.groupBy(
            posted_month.alias("posted_month"),
            datediff(to_date("posted_at"), "transaction_date").alias("lag"),
        )
        .agg(
            count("*").alias("rows"),
            count_if(col("transaction_date") < posted_month).alias("prior"),
        )
        .withColumn(
            "so_far", F.sum("rows").over(cumulative_window("posted_month", "lag"))
        )
        .withColumn("all", F.sum("rows").over(Window.partitionBy("posted_month")))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("all") * percent, lag)).alias(
            f"lag_p{percent}"
        )

    return histogram.groupBy("posted_month").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(lag < 0).alias("early_count"),
        count_rows_where(lag > 0).alias("late_count"),
        F.sum("prior").alias("prior_month_count"),
        percentile(95),
        percentile(99),
        F.max(lag).alias("max_lag"),
    )


def compute_restatement_options(
    ledger: DataFrame, last_load: datetime, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return candidate start months for restating the account-days that became stale after ``last_load``.

    A loaded day is stale if a nonzero amount posted since ``last_load`` is dated on or before it.
    There is one row per month in which some account has its first stale day. Restating from that month
    corrects its accounts and those of all later months; ``accounts_left_stale`` counts the rest.
    """
    posted_before_load = col("posted_at") < wall_clock(last_load)
    stale_accounts = (
        group_by_period(ledger, "day", calendar.first_day, calendar.last_day)
        .agg(
            bool_or(posted_before_load).alias("stored"),
            bool_or(~posted_before_load & is_nonzero_amount()).alias("moved"),
        )
        .withColumn(
            "moved", bool_or("moved").over(cumulative_window("account_id", "date_key"))
        )
        .filter(col("stored") & col("moved") & calendar.covers("date_key"))
        .groupBy("account_id")
        .agg(
            period_start(F.min("date_key"), "month").alias("restate_from"),
            count("*").alias("stale_day_count"),
        )
    )
    monthly_counts = stale_accounts.groupBy("restate_from").agg(
        count("*").alias("account_count"), *roll_up("stale_day_count")
    )
    # An unpartitioned window is safe here because there is only one row per calendar month.
    cumulative_account_count = F.sum("account_count").over(
        Window.orderBy("restate_from")
    )
    return monthly_counts.withColumn(
        "accounts_left_stale", cumulative_account_count - col("account_count")
    )
