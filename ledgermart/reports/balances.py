"""Balance reports. Balances are semi-additive: they can be summed across accounts, but not across time.

Each report first aggregates the ledger to one row per account and period, so the rows per account
in its windows and joins are bounded by the length of the calendar.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    dayofmonth,
    equal_null,
    explode,
    greatest,
    inline,
    lag,
    last_day,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    year,
)

from ledgermart.functions.dates import (
    CALENDAR,
    Calendar,
    to_date,
    period_diff,
    period_end,
    add_periods,
)
from ledgermart.functions.money import (
    TOTAL_TYPE,
    inflow_outflow_measures,
    coalesce_zero,
    roll_up,
    total,
)
from ledgermart.operators.joins import date_interval_index, lookup
from ledgermart.operators.sequences import cumulative_window
from ledgermart.operators.spreading import repartition_by_key
from ledgermart.plans.snapshots import GRAIN, group_by_period, with_balance
from ledgermart.sources.tables import TableSpec

STATEMENTS = TableSpec(
    "account_statements",
    """account_id BIGINT NOT NULL, statement_year INT NOT NULL, account_number STRING,
    first_name STRING, last_name STRING, opening_balance DECIMAL(28,2) NOT NULL,
    inflow_amount DECIMAL(28,2) NOT NULL, outflow_amount DECIMAL(28,2) NOT NULL,
    closing_balance DECIMAL(28,2) NOT NULL""",
    split_by="statement_year AS year",
)


def compute_closing_balances(
    ledger: DataFrame, unit: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute ``row_count``, ``net_amount`` and closing ``balance`` per account and active period."""
    period_totals = group_by_period(
        ledger, unit, calendar.first_day, calendar.last_day
    ).agg(
        count("*").alias("row_count"),
        total("amount").alias("net_amount"),
        F.sum("amount").alias("net"),
    )
    return with_balance(
        repartition_by_key(period_totals, "account_id"), calendar.first_day
    )


def _forward_fill(
    df: DataFrame, keys: Sequence[str], unit: str, end_date: Column
) -> DataFrame:
    """Forward-fill each row until the next row for its key, or through ``end_date`` for the last row.

    ``date_key`` is set to each filled period, and ``idle`` counts the periods since the original row.
    """
    next_date = lead("date_key").over(Window.partitionBy(*keys).orderBy("date_key"))
    periods_to_fill = coalesce(
        period_diff("date_key", "following", unit) - 1,
        period_diff("date_key", end_date, unit),
    )
    return (
        df.withColumn("following", next_date)
        .withColumn("idle", explode(sequence(lit(0), periods_to_fill)))
        .withColumn("date_key", last_day(add_periods("date_key", unit, col("idle"))))
        .drop("following")
    )


def compute_balances_as_of(
    ledger: DataFrame, accounts: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compute every account's balance on each of ``as_of_dates``, both as known now and as known on that date.

    Postings are first bucketed by how many as-of dates precede them, by transaction date and by
    arrival date. Only the few bucket totals per account are then summed for each as-of date.
    """
    as_of_dates = sorted(set(as_of_dates))
    bucket_bounds = [day + timedelta(days=1) for day in as_of_dates]
    bucket_totals = (
        ledger.filter(col("transaction_date") <= as_of_dates[-1])
        .withColumn("known_on", greatest("transaction_date", to_date("posted_at")))
        .groupBy(
            "account_id",
            date_interval_index("transaction_date", bucket_bounds).alias("dated_era"),
            date_interval_index("known_on", bucket_bounds).alias("known_era"),
        )
        .agg(count("*").alias("rows"), F.sum("amount").alias("net"))
    )

    def sum_as_of(bucket_col: str, measure: str) -> Column:
        return F.sum(when(col(bucket_col) <= col("era"), col(measure)))

    return (
        accounts.join(bucket_totals, "account_id", "left")
        .select("*", posexplode(lit(as_of_dates)).alias("era", "as_of_date"))
        .groupBy("account_id", "as_of_date")
        .agg(
            coalesce_zero(sum_as_of("dated_era", "rows")).alias("row_count"),
            sum_as_of("dated_era", "net").cast(TOTAL_TYPE).alias("balance"),
            sum_as_of("known_era", "net").cast(TOTAL_TYPE).alias("known_balance"),
        )
    )


def densify_monthly_balances(
    ledger: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return one row per month from each account's first to last active month, forward-filling the balance."""
    monthly_balances = _forward_fill(
        compute_closing_balances(ledger, "month", calendar),
        ["account_id"],
        "month",
        col("date_key"),
    )
    is_active = col("idle") == 0
    return monthly_balances.select(
        *GRAIN,
        *(
            when(is_active, col(name)).otherwise(0).alias(name)
            for name in ("row_count", "net_amount")
        ),
        "balance",
        col("idle").alias("idle_months"),
    )


def summarize_daily_balances(
    ledger: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute the average, minimum and maximum end-of-day balance over all days of each active month.

    To avoid generating a row per day, each balance is weighted by its duration: until the next active
    day or the month's end. The month's opening balance applies to the days before its first posting.
    """
    account_window = Window.partitionBy("account_id").orderBy("day")
    daily_balances = (
        compute_closing_balances(ledger, "day", calendar)
        .withColumnRenamed("date_key", "day")
        .withColumns(
            {
                "date_key": period_end("day", "month"),
                "balance": coalesce_zero("balance"),
            }
        )
        .withColumns(
            {
                "previous": lag("date_key").over(account_window),
                "following": lead("day").over(account_window),
            }
        )
    )
    duration_days = datediff(least("following", date_add("date_key", 1)), "day")
    opening_days = when(equal_null("previous", "date_key"), 0).otherwise(
        dayofmonth("day") - 1
    )
    balance_intervals = array(
        struct("balance", duration_days.alias("days")),
        struct(
            (col("balance") - col("net_amount")).cast(TOTAL_TYPE).alias("balance"),
            opening_days.alias("days"),
        ),
    )
    balance_days = total(col("balance") * col("days"))
    return (
        daily_balances.select(*GRAIN, inline(balance_intervals))
        .filter(col("days") > 0)
        .groupBy(GRAIN)
        .agg(
            balance_days.alias("balance_days"),
            (balance_days.cast("double") / dayofmonth("date_key")).alias(
                "average_balance"
            ),
            F.min("balance").alias("lowest_balance"),
            F.max("balance").alias("highest_balance"),
            F.sum(when(col("balance") < 0, col("days")).otherwise(0))
            .cast("int")
            .alias("negative_days"),
        )
    )


def compute_regional_balances(
    ledger: DataFrame, accounts: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute deposit and overdrawn totals at every quarter end, by account region and currency.

    Inactive accounts are included without generating a row per account and quarter. Each active quarter
    contributes a delta to the account's metrics; the deltas are summed per region first, then
    accumulated and forward-filled to the end of the calendar.
    """
    group_cols = ["region", "currency_id"]
    clamped_ledger = ledger.withColumn(
        "transaction_date", greatest("transaction_date", lit(calendar.first_day))
    )
    quarterly_balances = (
        compute_closing_balances(clamped_ledger, "quarter", calendar)
        .withColumn("balance", coalesce_zero("balance"))
        .withColumn(
            "previous",
            lag("balance").over(Window.partitionBy("account_id").orderBy("date_key")),
        )
    )

    def build_metrics(balance: Column) -> dict[str, Column]:
        return {
            "account_count": balance.isNotNull().cast("int"),
            "overdrawn_count": when(balance < 0, 1).otherwise(0),
            "deposit_total": greatest(balance, lit(0)),
            "overdrawn_total": least(balance, lit(0)),
        }

    current_metrics = build_metrics(col("balance"))
    previous_metrics = build_metrics(col("previous"))
    regional_totals = (
        quarterly_balances.join(accounts, "account_id")
        .groupBy(*group_cols, "date_key")
        .agg(
            *(
                F.sum(current_metrics[name] - previous_metrics[name]).alias(name)
                for name in current_metrics
            )
        )
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window(group_cols, "date_key"))
                for name in current_metrics
            }
        )
        .withColumns(
            {
                name: col(name).cast(TOTAL_TYPE)
                for name in ("deposit_total", "overdrawn_total")
            }
        )
    )
    filled_totals = _forward_fill(
        regional_totals, group_cols, "quarter", lit(calendar.last_day)
    )
    return filled_totals.select(
        col("date_key").alias("quarter_end"), *group_cols, *current_metrics
    )


def build_roll_forward(
    ledger: DataFrame, accounts: DataFrame, unit: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Build a balance roll-forward per currency and active period: opening + inflows + outflows = closing.

    Unknown and purged accounts get their own report lines, separate from known accounts with no currency,
    so that the latest balances of all lines sum to the ledger total through the end of the calendar.
    """
    group_cols = ["is_known_account", "currency_id"]
    net_change = col("inflow_amount") + col("outflow_amount")
    closing_balance = F.sum(net_change).over(cumulative_window(group_cols, "date_key"))
    return (
        group_by_period(ledger, unit, calendar.first_day, calendar.last_day)
        .agg(*inflow_outflow_measures())
        .join(accounts.withColumn("is_known_account", lit(True)), "account_id", "left")
        .fillna({"is_known_account": False})
        .groupBy(*group_cols, "date_key")
        .agg(
            count("*").alias("account_count"),
            *roll_up("inflow_amount", "outflow_amount"),
        )
        .select(
            *group_cols,
            "date_key",
            "account_count",
            (closing_balance - net_change).cast(TOTAL_TYPE).alias("opening_balance"),
            "inflow_amount",
            "outflow_amount",
            closing_balance.cast(TOTAL_TYPE).alias("closing_balance"),
        )
        .filter(col("date_key") >= calendar.first_day)
    )


def build_yearly_statements(
    ledger: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build a statement per account and active year with opening balance, inflows, outflows and closing balance."""
    net_change = col("inflow_amount") + col("outflow_amount")
    yearly_flows = group_by_period(
        ledger, "year", calendar.first_day, calendar.last_day
    ).agg(*inflow_outflow_measures())
    account_holders = lookup(
        accounts,
        customers.select("customer_id", "first_name", "last_name"),
        "customer_id",
    )
    statements = with_balance(
        yearly_flows.withColumn("net", net_change), calendar.first_day
    ).join(account_holders, "account_id")
    return STATEMENTS.align(
        statements.withColumns(
            {
                "statement_year": year("date_key"),
                "opening_balance": col("balance") - net_change,
                "closing_balance": col("balance"),
            }
        )
    )
