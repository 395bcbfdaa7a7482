"""Reports on inflows and outflows by period, channel, customer group and employee.

Amounts are in the account's currency, so no report sums across currencies.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    inline,
    isnotnull,
    lag,
    last,
    lit,
    nullif,
    rank,
    struct,
    try_divide,
    when,
    year,
)

from ledgermart.functions import dates
from ledgermart.functions.dates import (
    CALENDAR,
    Calendar,
    period_end,
    period_number,
    period_start,
)
from ledgermart.functions.money import (
    FLOWS,
    TOTAL_TYPE,
    count_and_total,
    flow_measures,
    inflow_outflow_measures,
    is_outflow,
    coalesce_zero,
    roll_up,
    total,
)
from ledgermart.operators.joins import distinct_dates, date_interval_index, lookup
from ledgermart.plans.history import limit_periods

_DATE_COLUMN = "transaction_date"
_INFLOW_OUTFLOW_COLUMNS = FLOWS[:4]
_OUTFLOW_COLUMNS = FLOWS[2:]


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def aggregate_account_flows(postings: DataFrame, unit: str) -> DataFrame:
    """Aggregate the six flow measures per account and active day, month, quarter or year, keyed by period end."""
    return postings.groupBy(
        "account_id", period_end(_DATE_COLUMN, unit).alias("date_key")
    ).agg(*flow_measures())


def aggregate_channel_outflows(outflows: DataFrame) -> DataFrame:
    """Aggregate ``outflows`` per account, quarter and ``channel``, with each channel's share of the quarter."""
    quarter_window = Window.partitionBy("account_id", "quarter_end")
    return (
        outflows.groupBy(
            "account_id",
            period_end(_DATE_COLUMN, "quarter").alias("quarter_end"),
            "channel",
        )
        .agg(*count_and_total("outflow", is_outflow()))
        .withColumn(
            "outflow_share",
            _safe_divide(
                col("outflow_amount"), F.sum("outflow_amount").over(quarter_window)
            ),
        )
    )


def aggregate_flows_by_limit_period(
    ledger: DataFrame, extracts: DataFrame
) -> DataFrame:
    """Aggregate inflows and outflows over the validity period of each overdraft limit.

    Periods start only on extract dates, so postings are pre-aggregated between those dates.
    Periods without postings are included in the result.
    """
    extract_dates = distinct_dates(extracts, "extract_date")
    interval_totals = ledger.groupBy(
        "account_id", date_interval_index(_DATE_COLUMN, extract_dates).alias("era")
    ).agg(F.min(_DATE_COLUMN).alias("day"), *inflow_outflow_measures())
    periods = limit_periods(extracts).select(
        "account_id",
        col("valid_from").alias("day"),
        struct("valid_from", "valid_through", "allowed_overdraft").alias("period"),
    )
    account_window = Window.partitionBy("account_id").orderBy("day")
    return (
        periods.unionByName(interval_totals, allowMissingColumns=True)
        .withColumn("period", last("period", ignorenulls=True).over(account_window))
        .filter(isnotnull("period"))
        .groupBy(
            "account_id",
            "period.valid_from",
            "period.valid_through",
            "period.allowed_overdraft",
        )
        .agg(*roll_up(*_INFLOW_OUTFLOW_COLUMNS))
    )


def build_calendar_rollup(
    postings: DataFrame, accounts: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Roll up the six flow measures and active account counts per currency by month, quarter, year and all time.

    Distinct counts are not additive, so each account is counted only in its first active month of
    a period. Every level can then be derived from the small monthly aggregates, without
    replicating a large DataFrame once per level.
    """

    def get_period_starts(month_column: str) -> dict[str, Column]:
        starts_by_unit = {
            unit: period_start(month_column, unit) for unit in dates.MONTHS_PER_UNIT
        }
        return starts_by_unit | {
            "all": when(isnotnull(month_column), lit(calendar.first_day))
        }

    starts = get_period_starts("month")
    prev_starts = get_period_starts("previous")
    new_account_counts = (
        count_if(~starts[level].eqNullSafe(prev_starts[level])).alias(f"new_{level}")
        for level in starts
    )
    monthly_totals = (
        aggregate_account_flows(postings.filter(calendar.covers(_DATE_COLUMN)), "month")
        .withColumnRenamed("date_key", "month")
        .withColumn(
            "previous",
            lag("month").over(Window.partitionBy("account_id").orderBy("month")),
        )
        .join(accounts.select("account_id", "currency_id"), "account_id")
        .groupBy("currency_id", "month")
        .agg(*new_account_counts, *roll_up(*FLOWS))
    )
    level_structs = (
        struct(
            lit(level).alias("period_level"),
            start.alias("period_start"),
            col(f"new_{level}").alias("account_count"),
        )
        for level, start in starts.items()
    )
    return (
        monthly_totals.select("currency_id", inline(array(*level_structs)), *FLOWS)
        .groupBy("currency_id", "period_level", "period_start")
        .agg(*roll_up("account_count", *FLOWS))
    )


def build_customer_cube(
    ledger: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build a cube of flows per currency over customer region, gender and active flag.

    Each customer belongs to one cell per currency, so customer counts are additive from the finest
    grain. Only that small aggregate is expanded into grouping sets.
    """
    dimensions = ["region", "gender", "is_active"]
    amount_columns = ["inflow_amount", "outflow_amount"]
    base_totals = (
        ledger.filter(calendar.covers(_DATE_COLUMN))
        .groupBy("account_id")
        .agg(count("*").alias("row_count"), *inflow_outflow_measures())
        .join(accounts, "account_id")
        .groupBy("customer_id", "currency_id")
        .agg(*roll_up("row_count", *amount_columns))
        .join(customers, "customer_id")
        .groupBy("currency_id", *dimensions)
        .agg(count("*").alias("customer_count"), *roll_up("row_count", *amount_columns))
    )
    grouping_sets = [
        ["currency_id", *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    measures = ["row_count", "customer_count", *amount_columns]
    return (
        base_totals.groupingSets(grouping_sets, "currency_id", *dimensions)
        .agg(grouping_id().cast("int").alias("rolled_up"), *roll_up(*measures))
        .select("currency_id", "rolled_up", *dimensions, *measures)
    )


def compare_period_outflows(ledger: DataFrame) -> DataFrame:
    """Compare each active month's outflow with the prior month, the same month a year earlier and the year to date.

    The windows use range frames over month numbers, so a missing month counts as 0 and does not shift the offsets.
    """
    month_window = Window.partitionBy("account_id").orderBy("month")
    ytd_window = Window.partitionBy("account_id", year("date_key")).orderBy("month")

    def sum_outflows(window: WindowSpec) -> Column:
        return coalesce_zero(F.sum("outflow_amount").over(window)).cast(TOTAL_TYPE)

    return (
        ledger.groupBy(
            "account_id", period_end(_DATE_COLUMN, "month").alias("date_key")
        )
        .agg(total(when(is_outflow(), col("amount"))).alias("outflow_amount"))
        .withColumn("month", period_number("date_key", "month"))
        .withColumns(
            {
                "previous_month_amount": sum_outflows(
                    month_window.rangeBetween(-1, -1)
                ),
                "previous_year_amount": sum_outflows(
                    month_window.rangeBetween(-12, -12)
                ),
            }
        )
        .withColumn("year_to_date_amount", sum_outflows(ytd_window))
        .withColumn(
            "year_ratio",
            F.abs(_safe_divide(col("outflow_amount"), col("previous_year_amount"))),
        )
        .drop("month")
    )


def compute_trailing_outflows(postings: DataFrame, days: int) -> DataFrame:
    """Compute outflows, ATM outflows and the largest outflow over the ``days`` ending on each active account-day."""
    trailing_window = (
        Window.partitionBy("account_id").orderBy("day_no").rangeBetween(1 - days, 0)
    )
    daily_totals = postings.groupBy("account_id", _DATE_COLUMN).agg(
        *flow_measures(),
        F.min(when(is_outflow(), col("amount"))).alias("largest_outflow"),
    )
    return daily_totals.withColumn("day_no", period_number(_DATE_COLUMN, "day")).select(
        "account_id",
        _DATE_COLUMN,
        *(
            F.sum(name)
            .over(trailing_window)
            .cast(daily_totals.schema[name].dataType)
            .alias(name)
            for name in _OUTFLOW_COLUMNS
        ),
        F.min("largest_outflow").over(trailing_window).alias("largest_outflow"),
    )


def summarize_employee_roles(
    ledger: DataFrame,
    accounts: DataFrame,
    employees: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Count, per employee and year, the postings they handled and those on accounts they manage."""
    postings = ledger.filter(calendar.covers(_DATE_COLUMN))
    handler_counts = postings.groupBy(
        "account_id",
        year(_DATE_COLUMN).alias("year"),
        col("employee_id").alias("handler"),
    ).count()
    managers = accounts.select("account_id", col("employee_id").alias("manager"))
    attributed_counts = lookup(
        handler_counts, managers, "account_id", profile=postings
    ).withColumn(
        "employee_id", explode(array("handler", nullif(col("manager"), col("handler"))))
    )
    is_handler = col("employee_id") == col("handler")
    is_manager = col("employee_id") == col("manager")
    role_conditions = {
        "handled_count": is_handler,
        "managed_count": is_manager,
        "both_count": is_handler & is_manager,
    }
    return (
        attributed_counts.groupBy("employee_id", "year")
        .agg(
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in role_conditions.items()
            ),
            count_distinct("account_id").alias("account_count"),
        )
        .join(employees, "employee_id")
        .select("employee_id", "year", "job_title", *role_conditions, "account_count")
    )


def rank_top_withdrawers(
    withdrawals: DataFrame, accounts: DataFrame, max_rank: int
) -> DataFrame:
    """Return the top ``accounts`` by total ``withdrawals`` per year, region and currency, including ties.

    Spark applies the rank limit in every task before the shuffle, so a large region is pruned
    before its rows are shuffled to one partition.
    """
    partition_keys = ["year", "region", "currency_id"]
    return (
        withdrawals.groupBy("account_id", year(_DATE_COLUMN).alias("year"))
        .agg(*count_and_total("atm_outflow", is_outflow()))
        .join(accounts, "account_id")
        .withColumn(
            "rank_no",
            rank().over(
                Window.partitionBy(partition_keys).orderBy("atm_outflow_amount")
            ),
        )
        .filter(col("rank_no") <= max_rank)
        .select(
            *partition_keys,
            "account_id",
            "rank_no",
            "atm_outflow_count",
            "atm_outflow_amount",
        )
    )


def build_withdrawal_calendar(withdrawals: DataFrame) -> DataFrame:
    """Aggregate ``withdrawals`` per ``currency_id``, weekday and week of the month.

    Grouping sets compute subtotals by date and by location in one pass; the final measures are derived from those.
    """
    group_keys = ["currency_id", "weekday", "week_of_month"]
    subtotals = (
        withdrawals.select(
            "*", *dates.date_attributes(_DATE_COLUMN, "weekday", "week_of_month")
        )
        .groupingSets(
            [[*group_keys, _DATE_COLUMN], [*group_keys, "location_id"]],
            *group_keys,
            _DATE_COLUMN,
            "location_id",
        )
        .agg(count("*").alias("rows"), total("amount").alias("cash"))
    )
    is_daily_subtotal = isnotnull(_DATE_COLUMN)
    return subtotals.groupBy(group_keys).agg(
        F.sum(when(is_daily_subtotal, col("rows"))).alias("atm_outflow_count"),
        total(when(is_daily_subtotal, col("cash"))).alias("atm_outflow_amount"),
        count(_DATE_COLUMN).alias("day_count"),
        count("location_id").alias("location_count"),
        F.min(when(is_daily_subtotal, col("cash"))).alias("peak_day_amount"),
    )
