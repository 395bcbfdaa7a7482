"""Forecast daily withdrawal counts for each ATM."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    dayofweek,
    explode,
    greatest,
    least,
    lit,
    month,
    sequence,
    when,
)

from ledgermart.functions.dates import to_date
from ledgermart.functions.money import coalesce_zero
from ledgermart.plans.dimensions import build_date_spine
from ledgermart.sources.scratch import Scratch

LEVEL_DAYS = 182

# Pseudocount of withdrawals that shrinks each factor toward 1, keeping it stable when history is sparse.
_PRIOR = 50.0


def forecast_withdrawals(
    withdrawals: DataFrame,
    atms: DataFrame,
    start_date: date,
    end_date: date,
    scratch: Scratch,
) -> DataFrame:
    """Return forecast and actual withdrawal counts per ATM and day from ``start_date`` through ``end_date``.

    A single ATM has too few withdrawals to estimate seasonality, so the forecast multiplies its
    recent daily average by a seasonal factor estimated across the whole network.
    Training uses exactly the rows both posted and dated before ``start_date``.
    """
    transaction_date = col("transaction_date")
    is_training_row = (to_date("posted_at") < start_date) & (
        transaction_date < start_date
    )
    daily_counts = scratch.freeze(
        withdrawals.filter(transaction_date <= end_date)
        .groupBy("location_id", transaction_date.alias("date_key"))
        .agg(
            count("*").alias("actual_count"),
            count_if(is_training_row).alias("known"),
            F.min(when(is_training_row, to_date("posted_at"))).alias("first_posted"),
        )
    )
    history = daily_counts.filter(col("known") > 0)

    # Average a new ATM over the days since its first withdrawal, with a minimum of two weeks.
    age_days = datediff(lit(start_date), "date_key")
    days_open = greatest(least(F.max(age_days), lit(LEVEL_DAYS)), lit(14))
    recent_count = F.sum(when(age_days <= LEVEL_DAYS, col("known")))
    levels = history.groupBy("location_id").agg(
        (recent_count / days_open).alias("level")
    )

    offsets = sequence(lit(0), lit((end_date - start_date).days))
    return (
        atms.join(levels, "location_id", "left")
        .withColumn("offset", explode(offsets))
        .withColumn("date_key", date_add(lit(start_date), "offset"))
        .join(broadcast(_day_factors(history, start_date, end_date)), "date_key")
        .join(
            daily_counts.filter(col("date_key") >= start_date),
            ["location_id", "date_key"],
            "left",
        )
        .select(
            "location_id",
            "date_key",
            coalesce_zero("actual_count").alias("actual_count"),
            (coalesce_zero("level") * col("factor")).alias("forecast_count"),
        )
    )


def _day_factors(history: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return a network-wide seasonal factor for each forecast day, relative to the recent level.

    Day-of-week and day-of-month factors are relative to the daily average. The month factor compares the
    prior year's month with the prior year's level window, capturing both seasonality and growth.
    History length is measured from the first posting. Withdrawals dated earlier still count toward their
    day of week and day of month, but an outlier dated 1900 does not add a century of empty days.
    """
    age_days = datediff(lit(start_date), "date_key")
    year_ago_level = (
        F.sum(when(age_days.between(366, 365 + LEVEL_DAYS), col("known"))) / LEVEL_DAYS
    )
    history_start, total_withdrawals, baseline = history.agg(
        F.min("first_posted"), F.sum("known"), year_ago_level
    ).first()
    history_start = history_start or start_date
    history_days = (start_date - history_start).days
    daily_average = total_withdrawals / history_days if history_days else 0.0
    has_full_year = history_days >= 365 + LEVEL_DAYS

    def estimate_factor(group: Column, in_period: Column, expected: float) -> Column:
        window = Window.partitionBy(group)
        observed = coalesce_zero(F.sum(when(in_period, col("known"))).over(window))
        return (observed + _PRIOR) / (
            count_if(in_period & (age_days <= history_days)).over(window) * expected
            + _PRIOR
        )

    weekday_factor = estimate_factor(dayofweek("date_key"), age_days > 0, daily_average)
    day_of_month_factor = estimate_factor(
        dayofmonth("date_key"), age_days > 0, daily_average
    )
    month_factor = (
        estimate_factor(month("date_key"), age_days.between(1, 365), baseline or 0.0)
        if has_full_year
        else lit(1.0)
    )
    return (
        build_date_spine(history.sparkSession, history_start, end_date)
        .join(
            history.groupBy("date_key").agg(F.sum("known").alias("known")),
            "date_key",
            "full",
        )
        .select(
            "date_key",
            (weekday_factor * day_of_month_factor * month_factor).alias("factor"),
        )
        .filter(col("date_key") >= start_date)
    )
