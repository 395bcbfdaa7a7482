"""Measures over signed amounts. Monetary values are always decimals, and outflows stay negative."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    raise_error,
    try_sum,
    when,
)

TOTAL_TYPE = "decimal(28,2)"

FLOWS = (
    "inflow_count",
    "inflow_amount",
    "outflow_count",
    "outflow_amount",
    "atm_outflow_count",
    "atm_outflow_amount",
)


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(amount: Column | str) -> Column:
    """Sum a group's amounts, returning 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount)).cast(TOTAL_TYPE)


def sum_amount_if(condition: Column | bool = True) -> Column:
    """Return the exact sum of the ledger ``amount`` over a group's rows matching ``condition``, or 0 if none do.

    Spark stores sums of more than 18 digits as heap objects. Summing the whole thousands and the
    remainders separately keeps both in 64-bit longs, which is faster and shuffles less data. A total
    beyond 9e21 fails the job, regardless of ANSI mode.
    """
    thousands = "bigint(amount) div 1000"
    remainder = (
        f"CAST(amount - CAST({thousands} * 1000 AS DECIMAL(18,2)) AS DECIMAL(8,2))"
    )
    thousands_sum = try_sum(when(lit(condition), expr(thousands)))
    remainder_sum = F.sum(when(lit(condition), expr(remainder)))
    zero_or_error = when(remainder_sum.isNull(), 0).otherwise(
        raise_error("a total of amounts is too large")
    )
    return coalesce(
        thousands_sum.cast("decimal(19,0)") * 1000 + remainder_sum, zero_or_error
    ).cast(TOTAL_TYPE)


def count_and_total(prefix: str, condition: Column) -> list[Column]:
    """Return ``<prefix>_count`` and ``<prefix>_amount`` aggregates over the postings matching ``condition``."""
    return [
        count_if(condition).alias(f"{prefix}_count"),
        sum_amount_if(condition).alias(f"{prefix}_amount"),
    ]


def is_inflow() -> Column:
    return col("amount") > 0


def is_outflow() -> Column:
    return col("amount") < 0


def is_nonzero_amount() -> Column:
    """Return a predicate that excludes zero and null amounts, which are neither inflows nor outflows."""
    return col("amount") != 0


def inflow_outflow_measures() -> list[Column]:
    """Return count and sum aggregates for inflows and for outflows."""
    return [
        *count_and_total("inflow", is_inflow()),
        *count_and_total("outflow", is_outflow()),
    ]


def flow_measures() -> list[Column]:
    """Compute all six :data:`FLOWS` measures in one pass over rows with ``amount`` and ``at_atm``."""
    return [
        *inflow_outflow_measures(),
        *count_and_total("atm_outflow", is_outflow() & col("at_atm")),
    ]


def roll_up(*measures: str) -> list[Column]:
    """Sum ``*_count`` and ``*_amount`` measures at a coarser grain, preserving names and types."""
    return [
        (total(name) if name.endswith("_amount") else coalesce_zero(F.sum(name))).alias(
            name
        )
        for name in measures
    ]


def overdraft_limit() -> Column:
    """Return the account's overdraft limit, treating null as 0 (no overdraft allowed)."""
    return coalesce_zero("allowed_overdraft").cast("decimal(10,3)")
