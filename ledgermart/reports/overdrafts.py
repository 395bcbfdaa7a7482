"""Overdraft reports: limit breaches, overdraft episodes, and a ledger replay with limits enforced."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from ledgermart.functions.dates import CALENDAR, Calendar
from ledgermart.functions.money import (
    TOTAL_TYPE,
    is_inflow,
    is_nonzero_amount,
    is_outflow,
    coalesce_zero,
    overdraft_limit,
    sum_amount_if,
)
from ledgermart.operators.folds import fold_in_order
from ledgermart.operators.joins import merge_as_of
from ledgermart.operators.numbering import POSITION
from ledgermart.operators.sequences import (
    BLOCK,
    closing_totals,
    replicate_per_block,
    running_sums,
    sort_into_blocks,
    cumulative_window,
)
from ledgermart.plans.snapshots import GRAIN
from ledgermart.reports.balances import compute_closing_balances
from ledgermart.sources.scratch import Scratch


def find_limit_breaches(
    ledger: DataFrame, extracts: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Find active account-months whose closing balance breaches the limit in the latest extract as of month end."""
    monthly_balances = compute_closing_balances(ledger, "month", calendar).select(
        *GRAIN, coalesce_zero("balance").alias("balance")
    )
    limits = extracts.select(
        "account_id", "extract_date", overdraft_limit().alias("allowed_overdraft")
    )
    headroom = col("balance") + col("allowed_overdraft")
    return (
        merge_as_of(monthly_balances, limits, "account_id", "date_key", "extract_date")
        .filter(headroom < 0)
        .select(
            *GRAIN,
            "balance",
            "extract_date",
            "allowed_overdraft",
            F.abs(headroom).alias("excess"),
        )
    )


def find_overdraft_episodes(ledger: DataFrame) -> DataFrame:
    """Find each account's runs of consecutive days with a negative closing balance."""
    transaction_date = col("transaction_date")
    account_window = Window.partitionBy("account_id").orderBy(transaction_date)
    overdrawn_days = (
        closing_totals(ledger, "account_id", "transaction_date", "amount", "balance")
        .withColumn("previous", coalesce_zero(lag("balance").over(account_window)))
        .withColumn("following", lead(transaction_date).over(account_window))
        .filter(col("balance") < 0)
        .withColumn(
            "episode",
            count_if(col("previous") >= 0).over(
                cumulative_window("account_id", "transaction_date")
            ),
        )
    )
    episodes = overdrawn_days.groupBy("account_id", "episode").agg(
        F.min(transaction_date).alias("start_date"),
        max_by("following", transaction_date).alias("recovered_on"),
        F.min(
            struct(
                col("balance").alias("lowest_balance"),
                transaction_date.alias("lowest_date"),
            )
        ).alias("lowest"),
    )
    days_overdrawn = datediff("recovered_on", "start_date").alias("days_overdrawn")
    return episodes.select(
        "account_id", "start_date", "recovered_on", days_overdrawn, "lowest.*"
    )


def enforce_overdraft_limits(
    ledger: DataFrame, accounts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Replay each account in posting order, declining every outflow that would breach its limit.

    Declining an outflow changes all later balances, so the rule is sequential, but most of the work
    can run in parallel. A posting's *shortfall* is the amount by which the account would exceed its
    limit after that posting if nothing were declined, which is a running sum. An outflow is declined
    if and only if its shortfall exceeds the total declined before it. Once an account is within its
    limit it stays within it, so from then on that total is at least every earlier shortfall. Only
    outflows that set a new running maximum shortfall can therefore be declined, and only those are
    replayed, in a single pass.
    """
    limits = accounts.select("account_id", overdraft_limit().alias("limit"))
    nonzero_postings = ledger.filter(is_nonzero_amount()).select(
        "account_id", "posted_at", "amount"
    )
    sorted_postings = sort_into_blocks(
        nonzero_postings, ["account_id", "posted_at", desc("amount")], scratch
    )

    # A shortfall in cents can overflow 64 bits, so serialize it as a string.
    candidates = _find_running_max_shortfalls(sorted_postings, limits).withColumns(
        {
            "shortfall": ceil(col("shortfall") * 100).cast("string"),
            "size": (-col("amount") * 100).cast("long"),
        }
    )
    input_columns = ["shortfall", "size", "copies", "posted_at"]
    output_schema = "cents STRING, count BIGINT, first TIMESTAMP_NTZ"
    declined_totals = fold_in_order(
        candidates,
        "account_id",
        POSITION,
        input_columns,
        _decline_outflows,
        output_schema,
    ).withColumn("total", (col("cents").cast("decimal(28,0)") / -100).cast(TOTAL_TYPE))

    ledger_totals = sorted_postings.groupBy("account_id").agg(
        sum_amount_if().alias("offered")
    )
    return (
        limits.join(ledger_totals, "account_id", "left")
        .join(declined_totals, "account_id", "left")
        .select(
            "account_id",
            (coalesce_zero("offered") - coalesce_zero("total"))
            .cast(TOTAL_TYPE)
            .alias("final_balance"),
            coalesce_zero("count").alias("declined_count"),
            coalesce_zero("total").alias("declined_amount"),
            col("first").alias("first_declined_at"),
        )
    )


def _find_running_max_shortfalls(
    sorted_postings: DataFrame, limits: DataFrame
) -> DataFrame:
    """Find outflows whose shortfall is positive and a new running maximum within their account and block.

    Outflows with the same timestamp and amount are collapsed into one row, with their count in
    ``copies`` and the shortfall of the last one.
    """
    sum_expressions = {
        "offered": col("amount"),
        "paid_in": when(is_inflow(), col("amount")),
    }
    preceding_window = (
        Window.partitionBy("account_id", BLOCK)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # An account with a negative limit starts in breach, until cumulative inflows cover the limit.
    within_limit = col("paid_in") + col("limit") >= 0
    return (
        running_sums(sorted_postings, "account_id", BLOCK, POSITION, sum_expressions)
        .join(
            replicate_per_block(limits, sorted_postings, "account_id"),
            ["account_id", BLOCK],
        )
        .withColumn("shortfall", -(col("offered").cast(TOTAL_TYPE) + col("limit")))
        .withColumn(
            "record", F.max(when(within_limit, col("shortfall"))).over(preceding_window)
        )
        .filter(is_outflow() & (col("shortfall") > greatest("record", lit(0))))
        .groupBy("account_id", BLOCK, "posted_at", "amount")
        .agg(
            count("*").alias("copies"),
            *(F.max(name).alias(name) for name in (POSITION, "shortfall")),
        )
    )


def _decline_outflows(outflows: Iterable[tuple]) -> tuple:
    """From each group of identical outflows, decline as many as needed to cover the remaining shortfall."""
    declined_cents = 0
    declined_count = 0
    first_declined_at = None
    for shortfall, amount_cents, copies, posted_at in outflows:
        if (remaining_cents := int(shortfall) - declined_cents) > 0:
            num_to_decline = min(copies, -(-remaining_cents // amount_cents))
            declined_cents = declined_cents + num_to_decline * amount_cents
            declined_count = declined_count + num_to_decline
            first_declined_at = first_declined_at or posted_at
    return str(declined_cents), declined_count, first_declined_at
