"""Data skew tests: no shuffle may send all of a hot key's rows to a single task."""

import re
from datetime import date, datetime, timedelta

import pytest

from ledgermart.catalog import discover_queries
from tests.support import plan_of
from tests.tiny_bank import account, money, posting, write_tiny_bank

QUERIES = discover_queries()
COPIES = 30_000


@pytest.fixture(scope="module")
def hot_source(spark, tmp_path_factory):
    """Write a skewed source where one account dominates the ledger and one duplicated row dominates the extract."""
    start = datetime(2023, 5, 5)
    withdrawals = [
        posting(
            10,
            f"2023-05-{1 + second % 5:02}",
            -20,
            location=1,
            posted=start + timedelta(seconds=second),
        )
        for second in range(COPIES)
    ]
    return write_tiny_bank(
        tmp_path_factory.mktemp("hot"),
        ledger=[
            *withdrawals,
            posting(10, "2023-05-01", 20, posted=datetime(2024, 12, 1)),
        ],
        account=[account(10, "A-10", 500)],
        account_extract=[(10, date(2023, 3, 31), "A-10", money(500))] * COPIES,
        stored_dim_account=[(1, 10, "A-10", None), (2, 20, "A-20", None)],
    )


def count_shuffled_rows(df) -> list[int]:
    """Execute the DataFrame and return the row count of each shuffle stage."""
    df.collect()
    return [
        int(float(count))
        for count in re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan_of(df))
    ]


@pytest.mark.parametrize(
    "name",
    [
        "account_change_capture",
        "average_daily_balance",
        "balance_as_of",
        "balance_roll_forward",
        "first_row_per_group",
        "join_period_range",
        "late_rows_skipped",
        "overdraft_breaches",
        "overdraft_episodes",
        "purged_account_balances",
        "restatement_plan",
        "reversed_postings",
        "rolling_outflow",
    ],
)
def test_hot_account_is_reduced_before_first_shuffle(spark, hot_source, name):
    shuffle_row_counts = count_shuffled_rows(QUERIES[name](spark, hot_source))
    assert shuffle_row_counts and max(shuffle_row_counts) < COPIES / 100
