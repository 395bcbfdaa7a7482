"""Tests comparing overdraft limit enforcement with a sequential Python replay of every posting."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from ledgermart.reports.overdrafts import enforce_overdraft_limits
from ledgermart.reports.queries import overdraft_limit_enforcement
from ledgermart.sources.bank import Bank
from ledgermart.sources.scratch import Scratch
from tests.support import evaluated_frames, sorted_rows, write_bank
from tests.tiny_bank import POSTED_AT, account, posting


def compute_expected_replay(bank: Bank) -> list[tuple]:
    postings_by_account = defaultdict(list)
    for account_id, amount, posted_at in sorted_rows(
        bank.ledger.select("account_id", "amount", "posted_at")
    ):
        if amount:
            postings_by_account[account_id].append((posted_at, amount))
    results = []
    for account_id, limit in sorted_rows(
        bank.account.select("account_id", "allowed_overdraft")
    ):
        balance, declined = 0, []
        for posted_at, amount in sorted(
            postings_by_account[account_id], key=lambda row: (row[0], -row[1])
        ):
            if amount > 0 or balance + amount >= -(limit or 0):
                balance += amount
            else:
                declined.append((posted_at, amount))
        first_declined_at = declined[0][0] if declined else None
        results.append(
            (
                account_id,
                balance,
                len(declined),
                sum(amount for _, amount in declined),
                first_declined_at,
            )
        )
    return results


@pytest.mark.parametrize(
    "session, source",
    [("shuffling_spark", "awkward_source"), ("spark", "sample_source")],
)
def test_query_matches_sequential_replay(request, session, source):
    spark = request.getfixturevalue(session)
    source_dir = request.getfixturevalue(source)
    assert sorted_rows(
        overdraft_limit_enforcement(spark, source_dir)
    ) == compute_expected_replay(Bank(spark, source_dir))


def test_hot_account_with_net_outflow_is_replayed_across_slices(
    shuffling_spark, tmp_path
):
    rng = random.Random(4)
    limits = [-300, 0, None, "10.005", -(10**6), 50]
    ledger = [
        posting(
            account_id,
            "2020-01-01",
            rng.randint(-60, 50),
            posted=POSTED_AT + timedelta(seconds=rng.randrange(900)),
        )
        for account_id in [0] * 3000 + list(range(len(limits))) * 200
    ]
    ledger += ledger[::40] * 25
    accounts = [
        account(account_id, "A", limit) for account_id, limit in enumerate(limits)
    ]
    bank = Bank(shuffling_spark, write_bank(tmp_path, ledger=ledger, account=accounts))
    with Scratch(shuffling_spark) as scratch:
        assert sorted_rows(
            enforce_overdraft_limits(bank.ledger, bank.account, scratch)
        ) == compute_expected_replay(bank)


def test_job_count_does_not_grow_with_hot_account_size(spark, tmp_path):
    def count_jobs(posting_count: int) -> int:
        rng = random.Random(posting_count)
        ledger = [
            posting(
                1,
                "2020-01-01",
                rng.randint(-30_000, 10_000) / 100,
                posted=POSTED_AT + timedelta(seconds=second),
            )
            for second in range(posting_count)
        ]
        bank = Bank(
            spark,
            write_bank(
                tmp_path / str(posting_count),
                ledger=ledger,
                account=[account(1, "A", 500)],
            ),
        )
        with evaluated_frames(spark) as frames:
            actual = sorted_rows(overdraft_limit_enforcement(spark, bank.source))
        assert actual == compute_expected_replay(bank)
        return len(frames)

    assert count_jobs(5_000) == count_jobs(50_000)
