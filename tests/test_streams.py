"""Tests for stream recovery after mid-batch failures and for related rows split across micro-batches."""

from datetime import date, datetime, timedelta

import pytest

from ledgermart.sources.bank import Bank
from ledgermart.streaming.loads import (
    AccountDimension,
    DailySnapshot,
    LedgerIngest,
    MonthClose,
)
from tests.support import sorted_rows, stop_before_publishing, write_rows
from tests.tiny_bank import money, posting, write_tiny_bank

NOON = datetime(2024, 1, 10, 12)


def minutes_after_noon(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one landing file and processes it with a new stream.

    If `stop_at` names a table, an initial run is interrupted before committing to that table.
    """
    bank = Bank(spark, write_tiny_bank(tmp_path / "bank"))
    landing_dir = tmp_path / "landing"

    def run_stream(stream_cls, rows, stop_at=None):
        write_rows(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
            stream_cls.FEED,
            rows,
        )
        if stop_at:
            with stop_before_publishing(stop_at):
                stream_cls(bank, str(landing_dir), str(tmp_path / "tables")).catch_up()
        stream = stream_cls(bank, str(landing_dir), str(tmp_path / "tables"))
        stream.catch_up()
        return stream

    return run_stream


def test_ingest_writes_exactly_once_when_either_commit_is_interrupted(deliver):
    valid = posting(10, "2020-01-05", 1)
    orphan = posting(99, "1999-01-01", 2)
    too_old = posting(10, "1999-01-01", 3)
    deliver(LedgerIngest, [valid, valid, orphan], stop_at="postings")
    stream = deliver(
        LedgerIngest,
        [posting(10, "2020-02-05", None), too_old],
        stop_at="rejected_postings",
    )
    assert sorted_rows(stream.postings.read()) == [
        valid,
        valid,
        posting(10, "2020-02-05", None),
    ]
    assert stream.postings.parts() == {"2020-01-01", "2020-02-01"}
    assert sorted_rows(stream.quarantine.read()) == [
        (*too_old, "outside_calendar"),
        (*orphan, "unknown_account"),
    ]


def test_late_posting_updates_subsequent_balances_exactly_once(deliver):
    deliver(
        DailySnapshot, [posting(10, "2020-01-01", 1), posting(10, "2021-01-01", 10)]
    )
    stream = deliver(
        DailySnapshot, [posting(10, "2020-06-01", 100)], stop_at="live_account_days"
    )
    assert sorted_rows(stream.days.read().select("balance", "changed_in")) == [
        (1, 0),
        (101, 1),
        (111, 1),
    ]


@pytest.mark.parametrize("table", ["month_figures", "adjustments"])
def test_month_closes_at_start_of_sixth_day_of_next_month(deliver, table):
    cutoff = datetime(2024, 2, 6)
    late_posting = posting(10, "2024-01-31", 10, posted=cutoff)
    deliver(
        MonthClose,
        [posting(10, "2024-01-31", 1, posted=cutoff - timedelta(microseconds=1))],
    )
    stream = deliver(MonthClose, [late_posting], stop_at=table)
    assert sorted_rows(stream.figures.read()) == [(10, date(2024, 1, 31), 1, 1, 1, 10)]
    assert sorted_rows(stream.adjustments.read()) == [late_posting]


def test_surrogate_keys_are_stable_when_extract_spans_batches(deliver):
    jan_1, feb_1 = date(2024, 1, 1), date(2024, 2, 1)
    deliver(AccountDimension, [(2, jan_1, "B", None)])
    next_batch = [
        (2, jan_1, "B", None),
        (1, jan_1, "A", None),
        (2, feb_1, "C", money(5)),
        (3, feb_1, "9" * 21, None),
    ]
    history = deliver(
        AccountDimension, next_batch, stop_at="dim_account_history"
    ).history
    assert sorted_rows(history.versions.read()) == [
        (1, 2, 1, "C", None, jan_1, feb_1, False, feb_1),
        (2, 1, 1, "A", None, jan_1, None, True, jan_1),
        (3, 2, 2, "C", 5, feb_1, None, True, feb_1),
    ]
    assert history.quarantine.read().count() == 1


def moves(*amounts_by_minute):
    """Build postings from (minutes after noon, amount) pairs for an account with a limit of 500."""
    return [
        posting(10, "2024-01-10", amount, posted=minutes_after_noon(minute))
        for minute, amount in amounts_by_minute
    ]
