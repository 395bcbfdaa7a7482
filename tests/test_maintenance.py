"""Tests for incremental table maintenance: merges, restatements, retries and full loads."""

from collections import defaultdict
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermart.functions.money import FLOWS
from ledgermart.plans.deliveries import AccountDeliveries, CurrentDelivery
from ledgermart.plans.history import (
    LATE_ARRIVAL_REASON,
    AccountHistory,
    build_change_log,
)
from ledgermart.plans.snapshots import (
    DAILY_SNAPSHOT,
    GRAIN,
    IncrementalSnapshot,
    restate_daily_snapshot,
)
from ledgermart.plans.waiting_room import KeyedPostings
from ledgermart.sources.bank import ACCOUNT_EXTRACT, LEDGER, Bank
from ledgermart.sources.tables import Table
from tests.support import (
    evaluated_frames,
    get_input_files,
    frame,
    sorted_rows,
    stop_before_publishing,
)
from tests.tiny_bank import money, posting

DAYS = [
    date(1980, 1, 1),
    date(1999, 12, 31),
    date(2000, 1, 1),
    date(2020, 1, 1),
    date(2020, 1, 2),
    date(2030, 1, 1),
]
POSTING = st.tuples(
    st.integers(1, 2),
    st.sampled_from(DAYS),
    st.sampled_from([None, 0, 5, -5, -0.01]).map(money),
    st.booleans(),
)


def postings(spark, rows):
    return frame(
        spark,
        "account_id BIGINT, transaction_date DATE, amount DECIMAL(18,2), at_atm BOOLEAN",
        rows,
    )


def compute_expected_snapshot(rows) -> dict:
    snapshot = {}
    for account, day in {row[:2] for row in rows if 2000 <= row[1].year <= 2029}:
        entries = [
            (txn_date, amount, atm)
            for account_id, txn_date, amount, atm in rows
            if account_id == account and amount is not None
        ]
        amounts_to_date = [amount for txn_date, amount, _ in entries if txn_date <= day]
        inflows = [
            amount for txn_date, amount, _ in entries if txn_date == day and amount > 0
        ]
        outflows = [
            amount for txn_date, amount, _ in entries if txn_date == day and amount < 0
        ]
        atm_outflows = [
            amount
            for txn_date, amount, atm in entries
            if txn_date == day and amount < 0 and atm
        ]
        flows = [
            measure
            for group in (inflows, outflows, atm_outflows)
            for measure in (len(group), sum(group))
        ]
        snapshot[account, day] = (
            sum(amounts_to_date) if amounts_to_date else None,
            *flows,
        )
    return snapshot


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    batches=st.lists(st.lists(POSTING, min_size=3, max_size=8), min_size=3, max_size=4)
)
def test_incremental_merge_matches_full_build_and_rewrites_only_changed_rows(
    spark, tmp_path_factory, batches
):
    snapshot = IncrementalSnapshot(spark, str(tmp_path_factory.mktemp("live")), "day")
    merged_rows, expected, changed_in = [], {}, {}
    for batch_id, batch in enumerate(batches):
        snapshot.merge(postings(spark, batch), batch_id)
        merged_rows += batch
        previous, expected = expected, compute_expected_snapshot(merged_rows)
        changed_in |= {
            key: batch_id for key in expected if expected[key] != previous.get(key)
        }
    stored_df = snapshot.read().select(*GRAIN, "balance", *FLOWS, "changed_in")
    assert sorted_rows(stored_df) == [
        (*key, *expected[key], changed_in[key]) for key in sorted(expected)
    ]


@pytest.mark.parametrize("days_late", [-1, 3])
def test_rows_read_to_merge_one_posting_do_not_grow_with_history(
    spark, tmp_path, days_late
):
    def count_rows_read(history_days: int) -> int:
        location = str(tmp_path / str(history_days))
        today = date(2024, 5, 20)
        snapshot = IncrementalSnapshot(spark, location, "day")
        history = [
            (account, today - timedelta(age), money(1), False)
            for account in range(9)
            for age in range(history_days)
        ]
        snapshot.merge(postings(spark, history), 1)
        with evaluated_frames(spark) as frames:
            snapshot.merge(
                postings(spark, [(1, today - timedelta(days_late), money(5), False)]), 2
            )
        assert snapshot.read().selectExpr("max(balance)").first()[0] == history_days + 5
        return sum(
            spark.read.parquet(file).count()
            for file in get_input_files(frames, location)
        )

    assert (
        count_rows_read(100)
        == count_rows_read(1_000)
        <= (9 if days_late < 0 else 9 * 51)
    )


def test_merge_recovers_from_interruption_and_is_idempotent(spark, tmp_path):
    snapshot = IncrementalSnapshot(spark, str(tmp_path), "month")
    batch_df = postings(spark, [(1, DAYS[3], money(5), False)])
    snapshot.merge(batch_df, 1)
    with stop_before_publishing("live_account_months"):
        snapshot.merge(batch_df, 2)
    assert snapshot.read().first().balance == 5
    with stop_before_publishing("latest_months"):
        snapshot.merge(batch_df, 2)
    for batch_id in (2, 2, 1):
        snapshot.merge(batch_df, batch_id)
    assert sorted_rows(snapshot.read().select("date_key", "balance")) == [
        (date(2020, 1, 31), 10)
    ]


def test_restatement_preserves_earlier_partitions_and_recovers_from_interruption(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), DAILY_SNAPSHOT)
    rows = [(1, day, money(1), False) for day in DAYS]
    restate_daily_snapshot(table, postings(spark, rows), date.min)
    original_folders = table.folders(lambda year: year == "2000")
    with stop_before_publishing("account_days"):
        restate_daily_snapshot(table, postings(spark, rows * 2), DAYS[4])
    assert [row[2] for row in sorted_rows(table.read())] == [3, 4, 5]

    for _ in range(2):
        restate_daily_snapshot(table, postings(spark, rows * 2), DAYS[4])
        assert [row[2] for row in sorted_rows(table.read())] == [3, 4, 10]
    assert table.folders(lambda year: year == "2000") == original_folders


def test_each_posting_is_loaded_or_quarantined_exactly_once_across_retries(
    spark, tmp_path
):
    def build_dimension(*rows):
        return frame(spark, "account_key BIGINT, account_id BIGINT", rows)

    def read_target_and_quarantine():
        return [
            sorted_rows(df.select("account_id", "account_key"))
            for df in (keyed.target(), keyed.quarantine())
        ]

    keyed = KeyedPostings(spark, str(tmp_path))
    ledger_df = frame(
        spark,
        LEDGER.columns,
        [posting(account, "2020-01-01", 1) for account in (1, 2, 2, 3)],
    )
    keyed.load(ledger_df, build_dimension((7, 1), (8, 1)), batch=1)
    with stop_before_publishing("keyed_postings"):
        keyed.retry(build_dimension((9, 2)))
    assert read_target_and_quarantine() == [[(1, 8)], [(2, None), (2, None), (3, None)]]
    for _ in range(2):
        keyed.retry(build_dimension((9, 2), (10, 1)))
        assert read_target_and_quarantine() == [[(1, 8), (2, 9), (2, 9)], [(3, None)]]


def test_rejected_delivery_records_violations_and_leaves_table_unchanged(
    spark, tmp_path
):
    deliveries = AccountDeliveries(spark, str(tmp_path))
    valid_rows = [(1, DAYS[2], None, None), (2, DAYS[2], "9" * 20, None)]
    invalid_rows = [
        (1, DAYS[3], "A", None),
        (1, DAYS[3], "A", None),
        (2, DAYS[3], "9" * 21, None),
        (3, DAYS[3], "C", None),
    ]
    for rows in (valid_rows, invalid_rows):
        deliveries.offer(frame(spark, ACCOUNT_EXTRACT.columns, rows))
    assert sorted_rows(deliveries.accounts.read()) == valid_rows
    assert deliveries.holding() == CurrentDelivery(DAYS[2], 2)
    assert sorted_rows(deliveries.violations.read()) == [
        (DAYS[3], 1, 2, 0),
        (DAYS[3], 2, 1, 1),
    ]


@pytest.fixture
def extracts(spark, awkward_source):
    return Bank(spark, awkward_source).account_extract


def test_history_is_identical_for_bulk_and_incremental_loads(spark, tmp_path, extracts):
    bulk, incremental = (
        AccountHistory(spark, str(tmp_path / name))
        for name in ("at_once", "one_by_one")
    )
    bulk.apply(extracts, batch=1)
    for batch_id, (day,) in enumerate(
        sorted_rows(extracts.select("extract_date").distinct())
    ):
        incremental.apply(extracts.filter(extracts.extract_date == day), batch_id)
    assert sorted_rows(incremental.versions.read()) == sorted_rows(bulk.versions.read())
    assert (
        sorted_rows(incremental.quarantine.read())
        == sorted_rows(bulk.quarantine.read())
        != []
    )


def test_late_extract_row_is_quarantined_unless_it_matches_history(spark, tmp_path):
    history = AccountHistory(spark, str(tmp_path))
    january, february, march = (
        (1, date(2024, month, 1), "A", money(5)) for month in (1, 2, 3)
    )
    history.apply(frame(spark, ACCOUNT_EXTRACT.columns, [january, march]), 1)
    versions = sorted_rows(history.versions.read())
    conflicting_rows = [
        (1, date(2023, 1, 1), "A", money(5)),
        (*february[:3], money(900)),
        (*march[:2], "B", money(5)),
    ]
    history.apply(
        frame(
            spark,
            ACCOUNT_EXTRACT.columns,
            [january, february, march, *conflicting_rows],
        ),
        2,
    )
    assert sorted_rows(history.quarantine.read()) == [
        (*row, LATE_ARRIVAL_REASON) for row in conflicting_rows
    ]
    assert sorted_rows(history.versions.read()) == versions


def test_replaying_change_log_reproduces_every_extract(extracts):
    expected = defaultdict(dict)
    for account, day, account_number, limit in sorted_rows(extracts):
        expected[day][account] = (account_number, limit)
    change_log = build_change_log(extracts).collect()
    state = {}
    for day in sorted(expected):
        for change in (row for row in change_log if row.extract_date == day):
            assert state.pop(change.account_id, (None, None)) == (
                change.old_number,
                change.old_overdraft,
            )
            if change.change_kind != "delete":
                state[change.account_id] = (change.new_number, change.new_overdraft)
        assert state == expected[day]
