"""Control totals for every report and check, computed in plain Python from the edge-case dataset.

The dataset contains many orphan keys, nulls and duplicates, so a join that drops or fans out rows changes a total.
"""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from itertools import accumulate
from types import SimpleNamespace

import pytest

from ledgermart.catalog import discover_queries
from tests.awkward_bank import generate_edge_case_tables
from tests.support import sorted_rows
from tests.tiny_bank import account, write_tiny_bank

QUERIES = discover_queries()
TABLES = generate_edge_case_tables(seed=1)
ACCOUNTS, CUSTOMERS, EMPLOYEES, CURRENCIES, CITIES, LOCATIONS, TYPES = (
    {row[0]: row for row in TABLES[name]}
    for name in (
        "account",
        "customer",
        "employee",
        "currency",
        "city",
        "location",
        "location_type",
    )
)
VERSION_COUNTS = Counter(row[1] for row in TABLES["stored_dim_account"])
FACT_KEYS = [row[0] for row in TABLES["stored_fact_account"]]
EXTRACTS = sorted(set(TABLES["account_extract"]), key=lambda row: row[:2])


def enrich_posting(
    account_id, day, amount, employee_id, location_id, posted_at
) -> SimpleNamespace:
    *_, customer_id, currency_id, manager_id = ACCOUNTS.get(account_id, [None] * 3)
    location_type_id = LOCATIONS.get(location_id, [None] * 2)[1]
    return SimpleNamespace(
        account=account_id,
        day=day,
        month=day.replace(day=1),
        amount=amount or 0,
        given_amount=amount,
        out=min(amount or 0, 0),
        employee=employee_id,
        location=location_id,
        posted=posted_at,
        customer=customer_id,
        currency=currency_id,
        manager=manager_id,
        typed=location_type_id in TYPES,
        channel=TYPES.get(location_type_id, [None] * 2)[1],
        known=account_id in ACCOUNTS,
        dated=2000 <= day.year <= 2029,
        has_city=CUSTOMERS.get(customer_id, [None])[-1] in CITIES,
        on_record=any(row[0] == account_id and row[1] <= day for row in EXTRACTS),
    )


ALL_POSTINGS = [enrich_posting(*row) for row in TABLES["ledger"]]
CALENDAR_POSTINGS = [p for p in ALL_POSTINGS if p.dated]
ATM_WITHDRAWALS = [p for p in CALENDAR_POSTINGS if p.out and p.channel == "ATM"]


def group_postings(postings, *keys: str) -> dict[tuple, list]:
    groups = defaultdict(list)
    for posting in postings:
        groups[tuple(getattr(posting, key) for key in keys)].append(posting)
    return groups


POSTINGS_PER_ACCOUNT = list(group_postings(ALL_POSTINGS, "account").values())


def net(postings):
    return sum(p.amount for p in postings)


def count_overdraft_episodes() -> int:
    count = 0
    for postings in POSTINGS_PER_ACCOUNT:
        balances = [
            0,
            *accumulate(
                net(rows) for _, rows in sorted(group_postings(postings, "day").items())
            ),
        ]
        count += sum(
            previous >= 0 > current for previous, current in zip(balances, balances[1:])
        )
    return count


def count_limit_breaches() -> int:
    count = 0
    for account_id, month in group_postings(CALENDAR_POSTINGS, "account", "month"):
        limits = [
            row[3] or 0
            for row in EXTRACTS
            if row[0] == account_id and row[1].replace(day=1) <= month
        ]
        count += (
            bool(limits)
            and net(
                p for p in ALL_POSTINGS if p.account == account_id and p.month <= month
            )
            < -limits[-1]
        )
    return count


def count_skipped_postings(is_loaded) -> int:
    """Count late postings that fail ``is_loaded(posted_at, earliest posted_at for that account and day)``."""
    daily_groups = group_postings(CALENDAR_POSTINGS, "account", "day").values()
    return sum(
        not is_loaded(p.posted, min(q.posted for q in rows))
        for rows in daily_groups
        for p in rows
    )


FIRST_RUN = datetime(2024, 6, 14, 12)
SIGNED_AMOUNT_COUNTS = Counter((p.account, p.day, p.amount) for p in ALL_POSTINGS)

# Maps each query to SQL aggregates over its result and their expected values.
EXPECTED_TOTALS = {
    "global_row_number": {
        "count(DISTINCT row_no)": len(ALL_POSTINGS),
        "max(row_no)": len(ALL_POSTINGS),
        "sum(amount)": net(ALL_POSTINGS),
    },
    "ordered_read": {
        "max_by(account_key, line_no)": max(
            row[0] for row in TABLES["stored_dim_account"]
        )
    },
    "fact_listing": {
        "count(*)": len(FACT_KEYS),
        "max_by(fact_key, line_no)": max(FACT_KEYS),
    },
    "top_n": {
        "sum(amount)": sum(
            sorted(p.amount for p in ALL_POSTINGS)[: -(-len(ALL_POSTINGS) // 1000)]
        )
    },
    "filter_flows": {
        "sum(amount)": sum(
            p.out
            for p in ALL_POSTINGS
            if p.day.year == 2023 and p.channel in ("ATM", "Branch")
        )
    },
    "join_enrich_ledger": {
        "count(*)": sum(
            p.typed
            and p.customer in CUSTOMERS
            and p.currency in CURRENCIES
            and p.employee in EMPLOYEES
            for p in ALL_POSTINGS
        )
    },
    "first_row_per_group": {
        "count(*)": len(group_postings(ALL_POSTINGS, "account", "month"))
    },
    "running_balance": {
        "sum(balance)": sum(
            net(q for q in postings if q.day <= p.day)
            for postings in POSTINGS_PER_ACCOUNT
            for p in postings
        )
    },
    "ledger_date_attributes": {
        "count_if(is_weekend)": sum(p.day.weekday() >= 5 for p in ALL_POSTINGS)
    },
    "date_shift_and_distance": {
        "sum(days_apart)": sum(
            (max(p.day for p in postings) - min(p.day for p in postings)).days
            for postings in POSTINGS_PER_ACCOUNT
        )
    },
    "point_in_time_lookup": {
        "count(*)": len(ALL_POSTINGS),
        "count(extract_date)": sum(p.on_record for p in ALL_POSTINGS),
    },
    "balance_as_of": {
        "count(*)": 4 * len(ACCOUNTS),
        "sum(if(as_of_date = '2023-12-31', balance, 0))": net(
            p for p in ALL_POSTINGS if p.known and p.day.year <= 2023
        ),
    },
    "monthly_snapshot_dense": {
        "sum(row_count)": len(CALENDAR_POSTINGS),
        "sum(net_amount)": net(CALENDAR_POSTINGS),
    },
    "average_daily_balance": {
        "count(*)": len(group_postings(CALENDAR_POSTINGS, "account", "month"))
    },
    "balance_by_region": {
        "sum(if(quarter_end = '2029-12-31', deposit_total + overdrawn_total, 0))": net(
            p for p in ALL_POSTINGS if p.known and p.day.year <= 2029
        )
    },
    "balance_roll_forward": {
        "sum(inflow_amount + outflow_amount)": net(CALENDAR_POSTINGS),
        "sum(if(is_known_account, 0, closing_balance - opening_balance))": net(
            p for p in CALENDAR_POSTINGS if not p.known
        ),
    },
    "account_statement_export": {
        "sum(closing_balance - opening_balance)": net(
            p for p in CALENDAR_POSTINGS if p.known
        )
    },
    "overdraft_breaches": {"count(*)": count_limit_breaches()},
    "overdraft_episodes": {"count(*)": count_overdraft_episodes()},
    "conditional_measures": {"sum(inflow_amount + outflow_amount)": net(ALL_POSTINGS)},
    "channel_outflow_totals": {
        "sum(outflow_amount)": sum(p.out for p in ALL_POSTINGS),
        "round(sum(outflow_share), 6)": len(
            {
                (p.account, p.day.year, (p.day.month - 1) // 3)
                for p in ALL_POSTINGS
                if p.out
            }
        ),
    },
    "join_period_range": {
        "sum(inflow_amount + outflow_amount)": net(
            p for p in ALL_POSTINGS if p.on_record
        ),
        "count_if(valid_through IS NULL)": len({row[0] for row in EXTRACTS}),
    },
    "flows_calendar_rollup": {
        f"sum(if(period_level = '{level}', inflow_amount + outflow_amount, 0))": net(
            p for p in CALENDAR_POSTINGS if p.known
        )
        for level in ("month", "quarter", "year", "all")
    },
    "flows_customer_cube": {
        "sum(row_count)": 8 * sum(p.has_city for p in CALENDAR_POSTINGS)
    },
    "flows_period_comparison": {
        "count(*)": len(group_postings(ALL_POSTINGS, "account", "month"))
    },
    "rolling_outflow": {
        "sum(outflow_amount)": sum(
            p.out
            for postings in POSTINGS_PER_ACCOUNT
            for (day,) in group_postings(postings, "day")
            for p in postings
            if day - timedelta(30) < p.day <= day
        )
    },
    "employee_attribution": {
        "sum(handled_count)": sum(p.employee in EMPLOYEES for p in CALENDAR_POSTINGS),
        "sum(managed_count)": sum(p.manager in EMPLOYEES for p in CALENDAR_POSTINGS),
    },
    "top_accounts_by_region": {
        "min(atm_outflow_amount)": min(
            net(p for p in postings if p.day.year == year)
            for postings in group_postings(
                [p for p in ATM_WITHDRAWALS if p.has_city], "account"
            ).values()
            for year in range(2000, 2030)
        )
    },
    "atm_calendar_profile": {
        "sum(atm_outflow_amount)": net(p for p in ATM_WITHDRAWALS if p.known)
    },
    "customer_position": {
        "count(DISTINCT customer_id)": len(CUSTOMERS),
        "sum(account_count)": sum(row[3] in CUSTOMERS for row in ACCOUNTS.values()),
        "sum(balance)": net(p for p in ALL_POSTINGS if p.customer in CUSTOMERS),
    },
    "dormant_accounts": {
        "count(*)": len(
            ACCOUNTS.keys()
            - {p.account for p in ALL_POSTINGS if p.amount and p.day.year == 2024}
        )
    },
    "account_cohort_retention": {
        "sum(active_count)": len(group_postings(CALENDAR_POSTINGS, "account", "month"))
    },
    "customer_identity_groups": {
        "sum(if(customer_id = master_customer_id, group_size, 0))": len(CUSTOMERS)
    },
    "source_scan": {
        "max(row_count)": len(ALL_POSTINGS),
        "max_by(money_total, row_count)": net(ALL_POSTINGS),
    },
    "check_primary_key": {
        "sum(if(check_name = 'dimension_account', row_count, 0))": sum(
            n for n in VERSION_COUNTS.values() if n > 1
        )
    },
    "check_foreign_keys": {
        "sum(if(column_name = 'account_id', row_count, 0))": sum(
            not p.known for p in ALL_POSTINGS
        ),
        "sum(if(column_name = 'transaction_date', row_count, 0))": len(ALL_POSTINGS)
        - len(CALENDAR_POSTINGS),
    },
    "check_not_null": {
        "sum(if(column_name = 'location_id', null_count, 0))": sum(
            p.location is None for p in ALL_POSTINGS
        )
    },
    "check_domains": {
        "sum(if(column_name = 'account_number', violation_count, 0))": sum(
            len(row[1] or "") > 20 for row in ACCOUNTS.values()
        )
    },
    "conform_types": {
        "count(*)": len(ALL_POSTINGS),
        "count(account_int)": sum(p.account < 2**31 for p in ALL_POSTINGS),
    },
    "late_rows_skipped": {
        "sum(skipped_count)": count_skipped_postings(
            lambda posted_at, first_posted_at: posted_at.date()
            == first_posted_at.date()
        )
    },
    "late_posting_profile": {
        "sum(late_count)": sum(p.posted.date() > p.day for p in ALL_POSTINGS)
    },
    "reconcile_ledger_to_fact": {
        "sum(row_count)": len(ALL_POSTINGS),
        "sum(inflow_amount + outflow_amount)": net(ALL_POSTINGS),
    },
    "reconcile_daily_to_monthly": {
        "sum(true_rows - daily_rows)": count_skipped_postings(
            lambda posted_at, first_posted_at: not first_posted_at
            < FIRST_RUN
            <= posted_at
        )
    },
    "lookup_keys_fanout": {
        "sum(account_count)": len(
            group_postings(CALENDAR_POSTINGS, "account", "month")
        ),
        "sum(matched_rows)": sum(
            VERSION_COUNTS[account_id]
            for account_id, _ in group_postings(CALENDAR_POSTINGS, "account", "month")
        ),
    },
    "group_transactions": {
        "sum(row_count - 1)": len(ALL_POSTINGS)
        - len(
            group_postings(
                ALL_POSTINGS, "account", "day", "employee", "given_amount", "channel"
            )
        )
    },
    "double_counted_flows_as_written": {
        "sum(row_count)": len(CALENDAR_POSTINGS),
        "sum(inflow_amount + outflow_amount)": net(CALENDAR_POSTINGS),
    },
    "reversed_postings": {
        "sum(pair_count)": sum(
            min(n, SIGNED_AMOUNT_COUNTS[account_id, day, -amount])
            for (account_id, day, amount), n in SIGNED_AMOUNT_COUNTS.items()
            if amount > 0
        )
    },
    "purged_account_balances": {
        "count(*)": len(VERSION_COUNTS.keys() - ACCOUNTS.keys()),
        "sum(balance)": net(
            p for p in ALL_POSTINGS if p.account in VERSION_COUNTS and not p.known
        ),
    },
}


@pytest.fixture(scope="module")
def totals(request, spark, awkward_source):
    """Yield futures for the selected queries' totals. Four run at once, as one small query cannot saturate the cores."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "totals" in item.fixturenames
    ]

    def compute_totals(name: str) -> dict:
        return dict(
            zip(
                EXPECTED_TOTALS[name],
                QUERIES[name](spark, awkward_source)
                .selectExpr(*EXPECTED_TOTALS[name])
                .first(),
            )
        )

    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(compute_totals, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_TOTALS)
def test_control_totals(totals, name):
    assert totals[name].result() == EXPECTED_TOTALS[name]


def test_reconciliation_totals_match_loaded_facts(spark, awkward_source):
    def aggregate_query(name: str, *aggregates: str, where: str = "true") -> tuple:
        return tuple(
            QUERIES[name](spark, awkward_source)
            .filter(where)
            .selectExpr(*aggregates)
            .first()
        )

    flows = ("sum(inflow_amount)", "sum(outflow_amount)")
    expected_flows = aggregate_query(
        "reconcile_ledger_to_fact", *flows, where="outcome = 'loaded'"
    )
    assert expected_flows == aggregate_query("fact_account_monthly", *flows)
    stored_days = aggregate_query(
        "fact_account_incremental_as_written", "count(DISTINCT account_id, date_key)"
    )
    assert aggregate_query("balance_drift_as_written", "sum(day_count)") == stored_days


def test_account_numbers_differing_only_in_case_or_padding_are_reported(
    spark, tmp_path
):
    source = write_tiny_bank(
        tmp_path,
        account=[account(10, "AB-1", 0), account(20, "CD-2", 0)],
        stored_dim_account=[
            (1, 10, "ab-1", None),
            (2, 10, "ab-1", None),
            (3, 20, "other", None),
        ],
        account_extract=[
            (20, date(2024, 1, 1), "CD-2", None),
            (20, date(2024, 2, 1), "CD-2 ", None),
        ],
    )
    result_df = QUERIES["check_collation"](spark, source)
    assert sorted_rows(
        result_df.select("account_id", "table_name", "usual_spelling", "unusual_rows")
    ) == [
        (10, "stored_dim_account", "AB-1", 2),
        (20, "bank_account_extract", "CD-2 ", 1),
    ]
