"""Validate sketch-based approximate queries against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest

from ledgermart.quality.profiles import QUANTILES
from ledgermart.quality.queries import (
    approx_amount_quantiles,
    approx_hot_accounts,
    approx_source_profile,
)
from ledgermart.reports.queries import approx_active_customers
from tests.support import run_sql, sorted_rows


@pytest.fixture(
    params=[("shuffling_spark", "awkward_source"), ("spark", "sample_source")],
    ids=["awkward", "sample"],
)
def inputs(request):
    return tuple(request.getfixturevalue(name) for name in request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_customers(inputs):
    customers_by_period = defaultdict(list)
    sql = "SELECT transaction_date, customer_id FROM bank_ledger JOIN bank_account USING (account_id)"
    for day, customer_id in sorted_rows(run_sql(inputs[1], sql)):
        if customer_id is not None and 2000 <= day.year <= 2029:
            for grain, months in {"month": 1, "quarter": 3, "year": 12}.items():
                customers_by_period[
                    grain, date(day.year, (day.month - 1) // months * months + 1, 1)
                ].append(customer_id)
    assert sorted_rows(approx_active_customers(*inputs)) == [
        (*period, len(customers), approx_count(len(set(customers))))
        for period, customers in sorted(customers_by_period.items())
    ]


def test_source_profile(inputs):
    expected = []
    for table in ("bank_account", "bank_customer", "bank_ledger"):
        for column, values in sorted(
            run_sql(inputs[1], f"FROM {table}").to_pydict().items()
        ):
            expected.append(
                (
                    table,
                    column,
                    len(values),
                    values.count(None),
                    approx_count(len(set(values) - {None})),
                )
            )
    assert sorted_rows(approx_source_profile(*inputs)) == expected


def test_amount_quantiles_are_observed_values_within_rank_tolerance(inputs):
    amounts_by_group = defaultdict(list)
    sql = "SELECT currency_id, amount FROM bank_ledger JOIN bank_account USING (account_id) WHERE amount <> 0"
    for currency, amount in sorted_rows(run_sql(inputs[1], sql)):
        amounts_by_group[currency, "inflow" if amount > 0 else "outflow"].append(
            abs(amount)
        )
    for currency, direction, count, *estimates in sorted_rows(
        approx_amount_quantiles(*inputs)
    ):
        amounts = sorted(amounts_by_group.pop((currency, direction)))
        assert count == len(amounts)
        for estimate, quantile in zip(estimates, QUANTILES.values(), strict=True):
            lower_rank = bisect_left(amounts, estimate)
            upper_rank = bisect_right(amounts, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.005) * count
                and upper_rank >= (quantile - 0.005) * count
            )
    assert not amounts_by_group


def test_hot_accounts(inputs):
    rows = sorted_rows(
        run_sql(inputs[1], "SELECT year(posted_at), account_id FROM bank_ledger")
    )
    account_counts = Counter(rows)
    year_counts = Counter(year for year, _ in rows)
    reported_keys = set()
    for year, account_id, year_total, estimate in sorted_rows(
        approx_hot_accounts(*inputs)
    ):
        assert year_total == year_counts[year]
        assert account_counts[year, account_id] >= 0.005 * year_total
        assert estimate == pytest.approx(
            account_counts[year, account_id], abs=0.005 * year_total
        )
        reported_keys.add((year, account_id))
    assert reported_keys >= {
        key
        for key, count in account_counts.items()
        if count >= 0.01 * year_counts[key[0]]
    }
