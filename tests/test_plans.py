"""Tests for the physical plans used when tables are too large to broadcast."""

import re

import pytest

from ledgermart.catalog import discover_queries
from tests.support import evaluated_frames, plan_of

QUERIES = discover_queries()
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|BroadcastExchange|SinglePartition|EvalPython|InPandas"
)
# Global aggregates are exempt: they shuffle only one row per task to the single partition.
GLOBAL_AGGREGATE_PATTERN = re.compile(
    r"Keys: \[\]\n(.+\n)+\n\(\d+\) Exchange\n.+\nArguments: SinglePartition"
)


@pytest.fixture
def plans(shuffling_spark, sample_source):
    """Return a function that runs a query and collects the plans of its intermediate jobs and its result."""

    def collect_plans(name: str) -> str:
        with evaluated_frames(shuffling_spark) as frames:
            result_df = QUERIES[name](shuffling_spark, sample_source)
        return "".join(map(plan_of, [*frames, result_df]))

    return collect_plans


# Each query needs one base scan. A join too large to broadcast adds one to detect the ledger's hot keys, and the
# ATM flag then adds another so that rows which cannot match an ATM skip the shuffle.
LEDGER_SCANS = {
    "fact_account_monthly": 3,
    "global_row_number": 1,
    "top_n": 2,
    "join_enrich_ledger": 2,
    "point_in_time_lookup": 2,
    "join_period_range": 1,
    "balance_as_of": 1,
    "balance_by_region": 1,
    "average_daily_balance": 1,
    "flows_calendar_rollup": 3,
    "flows_customer_cube": 1,
    "employee_attribution": 2,
    "check_foreign_keys": 1,
    "reconcile_daily_to_monthly": 1,
    "balance_drift_as_written": 2,
    "double_counted_flows_as_written": 2,
    "balance_roll_forward": 1,
    "overdraft_limit_enforcement": 1,
}


@pytest.mark.parametrize("name", LEDGER_SCANS)
def test_query_has_expected_ledger_scan_count_and_no_unscalable_operators(plans, name):
    plan = plans(name)
    assert len(re.findall(r"Location: .*bank_ledger", plan)) == LEDGER_SCANS[name]
    assert not UNSCALABLE_OPERATORS.findall(GLOBAL_AGGREGATE_PATTERN.sub("", plan))


def test_top_n_cutoff_is_pushed_down_to_scan(plans):
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(amount,-[1-9]", plans("top_n"))


def test_scan_uses_predicate_pushdown_and_column_pruning(plans):
    pushed_filters, read_schema = re.search(
        r"bank_ledger.*\nPushedFilters: (.*)\nReadSchema: (.*)", plans("filter_flows")
    ).groups()
    assert (
        "LessThan(amount,0.00)" in pushed_filters
        and "GreaterThanOrEqual(transaction_date,2023-01-01)" in pushed_filters
    )
    assert "posted_at" not in read_schema and "employee_id" not in read_schema


def test_rank_limit_is_applied_before_shuffle(plans):
    assert re.search(r"rank\(.*\), 3, Partial", plans("top_accounts_by_region"))
