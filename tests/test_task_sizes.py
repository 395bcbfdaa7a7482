"""Tests that task count scales with ledger size while task size stays bounded and results are unchanged."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from ledgermart.catalog import discover_queries, get_reference_sql
from ledgermart.operators import spreading
from ledgermart.operators.joins import HotKeys, lookup
from ledgermart.plans.snapshots import (
    aggregate_period_flows,
    aggregate_repartitioned_flows,
)
from ledgermart.sources.bank import Bank
from tests.support import assert_tables_equal, evaluated_frames, plan_of, run_sql

QUERIES = discover_queries()
LEDGER_TASKS = 5


@pytest.fixture
def small_tasks(monkeypatch, awkward_source):
    """Lower the target task size so the edge-case ledger needs more tasks than the session has shuffle partitions."""
    ledger_bytes = Path(awkward_source, "bank_ledger.parquet").stat().st_size
    monkeypatch.setattr(spreading, "BYTES_PER_TASK", ledger_bytes // LEDGER_TASKS + 1)


@pytest.fixture
def large_plans(shuffling_spark, awkward_source, small_tasks):
    """Return a helper that runs a query and checks the result against its reference SQL.

    The helper returns the plans of the intermediate jobs, followed by the plan of the result.
    """

    def run_query(query_name: str) -> list[str]:
        with evaluated_frames(shuffling_spark) as evaluated_dfs:
            result_df = QUERIES[query_name](shuffling_spark, awkward_source)
        plans = [plan_of(df) for df in (*evaluated_dfs, result_df)]
        assert_tables_equal(
            result_df.toArrow(),
            run_sql(awkward_source, get_reference_sql(QUERIES[query_name])),
        )
        return plans

    return run_query


@pytest.fixture
def streamed_years(monkeypatch, spark):
    """Record the table name for each direct write to a year partition folder. These writes avoid a sort."""
    writer_cls = type(spark.range(0).write)
    table_names = []
    original_parquet = writer_cls.parquet

    def record_write(self, path, **options):
        table_names.extend(re.findall(r"/(\w+)/data/\w+/year=\d+$", path))
        original_parquet(self, path, **options)

    monkeypatch.setattr(writer_cls, "parquet", record_write)
    return table_names


def count_plans_with_scaled_shuffle(
    plans: list[str], partitioning: str = r"hashpartitioning\(account_id"
) -> int:
    """Count plans with a shuffle that matches `partitioning` and has at least `LEDGER_TASKS` partitions."""
    partition_counts = (
        re.findall(rf"{partitioning}.*, (\d+)\), REPARTITION_BY_NUM", plan)
        for plan in plans
    )
    return sum(
        any(int(count) >= LEDGER_TASKS for count in plan_counts)
        for plan_counts in partition_counts
    )


def test_partition_count_scales_with_total_known_input_size(
    shuffling_spark, awkward_source, small_tasks
):
    ledger_df = Bank(shuffling_spark, awkward_source).ledger
    unknown_size_df = shuffling_spark.createDataFrame(
        shuffling_spark.sparkContext.emptyRDD(), ledger_df.schema
    )
    assert (
        spreading.repartition_by_key(ledger_df, "account_id").rdd.getNumPartitions()
        == LEDGER_TASKS
    )
    assert (
        spreading.estimate_partitions(ledger_df.join(ledger_df, "account_id"))
        == 2 * LEDGER_TASKS
    )
    assert (
        spreading.estimate_partitions(ledger_df.union(unknown_size_df)) == LEDGER_TASKS
    )


def test_legacy_loads_scale_balance_numbering_and_write_tasks_under_both_collations(
    large_plans, streamed_years
):
    plans = large_plans("collation_drift_as_written")
    assert count_plans_with_scaled_shuffle(plans) == 2
    assert (
        count_plans_with_scaled_shuffle(
            [plan for plan in plans if "bank_ledger" in plan], "rangepartitioning"
        )
        == 2
    )
    assert "fact_account_legacy" in streamed_years


def test_distinct_member_counts_use_scaled_shuffles_in_both_sql_variants(large_plans):
    plans = large_plans("warehouse_sql_names")
    assert count_plans_with_scaled_shuffle(plans) == 2
    assert count_plans_with_scaled_shuffle(plans, r"hashpartitioning\(account_key") == 2


def test_daily_keys_stay_gapless_with_scaled_shuffles(large_plans):
    assert count_plans_with_scaled_shuffle(large_plans("fact_account_incremental")) == 2


def test_legacy_balances_reset_each_run_with_scaled_shuffles(large_plans):
    assert (
        count_plans_with_scaled_shuffle(
            large_plans("fact_account_incremental_as_written")
        )
        == 2
    )


def test_late_arrival_comparison_uses_scaled_shuffle(large_plans):
    assert count_plans_with_scaled_shuffle(large_plans("late_rows_skipped")) == 1


def test_late_arriving_members_shuffles_fact_once_and_writes_large_intake_years_directly(
    large_plans, streamed_years
):
    result_plan = large_plans("late_arriving_members")[-1]
    assert len(re.findall(r"\) Exchange\nInput .*fact_key#", result_plan)) == 1
    assert "ledger_intake" in streamed_years


def test_average_daily_balance_uses_scaled_shuffle(large_plans):
    assert count_plans_with_scaled_shuffle(large_plans("average_daily_balance")) == 1


@pytest.mark.parametrize(
    "key",
    ["id % 5000", "if(id % 10 = 0, 0, id % 5000)", "if(id % 10 = 0, NULL, id % 5000)"],
)
def test_lookup_task_size_stays_bounded_when_input_quadruples(
    shuffling_spark, monkeypatch, key
):
    rows_per_task = 10_000
    monkeypatch.setattr(spreading, "BYTES_PER_TASK", 8 * rows_per_task)
    lookup_df = shuffling_spark.range(4000).selectExpr("id AS key", "-id AS value")
    for num_tasks in (5, 20):
        df = shuffling_spark.range(
            0, num_tasks * rows_per_task, numPartitions=num_tasks
        ).selectExpr(f"{key} AS key")
        is_correct = expr("value <=> if(key < 4000, -key, NULL)")
        joined_df = lookup(df, lookup_df, "key").select(
            spark_partition_id().alias("task"), is_correct.alias("is_right")
        )
        task_sizes = joined_df.groupBy("task", "is_right").count().collect()
        assert all(row.is_right for row in task_sizes)
        assert sum(row["count"] for row in task_sizes) == num_tasks * rows_per_task
        assert max(row["count"] for row in task_sizes) < 2 * rows_per_task


def test_both_daily_runs_aggregate_with_scaled_shuffles_without_rebalancing_yearly_totals(
    large_plans,
):
    plans = large_plans("fact_account_incremental")
    assert (
        count_plans_with_scaled_shuffle(
            plans, r"hashpartitioning\(year#\d+, account_id"
        )
        == 2
    )
    yearly_total_plans = [plan for plan in plans if "max(reading#" in plan]
    assert yearly_total_plans and not any(
        "REBALANCE" in plan for plan in yearly_total_plans
    )


def test_repartitioned_flows_match_baseline_with_hot_key_and_out_of_range_dates(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(spreading, "BYTES_PER_TASK", 20_000)
    postings_df = shuffling_spark.range(0, 20_000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 0, id % 301) AS account_id",
        "date_add(DATE '2021-06-01', int(id % 1201)) AS transaction_date",
        "CAST(if(id % 7 = 0, NULL, id % 23 - 11) AS DECIMAL(18,2)) AS amount",
        "id % 3 = 0 AS at_atm",
    )
    period_args = ("day", date(2022, 1, 1), date(2023, 12, 31))
    hot_keys = HotKeys(postings_df, "account_id")
    repartitioned_df = aggregate_repartitioned_flows(
        postings_df, *period_args, hot_keys
    )
    assert postings_df.filter(hot_keys.is_hot(["account_id"])).count() >= 10_000
    assert (
        count_plans_with_scaled_shuffle(
            [plan_of(repartitioned_df)], r"hashpartitioning\(year"
        )
        == 1
    )
    assert_tables_equal(
        repartitioned_df.toArrow(),
        aggregate_period_flows(postings_df, *period_args).toArrow(),
    )


def test_legacy_loads_use_shuffled_hash_join_for_account_versions(large_plans):
    load_plans = [
        plan
        for plan in large_plans("fact_account_incremental_as_written")
        if count_plans_with_scaled_shuffle([plan])
    ]
    assert len(load_plans) == 2
    assert all(
        re.search(r"\) ShuffledHashJoin.*\nLeft keys \[1\]: \[account_id#", plan)
        for plan in load_plans
    )
