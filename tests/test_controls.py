"""Validate reports that predict load results against the tables the loads actually write."""

from datetime import date, datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day

from ledgermart.plans.dimensions import load_dimensions
from ledgermart.plans.facts import append_daily_fact
from ledgermart.plans.queries import warehouse_mixed_grain_as_written
from ledgermart.plans.star import Warehouse
from ledgermart.quality.lateness import compute_restatement_options
from ledgermart.quality.migration import flows_by_times_counted
from ledgermart.quality.reconciliation import summarize_drift_by_month
from ledgermart.sources.bank import Bank
from tests.support import sorted_rows
from tests.tiny_bank import LEDGER, posting, write_tiny_bank


def test_flows_weighted_by_times_counted_match_mixed_grain_fact(spark, awkward_source):
    def compute_totals(df, weight):
        sums = (
            F.sum(col(name) * weight) for name in ("inflow_amount", "outflow_amount")
        )
        return sorted_rows(df.groupBy(last_day("date_key"), "currency_id").agg(*sums))

    predicted_df = flows_by_times_counted(Bank(spark, awkward_source)).filter(
        "times_counted > 0"
    )
    stored_df = warehouse_mixed_grain_as_written(spark, awkward_source)
    assert (
        compute_totals(predicted_df, col("times_counted"))
        == compute_totals(stored_df, 1)
        != compute_totals(predicted_df, 1)
    )


def test_stale_accounts_after_restatement_match_prediction(spark, tmp_path):
    last_load_time = datetime(2023, 1, 1)
    late_postings = [
        posting(10, "2020-02-10", 5, posted=last_load_time),
        posting(10, "2020-01-01", 0, posted=last_load_time),
        posting(20, "1999-01-01", 5, posted=last_load_time),
    ]
    bank = Bank(
        spark, write_tiny_bank(tmp_path / "bank", ledger=LEDGER + late_postings)
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    load_dimensions(bank, warehouse)
    append_daily_fact(bank.as_of(last_load_time), warehouse)

    january = date(2020, 1, 1)
    march = date(2020, 3, 1)
    assert sorted_rows(compute_restatement_options(bank.ledger, last_load_time)) == [
        (january, 1, 2, 0),
        (march, 1, 2, 1),
    ]
    append_daily_fact(bank, warehouse, restate_from=march)
    assert sorted_rows(
        summarize_drift_by_month(warehouse, warehouse.fact_daily, bank.ledger)
    ) == [(january, 1, 2)]
