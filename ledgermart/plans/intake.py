"""Incremental ledger ingestion, tracking a watermark so that each run aggregates only new postings."""

import logging
from collections.abc import Callable
from dataclasses import asdict
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from ledgermart.functions.dates import period_end, wall_clock
from ledgermart.functions.money import sum_amount_if
from ledgermart.operators.constraints import narrow_decimals
from ledgermart.plans.loading import split_large_year_partitions
from ledgermart.plans.postings import with_atm_flag
from ledgermart.plans.snapshots import GRAIN, aggregate_repartitioned_flows
from ledgermart.plans.star import FACT_DAILY, LEDGER_INTAKE, Warehouse
from ledgermart.sources.bank import Bank
from ledgermart.sources.scratch import Scratch
from ledgermart.sources.tables import PartitionedRows, rebalance_by_partition

log = logging.getLogger(__name__)

_TOTALS = "totals"


def _is_totals(part: str) -> bool:
    return part == _TOTALS


class Intake:
    """The ledger aggregated into daily flows and yearly net totals per account.

    Each batch, numbered by ``reading``, appends the flows of its own postings, so a day with
    late-arriving postings has several rows. The yearly totals allow balances to be computed without
    scanning earlier days, and record which batch last updated them.

    The constructor reads the postings after the watermark, and :meth:`store` persists their flows.
    The count and sum of older postings are reconciled with the stored control totals. If the source
    history or the warehouse calendar has changed, the ledger is reloaded in full and this batch
    becomes the new ``first_reading``.
    """

    def __init__(
        self,
        bank: Bank,
        warehouse: Warehouse,
        scratch: Scratch,
        start_over: bool = False,
    ):
        self._table = warehouse.intake
        calendar = warehouse.calendar
        state = self._table.version.notes
        if start_over or state.get("calendar") != asdict(calendar):
            state = {}
        is_ingested = lit(False)
        if state.get("posted_through"):
            is_ingested = col("posted_at") <= wall_clock(
                datetime.fromisoformat(state["posted_through"])
            )
        control_totals = (
            count_if(is_ingested),
            sum_amount_if(is_ingested),
            F.count("*"),
            sum_amount_if(),
            F.max("posted_at"),
        )
        ingested_count, ingested_total, count, total, watermark = bank.ledger.agg(
            *control_totals
        ).first()

        self._continues = bool(state) and (ingested_count, ingested_total) == (
            state["count"],
            Decimal(state["total"]),
        )
        if state and not self._continues:
            log.warning(
                "postings up to %s have changed; reading the whole ledger again",
                state["posted_through"],
            )
        self._is_current = self._continues and count == ingested_count
        self.reading = (
            state["reading"] if self._is_current else self._table.version.number + 1
        )
        self.first_reading = state["first_reading"] if self._continues else self.reading
        self._notes = {
            "reading": self.reading,
            "first_reading": self.first_reading,
            "calendar": asdict(calendar),
            "posted_through": watermark and watermark.isoformat(),
            "count": count,
            "total": str(total),
        }

        self._new = LEDGER_INTAKE.empty(bank.spark)
        if not self._is_current:
            postings = (
                with_atm_flag(bank).filter(~is_ingested)
                if self._continues
                else with_atm_flag(bank)
            )
            flows = aggregate_repartitioned_flows(
                postings, "day", calendar.first_day, calendar.last_day, bank.ledger_keys
            )
            self._new = scratch.freeze(
                LEDGER_INTAKE.align(narrow_decimals(flows, FACT_DAILY))
            )

    def days(self, year_filter: Callable[[str], bool]) -> DataFrame:
        """Return the new daily flows, plus the stored flows for years matching ``year_filter``."""
        stored_flows = self._stored(
            lambda part: not _is_totals(part) and year_filter(part)
        )
        return self._new.unionByName(stored_flows).drop("reading")

    def earlier_totals(self) -> DataFrame:
        """Return each account's yearly ``net`` before this batch, dated at year end."""
        return self._stored(_is_totals).select(*GRAIN, "net", "reading")

    def changed_since(self, batch_id: int) -> DataFrame:
        """Return at least one date for each account and year with postings ingested after ``batch_id``."""
        return self._new.select(GRAIN).union(
            self.earlier_totals().filter(col("reading") > batch_id).select(GRAIN)
        )

    def store(self) -> None:
        if self._is_current:
            return
        net_changes = self._new.select(
            "account_id", period_end("date_key", "year"), "net", lit(self.reading)
        )
        by_year = self.earlier_totals().union(net_changes).groupBy(GRAIN)
        totals = by_year.agg(
            F.sum("net").alias("net"), F.max("reading").alias("reading")
        )
        daily_flows = split_large_year_partitions(self._new)
        rows = PartitionedRows(
            rebalance_by_partition(daily_flows.rest, LEDGER_INTAKE),
            {**daily_flows.apart, _TOTALS: totals},
        )
        self._table.replace_parts(
            rows, lambda part: _is_totals(part) or not self._continues, **self._notes
        )

    def _stored(self, partition_filter: Callable[[str], bool]) -> DataFrame:
        return self._table.read_parts(
            lambda part: self._continues and partition_filter(part)
        )
