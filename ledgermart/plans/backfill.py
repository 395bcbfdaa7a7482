"""Resumable backfill of the monthly fact table, one year at a time."""

from collections.abc import Callable
from dataclasses import replace

from ledgermart.operators.constraints import enforce_constraints
from ledgermart.plans.dimensions import load_dimensions
from ledgermart.plans.facts import KEY_ORDER, build_monthly_rows
from ledgermart.plans.loading import load_with_surrogate_keys
from ledgermart.plans.star import FACT_MONTHLY, Warehouse
from ledgermart.sources.bank import Bank
from ledgermart.sources.files import Location


class Backfill:
    """A resumable load of the dimensions and the monthly fact table, identified by ``name``.

    Late-arriving postings scatter each year across the whole ledger, so reading it year by year would
    require a full scan per year. Instead, it is aggregated once into the same rows an uninterrupted
    load would produce. These are validated and staged by year, and each year is published separately.
    A marker file records each completed step so that a restart can skip it.
    """

    def __init__(self, bank: Bank, warehouse: Warehouse, name: str = "backfill"):
        self.bank = bank
        self.warehouse = warehouse
        self._months = warehouse.table(
            f"control/{name}", replace(FACT_MONTHLY, name="account_months")
        )
        self._finished = Location(
            warehouse.spark, f"{warehouse.location}/control/{name}/finished"
        )

    def run(self) -> None:
        """Run the remaining steps, oldest year first, then validate the fact table."""
        self.prepare()
        for year in self.pending_years():
            self.write_year(year)
            self.record_year(year)
        self._once("checks", self._check)

    def prepare(self) -> None:
        """Load the dimensions and stage the monthly aggregates, skipping steps that already completed."""
        self._once("dimensions", self._load_dimensions)
        self._once("months", self._reduce_ledger)

    def pending_years(self) -> list[int]:
        return sorted(
            int(year) for year in self._months.parts() - set(self._finished.names())
        )

    def write_year(self, year: int) -> None:
        """Publish one year's partition, overwriting any output from an interrupted attempt."""

        def matches_year(partition: str) -> bool:
            return int(partition) == year

        self.warehouse.fact_monthly.replace_parts(
            self._months.read_parts(matches_year), matches_year
        )

    def record_year(self, year: int) -> None:
        self._finished.add_file(str(year), "")

    def _once(self, step: str, action: Callable[[], None]) -> None:
        if not (self._finished / step).exists():
            action()
            self._finished.add_file(step, "")

    def _load_dimensions(self) -> None:
        self.warehouse.create()
        load_dimensions(self.bank, self.warehouse)

    def _reduce_ledger(self) -> None:
        warehouse = self.warehouse
        quarantine = warehouse.quarantine(warehouse.fact_monthly)
        load_with_surrogate_keys(
            self._months,
            build_monthly_rows(self.bank, warehouse),
            KEY_ORDER,
            quarantine,
            warehouse.parents(),
        )

    def _check(self) -> None:
        fact = self.warehouse.fact_monthly
        enforce_constraints(fact.read(), fact.spec, self.warehouse.parents())
