"""Load the monthly and daily account fact tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, isnotnull, lit, trunc, when

from ledgermart.functions.money import FLOWS
from ledgermart.operators.constraints import (
    OVERFLOW,
    REASON,
    constraint_violations,
    narrow_decimals,
)
from ledgermart.operators.joins import star_join
from ledgermart.operators.spreading import repartition_by_key
from ledgermart.plans.intake import Intake
from ledgermart.plans.loading import (
    KeyedRows,
    assign_keys_and_validate,
    split_large_year_partitions,
    last_key,
    load_with_surrogate_keys,
)
from ledgermart.plans.postings import with_atm_flag
from ledgermart.plans.snapshots import (
    GRAIN,
    aggregate_period_flows,
    overwrite_from_date,
    with_balance,
)
from ledgermart.plans.star import BY_YEAR, FACT_MONTHLY, MEMBER_KEYS, Warehouse
from ledgermart.session import run_concurrently
from ledgermart.sources.bank import Bank
from ledgermart.sources.scratch import Scratch
from ledgermart.sources.tables import rebalance_by_partition

# Assigning keys in date order also sorts the files by date, so date filters can skip most files.
KEY_ORDER = ["date_key", "account_key", "account_id"]


def member_keys(bank: Bank, warehouse: Warehouse) -> DataFrame:
    """Look up each source account's four dimension keys, with null for members that are not loaded.

    Lookups run once per account rather than once per fact row. A member with multiple versions
    resolves to its highest surrogate key, so the join never fans out.
    """
    accounts_df = star_join(
        bank.account,
        {
            "currency_id": warehouse.current_keys(warehouse.dim_currency),
            "employee_id": warehouse.current_keys(warehouse.dim_employee),
            "customer_id": warehouse.current_keys(warehouse.dim_customer),
        },
    )
    account_keys_df = warehouse.current_keys(warehouse.dim_account)
    return accounts_df.join(account_keys_df, "account_id", "left").select(
        "account_id", *MEMBER_KEYS
    )


def _with_reject_reason(df: DataFrame) -> DataFrame:
    return df.withColumn(REASON, constraint_violations(FACT_MONTHLY, MEMBER_KEYS))


def build_monthly_rows(bank: Bank, warehouse: Warehouse) -> DataFrame:
    """Build one row per account-month with postings, adding dimension keys and a reject reason if any is missing."""
    start_date = warehouse.calendar.first_day
    end_date = warehouse.calendar.last_day
    monthly_df = with_balance(
        narrow_decimals(
            aggregate_period_flows(with_atm_flag(bank), "month", start_date, end_date),
            FACT_MONTHLY,
        ),
        start_date,
    )
    return _with_reject_reason(
        monthly_df.join(member_keys(bank, warehouse), "account_id", "left")
    )


def load_monthly_fact(bank: Bank, warehouse: Warehouse) -> None:
    """Overwrite the monthly fact table with the output of :func:`build_monthly_rows`."""
    table = warehouse.fact_monthly
    load_with_surrogate_keys(
        table,
        build_monthly_rows(bank, warehouse),
        KEY_ORDER,
        warehouse.quarantine(table),
        warehouse.parents(),
    )


def append_daily_fact(
    bank: Bank, warehouse: Warehouse, restate_from: date | None = None
) -> None:
    """Append account-days that are not yet in the daily fact table under any version of the account.

    Running balances include late-arriving postings, but existing rows are not updated. Set
    ``restate_from`` to recompute everything from that date onward instead. Rows with a missing
    dimension member stay quarantined until it is loaded.

    Each run processes only account-years with new postings or with quarantined rows whose members have
    changed. No other year partitions are read from the fact table or rewritten in the quarantine.
    """
    table = warehouse.fact_daily
    quarantine = warehouse.quarantine(warehouse.fact_daily)
    watermark = quarantine.version.notes.get("reading", 0)
    with Scratch(warehouse.spark) as scratch:
        keys_df, intake = run_concurrently(
            warehouse.spark,
            lambda: scratch.freeze(member_keys(bank, warehouse)),
            lambda: Intake(
                bank, warehouse, scratch, start_over=restate_from is not None
            ),
        )
        scope = _Due()
        if intake.first_reading <= watermark:
            scope = _Due.years_of(
                intake.changed_since(watermark).union(
                    _find_stale_quarantine(quarantine.read(), keys_df)
                ),
                scratch,
            )
            if not scope.years:
                intake.store()
                return

        daily_df = _unloaded_days(warehouse, intake, scope, restate_from).join(
            keys_df, "account_id", "left"
        )
        if restate_from is not None and table.folders():
            daily_df = _fall_back_to_stored_keys(daily_df)
        parents = warehouse.parents()

        def write_facts() -> KeyedRows:
            keyed_rows = assign_keys_and_validate(
                table.spec,
                _with_reject_reason(daily_df),
                KEY_ORDER,
                scratch,
                last_key(table),
                parents,
            )
            if restate_from is None:
                table.append(
                    split_large_year_partitions(keyed_rows.accepted),
                    last_key=keyed_rows.last_key,
                )
            else:
                overwrite_from_date(
                    table,
                    restate_from,
                    keyed_rows.accepted,
                    last_key=keyed_rows.last_key,
                )
            return keyed_rows

        keyed_rows, _ = run_concurrently(warehouse.spark, write_facts, intake.store)
        # Write the quarantine last: it advances the watermark, so an interrupted run reprocesses the same years.
        quarantine_df = scope.outside(
            quarantine.read_parts(scope.has_year)
        ).unionByName(quarantine.spec.align(keyed_rows.rejected))
        quarantine.replace_parts(
            rebalance_by_partition(quarantine_df, quarantine.spec),
            scope.has_year,
            reading=intake.reading,
        )


@dataclass(frozen=True)
class _Due:
    """The account-years in scope for a run. Defaults to all of them."""

    account_years: DataFrame | None = None
    years: frozenset[str] | None = None

    @classmethod
    def years_of(cls, df: DataFrame, scratch: Scratch) -> "_Due":
        account_years_df = scratch.freeze(
            df.selectExpr("account_id", BY_YEAR).distinct()
        )
        return cls(
            account_years_df,
            frozenset(
                str(row.year)
                for row in account_years_df.select("year").distinct().collect()
            ),
        )

    def has_year(self, year: str) -> bool:
        return self.years is None or year in self.years

    def of_accounts(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.years is None
            else df.join(self.account_years, "account_id", "left_semi")
        )

    def inside(self, df: DataFrame) -> DataFrame:
        return df if self.years is None else self._join(df, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        return df.limit(0) if self.years is None else self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return (
            df.selectExpr("*", BY_YEAR)
            .join(self.account_years, ["account_id", "year"], how)
            .drop("year")
        )


def _find_stale_quarantine(quarantine_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return quarantined account-years whose reject reason no longer applies, dated at the start of the year."""
    previous_df = quarantine_df.select(
        "account_id",
        trunc("date_key", "year").alias("date_key"),
        col(REASON).alias("was"),
    )
    revalidated_df = _with_reject_reason(
        previous_df.distinct().join(keys_df, "account_id", "left")
    )
    return revalidated_df.filter(~equal_null("was", REASON)).select(GRAIN)


def _unloaded_days(
    warehouse: Warehouse, intake: Intake, scope: _Due, restate_from: date | None
) -> DataFrame:
    """Return the in-scope account-days to load, with flows, balances and, when restating, their existing keys.

    The daily flows, the accounts' totals for other years and the existing fact rows share one shuffle.
    """
    daily_df = scope.inside(intake.days(scope.has_year))
    fact = warehouse.fact_daily
    if intake.reading == intake.first_reading and not fact.folders():
        return with_balance(
            repartition_by_key(daily_df, "account_id"), warehouse.calendar.first_day
        )

    other_years_df = scope.outside(scope.of_accounts(intake.earlier_totals())).drop(
        "reading"
    )
    is_retained = lit(True) if restate_from is None else col("date_key") < restate_from
    stored_keys = {
        f"stored_{key}": col(key) for key in MEMBER_KEYS if restate_from is not None
    }
    existing_df = (
        fact.read_parts(scope.has_year)
        .join(
            scope.of_accounts(warehouse.key_map(warehouse.dim_account)), "account_key"
        )
        .withColumns({"stays": is_retained, **stored_keys})
        .select(*GRAIN, "stays", *stored_keys)
    )
    combined_df = daily_df.unionByName(
        other_years_df, allowMissingColumns=True
    ).unionByName(existing_df, allowMissingColumns=True)
    merged_df = (
        repartition_by_key(combined_df, "account_id")
        .groupBy(GRAIN)
        .agg(
            *(F.sum(name).alias(name) for name in ("net", *FLOWS)),
            *(F.max(name).alias(name) for name in ("stays", *stored_keys)),
            when(count(OVERFLOW) > 0, "a day's flows exceed their digits").alias(
                OVERFLOW
            ),
        )
    )
    balances_df = with_balance(
        narrow_decimals(merged_df, fact.spec), warehouse.calendar.first_day
    )
    return balances_df.filter("inflow_count IS NOT NULL AND stays IS NOT TRUE").drop(
        "stays"
    )


def _fall_back_to_stored_keys(daily_df: DataFrame) -> DataFrame:
    """Reuse a restated row's stored dimension keys if the key lookup fails, e.g. for a purged account."""
    needs_fallback = (
        isnotnull("stored_account_key")
        & constraint_violations(FACT_MONTHLY, MEMBER_KEYS).isNotNull()
    )
    resolved_keys = {
        key: when(needs_fallback, col(f"stored_{key}")).otherwise(col(key))
        for key in MEMBER_KEYS
    }
    return daily_df.withColumns(resolved_keys)
