"""Load the five dimensions and maintain the slowly changing account dimension."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, lit, trunc

from ledgermart.functions import dates
from ledgermart.functions.texts import Collation, exactly
from ledgermart.operators.constraints import (
    ConstraintError,
    accepted,
    enforce_constraints,
    rejected,
    add_reject_reason,
)
from ledgermart.operators.joins import lookup
from ledgermart.operators.scd import ScdSpec
from ledgermart.plans.loading import append_new_rows, load_with_surrogate_keys
from ledgermart.plans.postings import with_city
from ledgermart.plans.star import (
    DIM_ACCOUNT,
    DIM_CURRENCY,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_EMPLOYEE,
    Warehouse,
    get_business_key,
)
from ledgermart.session import run_concurrently
from ledgermart.sources.bank import (
    ACCOUNT,
    CURRENCY,
    CUSTOMER,
    EMPLOYEE,
    STORED_DIM_ACCOUNT,
    Bank,
)
from ledgermart.sources.scratch import Scratch
from ledgermart.sources.tables import Table, TableSpec, rebalance_by_partition

ACCOUNT_VERSIONS = ScdSpec(
    "account_key", "account_id", ("account_number",), ("allowed_overdraft",)
)

ACCOUNT_KEY_MAP = TableSpec(
    "account_key_map",
    """account_key BIGINT NOT NULL, account_id BIGINT NOT NULL, allowed_overdraft DECIMAL(10,3),
    version_no INT NOT NULL, kept_key BIGINT NOT NULL, is_kept BOOLEAN NOT NULL""",
    key=("account_key",),
)

_SOURCES = {
    DIM_CURRENCY: CURRENCY,
    DIM_EMPLOYEE: EMPLOYEE,
    DIM_CUSTOMER: CUSTOMER,
    DIM_ACCOUNT: ACCOUNT,
}
_WITH_CITY = (DIM_EMPLOYEE, DIM_CUSTOMER)


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one ``date_key`` per day from ``start_date`` to ``end_date``, inclusive."""
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.select(
        date_add(lit(start_date), col("id").cast("int")).alias("date_key")
    )


def build_date_dimension(spine_df: DataFrame) -> DataFrame:
    """Build the date dimension's 28 columns for each ``date_key``. ``is_holiday`` is always false."""
    derived_cols = {
        name: build_expr("date_key")
        for name, build_expr in dates.DATE_ATTRIBUTES.items()
        if name in DIM_DATE.schema.names
    }
    for unit in dates.MONTHS_PER_UNIT:
        derived_cols[f"first_day_of_{unit}"] = dates.period_start("date_key", unit)
        derived_cols[f"last_day_of_{unit}"] = dates.period_end("date_key", unit)
    for unit in ("month", "year"):
        derived_cols[f"first_day_of_next_{unit}"] = date_add(
            derived_cols[f"last_day_of_{unit}"], 1
        )
    return DIM_DATE.align(
        spine_df.withColumns({**derived_cols, "is_holiday": lit(False)})
    )


def validate_members(bank: Bank, spec: TableSpec) -> DataFrame:
    """Read a dimension's source rows and add a reject reason to those that violate its spec."""
    source_df = bank.read(_SOURCES[spec])
    return add_reject_reason(
        (
            with_city(bank, source_df)
            if spec in _WITH_CITY
            else source_df.select(spec.schema.names[1:])
        ),
        spec,
    )


def loadable_members(bank: Bank, spec: TableSpec) -> DataFrame:
    """Return the dimension's source rows that pass validation."""
    return accepted(validate_members(bank, spec))


def loadable_ids(bank: Bank, spec: TableSpec) -> DataFrame:
    """Return the business keys of :func:`loadable_members`.

    Spark estimates an inner join's size as the product of its inputs. Checking the city with a semi
    join keeps the estimate accurate, so a small set of keys can still be broadcast.
    """
    members_df = accepted(add_reject_reason(bank.read(_SOURCES[spec]), spec))
    if spec in _WITH_CITY:
        members_df = lookup(
            members_df,
            accepted(add_reject_reason(bank.city, spec)),
            "city_id",
            "left_semi",
        )
    return members_df.select(get_business_key(spec))


def load_dimension(bank: Bank, warehouse: Warehouse, table: Table) -> None:
    """Overwrite one dimension. Surrogate keys follow business key order, so reloads are deterministic."""
    if table is warehouse.dim_date:
        calendar = warehouse.calendar
        dates_df = build_date_dimension(
            build_date_spine(warehouse.spark, calendar.first_day, calendar.last_day)
        )
        enforce_constraints(dates_df, table.spec)
        table.replace(dates_df)
    else:
        members_df = validate_members(bank, table.spec)
        load_with_surrogate_keys(
            table,
            members_df,
            [get_business_key(table.spec)],
            warehouse.quarantine(table),
            ids_are_unique=True,
        )


def load_dimensions(
    bank: Bank, warehouse: Warehouse, account_versions_df: DataFrame | None = None
) -> None:
    """Overwrite all five dimensions concurrently.

    Pass ``account_versions_df`` to import an existing account dimension with its surrogate keys
    instead of building one from the source.
    """
    loaders = {
        table: partial(load_dimension, bank, warehouse, table)
        for table in warehouse.dimensions
    }
    if account_versions_df is not None:
        loaders[warehouse.dim_account] = partial(
            warehouse.dim_account.replace, account_versions_df
        )
    run_concurrently(warehouse.spark, *loaders.values())


def merge_accounts(
    bank: Bank,
    warehouse: Warehouse,
    legacy: bool = False,
    collation: Collation = exactly,
) -> None:
    """Insert new accounts and apply changes to account numbers (type 1) and overdraft limits (type 2).

    All steps read one materialized source snapshot, and the dimension is replaced atomically at the end.
    The merge is idempotent unless ``legacy`` is set. ``collation`` is used to compare account numbers.
    """
    table = warehouse.dim_account
    with Scratch(warehouse.spark) as scratch:
        snapshot_df = scratch.freeze(validate_members(bank, DIM_ACCOUNT))
        enforce_constraints(snapshot_df, ACCOUNT)
        scd_spec = replace(ACCOUNT_VERSIONS, legacy=legacy, collation=collation)
        merged_df = scd_spec.merge(table.read(), accepted(snapshot_df), scratch)
        enforce_constraints(merged_df, STORED_DIM_ACCOUNT)
        run_concurrently(
            warehouse.spark,
            lambda: table.replace(merged_df),
            lambda: warehouse.quarantine(table).replace(rejected(snapshot_df)),
        )


def add_new_members(bank: Bank, warehouse: Warehouse, table: Table) -> None:
    """Append new members to a dimension and quarantine the invalid ones. Existing rows are unchanged."""
    business_key = get_business_key(table.spec)
    source_df = validate_members(bank, table.spec)
    existing_keys_df = table.read().select(business_key).distinct()
    warehouse.quarantine(table).replace(
        rejected(source_df).join(existing_keys_df, business_key, "left_anti")
    )
    append_new_rows(table, accepted(source_df), [business_key])


def compact_accounts(warehouse: Warehouse) -> DataFrame:
    """Remove redundant account versions, remap their facts to the surviving keys, and return the key map.

    The map retains keys removed by earlier compactions and resolves each to its current surviving key.
    Only year partitions containing a remapped key are rewritten. Versions are deleted last, so an
    interrupted job never leaves orphaned fact rows.
    """
    key_map = warehouse.table("control", ACCOUNT_KEY_MAP)
    with Scratch(warehouse.spark) as scratch:
        runs_df = ACCOUNT_VERSIONS.compaction(warehouse.dim_account.read(), scratch)
        runs_df = scratch.freeze(
            runs_df.withColumn("is_kept", col("account_key") == col("kept_key"))
        )
        previously_removed_df = (
            key_map.read().join(runs_df, "account_key", "left_anti").drop("version_no")
        )
        current_map_df = runs_df.select(
            col("account_key").alias("via"), "kept_key", "version_no"
        )
        resolved_df = lookup(
            previously_removed_df.withColumnRenamed("kept_key", "via"),
            current_map_df,
            "via",
            "inner",
        )
        key_map.replace(
            ACCOUNT_KEY_MAP.align(runs_df).union(ACCOUNT_KEY_MAP.align(resolved_df))
        )

        remap_df = runs_df.filter("NOT is_kept").select("account_key", "kept_key")
        if not remap_df.isEmpty():
            for fact in filter(Table.folders, warehouse.facts):
                _remap_fact_keys(fact, scratch.freeze(remap_df))
            warehouse.dim_account.replace(runs_df.filter("is_kept"))
    return key_map.read()


def _remap_fact_keys(fact: Table, remap_df: DataFrame) -> None:
    """Replace stale account keys with their ``kept_key``, and raise if any remain in the published table."""

    def find_stale_keys() -> DataFrame:
        key_counts_df = (
            fact.read()
            .groupBy("account_key", trunc("date_key", "year").alias("date_key"))
            .count()
        )
        return key_counts_df.join(remap_df, "account_key", "left_semi")

    if years := fact.parts_of(find_stale_keys()):
        joined_df = lookup(fact.read_parts(years.__contains__), remap_df, "account_key")
        remapped_df = joined_df.withColumn(
            "account_key", coalesce("kept_key", "account_key")
        )
        fact.replace_parts(
            rebalance_by_partition(remapped_df, fact.spec),
            years.__contains__,
            **fact.version.notes,
        )
        if stale_count := find_stale_keys().agg(F.sum("count")).first()[0]:
            raise ConstraintError(
                fact.spec.name, {"account_key would lose its parent": stale_count}
            )
