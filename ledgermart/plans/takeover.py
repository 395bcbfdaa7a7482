"""Migration of a warehouse loaded by another system, preserving all its surrogate keys."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, when

from ledgermart.functions.dates import CALENDAR, Calendar
from ledgermart.operators.constraints import (
    REASON,
    find_violated_foreign_keys,
    enforce_constraints,
    add_reject_reason,
)
from ledgermart.operators.joins import star_join, union_all
from ledgermart.plans.dimensions import load_dimension
from ledgermart.plans.star import Warehouse
from ledgermart.session import run_concurrently
from ledgermart.sources.bank import STORED_DIMENSIONS, STORED_FACT, Bank
from ledgermart.sources.scratch import Scratch
from ledgermart.sources.tables import Table, TableSpec, rebalance_by_partition

LOADED = "loaded"

# A fact row that violates several foreign keys is reported under the first one in this order.
_PARENT_DIMENSIONS = ("account", "customer", "currency", "employee", "date")


def take_over(
    spark: SparkSession, source: str, location: str, calendar: Calendar = CALENDAR
) -> Warehouse:
    """Replace the warehouse at ``location`` with the ``stored_*`` tables of ``source`` and a new calendar.

    Rows that violate a constraint are quarantined, as are the facts that reference them. The source
    facts may be finer than daily grain, so they are loaded into the legacy fact table. A duplicate
    key fails the load of its entire table.
    """
    bank = Bank(spark, source).verify([*STORED_DIMENSIONS.values(), STORED_FACT])
    warehouse = Warehouse(spark, location, calendar)
    warehouse.create()
    *dimension_tasks, fact_task = (
        partial(_copy_stored_table, bank, warehouse, table, stored)
        for table, stored in _get_source_specs(warehouse).items()
    )
    run_concurrently(
        spark,
        partial(load_dimension, bank, warehouse, warehouse.dim_date),
        *dimension_tasks,
    )
    fact_task()
    return warehouse


def summarize_takeover(warehouse: Warehouse) -> DataFrame:
    """Return the written row count and the minimum and maximum key per source table and outcome."""
    outcome_dfs = (
        df.select(
            lit(stored.name).alias("table_name"),
            "outcome",
            col(table.spec.key[0]).alias("key"),
        )
        for table, stored in _get_source_specs(warehouse).items()
        for df in (
            table.read().withColumn("outcome", lit(LOADED)),
            _get_quarantine_table(warehouse, stored).read(),
        )
    )
    return (
        union_all(outcome_dfs)
        .groupBy("table_name", "outcome")
        .agg(
            count("*").alias("row_count"),
            F.min("key").alias("lowest_key"),
            F.max("key").alias("highest_key"),
        )
    )


def _get_source_specs(warehouse: Warehouse) -> dict[Table, TableSpec]:
    dimension_specs = {
        table: STORED_DIMENSIONS[table.spec.key[0]]
        for table in warehouse.member_dimensions
    }
    return {**dimension_specs, warehouse.fact_legacy: STORED_FACT}


def _get_quarantine_table(warehouse: Warehouse, stored: TableSpec) -> Table:
    columns = (
        f"{stored.schema.toDDL()}, outcome STRING NOT NULL, reason STRING NOT NULL"
    )
    return warehouse.table("quarantine", TableSpec(stored.name, columns))


def _copy_stored_table(
    bank: Bank, warehouse: Warehouse, table: Table, stored: TableSpec
) -> None:
    parents = warehouse.parents() if stored is STORED_FACT else {}
    with Scratch(warehouse.spark) as scratch:
        validated_df = scratch.freeze(
            _with_validation_outcome(bank.read(stored), table.spec, parents)
        )
        is_valid = col("outcome") == LOADED
        enforce_constraints(validated_df.filter(is_valid), table.spec, parents)
        _get_quarantine_table(warehouse, stored).replace(validated_df.filter(~is_valid))
        table.replace(rebalance_by_partition(validated_df.filter(is_valid), table.spec))


def _with_validation_outcome(
    df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]
) -> DataFrame:
    """Add each row's ``outcome`` and reject reason. Only parents with foreign key violations are joined."""
    violated_keys = find_violated_foreign_keys(df, parents) if parents else []
    parent_lookups = {
        key: parents[key].select(key, lit(True).alias(f"has_{key}"))
        for key in violated_keys
    }
    violates_not_null = expr(
        " OR ".join(
            f"{field.name} IS NULL" for field in spec.declared if not field.nullable
        )
    )
    outcome = when(violates_not_null, "null_value").when(isnotnull(REASON), "too_long")
    reason = when(isnotnull(REASON), col(REASON))
    for name in _PARENT_DIMENSIONS:
        if f"{name}_key" in violated_keys:
            outcome = outcome.when(isnull(f"has_{name}_key"), f"no_{name}")
            reason = reason.when(isnull(f"has_{name}_key"), f"{name}_key has no parent")
    flagged_df = star_join(add_reject_reason(df, spec), parent_lookups, profile=df)
    return flagged_df.select(
        *df.columns, outcome.otherwise(LOADED).alias("outcome"), reason.alias(REASON)
    )
