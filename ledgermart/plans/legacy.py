"""The incremental fact load under legacy rules, for parity checks during a migration.

These rules give incorrect results on normal data, and are retained to reproduce legacy output:

* the grain is account, day, handling employee, amount and channel;
* duplicate postings at that grain count once in the balance, though all count in the flows;
* the balance resets to zero in every run;
* postings without a known location, location type or dimension member are silently dropped;
* rows fan out to every version of an account, and the duplicates are summed into the balance.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    reduce,
    when,
)

from ledgermart.functions.dates import CALENDAR, Calendar, wall_clock
from ledgermart.functions.money import FLOWS, is_inflow, is_outflow
from ledgermart.functions.texts import Collation, exactly
from ledgermart.operators.constraints import narrow_decimals
from ledgermart.operators.joins import fits_broadcast, lookup, star_join
from ledgermart.operators.sequences import cumulative_window
from ledgermart.operators.spreading import (
    partition_count_override,
    repartition_by_key,
    estimate_partitions,
)
from ledgermart.plans.dimensions import loadable_ids
from ledgermart.plans.loading import (
    assign_keys_and_validate,
    split_large_year_partitions,
    last_key,
)
from ledgermart.plans.postings import ATM, with_channel
from ledgermart.plans.snapshots import GRAIN
from ledgermart.plans.star import (
    DIM_ACCOUNT,
    DIM_CURRENCY,
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    Warehouse,
    get_business_key,
)
from ledgermart.session import run_concurrently
from ledgermart.sources.bank import Bank
from ledgermart.sources.scratch import Scratch
from ledgermart.sources.tables import Table

KEY_ORDER = ["date_key", "account_key", "employee_key", *FLOWS]


def _with_flows(groups: DataFrame, collation: Collation) -> DataFrame:
    """Add the flow measures. Each group has ``count`` postings of one amount, so no aggregation is needed."""
    flow_conditions = {
        "inflow": is_inflow(),
        "outflow": is_outflow(),
        "atm_outflow": is_outflow() & (col("channel") == collation(lit(ATM))),
    }
    measures = {}
    for name, condition in flow_conditions.items():
        measures[f"{name}_count"] = when(condition, col("count")).otherwise(0)
        measures[f"{name}_amount"] = when(
            condition, col("amount") * col("count")
        ).otherwise(0)
    return groups.withColumns(measures).drop("amount", "channel", "count")


def append_legacy_fact(
    bank: Bank, warehouse: Warehouse, table: Table, collation: Collation = exactly
) -> None:
    """Append rows for every account key and day not yet in ``table``.

    Days already loaded for every version of their account are filtered out of the ledger first, so
    history passes through one join and never fans out. Non-skewed accounts are then aggregated,
    keyed and given balances in a single shuffle, whose partition count scales with the ledger.
    Hot accounts are too large for that: their versions and balances are computed per day, then
    joined back to the detail rows. ``collation`` is used to compare channels.
    """

    def aggregate_postings(postings: DataFrame) -> DataFrame:
        return postings.groupBy(
            *GRAIN, "employee_key", "amount", collation(col("channel")).alias("channel")
        ).count()

    with Scratch(warehouse.spark) as scratch:
        versions, is_hot_key = run_concurrently(
            warehouse.spark,
            lambda: scratch.freeze(_versions(bank, warehouse, table)),
            lambda: bank.ledger_keys.is_hot(["account_id"]),
        )
        get_postings = partial(
            _usable_postings,
            bank,
            warehouse,
            _fully_loaded_days(versions) if table.folders() else None,
        )
        repartitioned = repartition_by_key(get_postings(~is_hot_key), "account_id")
        non_skewed = _expand_to_missing_versions(
            aggregate_postings(repartitioned),
            _with_hash_join_hint(versions, partition_count_override(repartitioned)),
        )

        skewed = scratch.freeze(aggregate_postings(get_postings(is_hot_key)))
        skewed_balances = _expand_to_missing_versions(
            skewed.groupBy(GRAIN).agg(F.sum("amount").alias("amount")),
            versions.filter(is_hot_key),
        )
        skewed = lookup(
            skewed, scratch.freeze(skewed_balances.drop("amount")), GRAIN, "inner"
        )

        facts = _with_flows(non_skewed.unionByName(skewed), collation)
        keyed = assign_keys_and_validate(
            table.spec, facts, KEY_ORDER, scratch, last_key(table), warehouse.parents()
        )
        table.append(
            split_large_year_partitions(keyed.accepted), last_key=keyed.last_key
        )


def _versions(bank: Bank, warehouse: Warehouse, table: Table) -> DataFrame:
    """Return each account key with its customer key, currency key and ``stored_days`` (bounded by the calendar)."""
    key_maps = {
        "currency_id": warehouse.key_map(warehouse.dim_currency),
        "customer_id": warehouse.key_map(warehouse.dim_customer),
    }
    accounts = star_join(bank.account, key_maps, "inner").select(
        "account_id", "customer_key", "currency_key"
    )
    stored_days = (
        table.read()
        .groupBy("account_key")
        .agg(collect_set("date_key").alias("stored_days"))
    )
    versions = (
        warehouse.key_map(warehouse.dim_account)
        .join(accounts, "account_id")
        .join(stored_days, "account_key", "left")
    )
    return versions.withColumn("stored_days", coalesce("stored_days", array()))


def _with_hash_join_hint(versions: DataFrame, num_partitions: int | None) -> DataFrame:
    """Hint a shuffle hash join on ``versions``, so that each task sorts only for the balance window.

    A hash table cannot spill, so versions too large for ``num_partitions`` still use a sort-merge join.
    """
    if (
        num_partitions
        and estimate_partitions(versions) <= num_partitions
        and not fits_broadcast(versions)
    ):
        return versions.hint("shuffle_hash")
    return versions


def _fully_loaded_days(versions: DataFrame) -> DataFrame:
    """Return the intersection of ``stored_days`` across all versions of each account."""
    day_sets = collect_set("stored_days")
    return versions.groupBy("account_id").agg(
        reduce(day_sets, day_sets[0], array_intersect).alias("stored_days")
    )


def _exclude_stored_days(df: DataFrame) -> DataFrame:
    return df.filter(~array_contains("stored_days", col("date_key"))).drop(
        "stored_days"
    )


def _usable_postings(
    bank: Bank, warehouse: Warehouse, complete: DataFrame | None, chosen: Column
) -> DataFrame:
    """Return postings matching ``chosen`` that have a ``channel`` and ``employee_key``, excluding ``complete`` days."""
    ledger = bank.ledger.filter(chosen).withColumnRenamed(
        "transaction_date", "date_key"
    )
    postings = ledger.filter(warehouse.calendar.covers("date_key"))
    if complete is not None:
        postings = _exclude_stored_days(
            lookup(
                postings,
                complete.filter(chosen),
                "account_id",
                "inner",
                bank.ledger_keys,
            )
        )
    employee_keys = warehouse.key_map(warehouse.dim_employee)
    return lookup(
        with_channel(bank, postings, "inner"),
        employee_keys,
        "employee_id",
        "inner",
        bank.ledger_keys,
    )


def _expand_to_missing_versions(amounts: DataFrame, versions: DataFrame) -> DataFrame:
    """Fan out each row to the versions missing its day, and compute the running ``balance`` over all copies."""
    balance = F.sum("amount").over(Window.partitionBy("account_id").orderBy("date_key"))
    return _exclude_stored_days(amounts.join(versions, "account_id")).withColumn(
        "balance", balance
    )


def legacy_balances(
    bank: Bank, first_run: datetime, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute the ``balance`` per account and day that two legacy runs, at ``first_run`` and now, would store.

    A day belongs to the first run if that run could use any of its postings. ``true_balance``
    is computed in the same pass, in which a day's unusable postings form one extra group. Nothing is
    written.
    """
    is_usable = col("usable") & calendar.covers("date_key")
    groups = (
        legacy_postings(bank)
        .withColumnRenamed("transaction_date", "date_key")
        .groupBy(
            *GRAIN,
            *(
                when(is_usable, col(name)).alias(name)
                for name in ("employee_id", "amount", "channel")
            ),
        )
        .agg(
            bool_or(is_usable & (col("posted_at") < wall_clock(first_run))).alias(
                "early"
            ),
            F.sum("amount").alias("true_net"),
        )
    )
    net = when(bool_or("early"), F.sum(when(col("early"), col("amount")))).otherwise(
        F.sum("amount")
    )
    run_no = when(bool_or("early"), 1).when(count("employee_id") > 0, 2)
    daily_totals = groups.groupBy(GRAIN).agg(
        run_no.alias("run_no"), net.alias("net"), F.sum("true_net").alias("true_net")
    )

    window = cumulative_window("account_id", "date_key")
    first_run_balance, second_run_balance = (
        F.sum(when(col("run_no") == run, col("net"))).over(window) for run in (1, 2)
    )
    balance = when(col("run_no") == 1, first_run_balance).otherwise(second_run_balance)
    return (
        daily_totals.withColumns(
            {"balance": balance, "true_balance": F.sum("true_net").over(window)}
        )
        .filter(isnotnull("run_no"))
        .join(legacy_accounts(bank).select("account_id"), "account_id")
        .select(*GRAIN, "balance", "true_balance")
    )


def legacy_postings(bank: Bank) -> DataFrame:
    """Return the ledger with ``channel`` and a ``usable`` flag: known location type and loadable employee."""
    typed_locations = lookup(
        bank.location, bank.location_type, "location_type_id", "left_semi"
    ).withColumn("typed", lit(True))
    employees = loadable_ids(bank, DIM_EMPLOYEE).withColumn("handled", lit(True))
    postings = with_channel(bank, bank.ledger, locations=typed_locations)
    flagged = lookup(postings, employees, "employee_id", profile=bank.ledger_keys)
    return flagged.withColumn("usable", isnotnull("typed") & isnotnull("handled")).drop(
        "typed", "handled"
    )


def legacy_accounts(bank: Bank) -> DataFrame:
    """Return the accounts eligible for the legacy fact. An account's own employee need not be loaded."""
    member_ids = {
        get_business_key(spec): loadable_ids(bank, spec)
        for spec in (DIM_CURRENCY, DIM_CUSTOMER, DIM_ACCOUNT)
    }
    return star_join(bank.account, member_ids, "left_semi")
