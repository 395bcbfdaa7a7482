"""Scheduler entry points for the initial and incremental loads, and post-load summaries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from ledgermart.functions.dates import CALENDAR, Calendar
from ledgermart.functions.texts import Collation, exactly
from ledgermart.operators.constraints import REASON
from ledgermart.operators.joins import star_join, union_all
from ledgermart.plans.dimensions import load_dimensions, merge_accounts
from ledgermart.plans.facts import append_daily_fact, load_monthly_fact
from ledgermart.plans.legacy import append_legacy_fact
from ledgermart.plans.star import Warehouse
from ledgermart.sources.bank import OPERATIONAL_TABLES, STORED_DIM_ACCOUNT, Bank


def load_initial(
    spark: SparkSession,
    source: str,
    location: str,
    calendar: Calendar = CALENDAR,
    take_over: bool = False,
) -> Warehouse:
    """Create the star schema at ``location`` and load its dimensions and the monthly fact.

    Existing data is overwritten, but only after the source schemas have been validated. With
    ``take_over``, accounts keep the surrogate keys and versions of the source's ``stored_dim_account``.
    """
    bank = Bank(spark, source).verify(
        [*OPERATIONAL_TABLES, STORED_DIM_ACCOUNT] if take_over else OPERATIONAL_TABLES
    )
    warehouse = Warehouse(spark, location, calendar)
    warehouse.create()
    if take_over:
        load_dimensions(bank, warehouse, bank.stored_dim_account)
        merge_accounts(bank, warehouse)
    else:
        load_dimensions(bank, warehouse)
    load_monthly_fact(bank, warehouse)
    return warehouse


def load_incremental(
    spark: SparkSession,
    source: str,
    location: str,
    restate_from: date | None = None,
    legacy: bool = False,
    collation: Collation = exactly,
) -> Warehouse:
    """Merge and commit the account dimension, then append the new account-days using its keys.

    Both steps are atomic and detect their own pending work, so rerunning the same call after a
    failure completes the load. The stored calendar is used. ``legacy`` applies the legacy rules to
    both steps and loads the legacy fact; ``collation`` then specifies how the legacy database
    compared strings.
    """
    if legacy and restate_from is not None:
        raise ValueError("the legacy load cannot restate")
    if not legacy and collation is not exactly:
        raise ValueError("only the legacy load can compare texts loosely")
    bank = Bank(spark, source).verify()
    warehouse = Warehouse(spark, location)
    if not warehouse.dim_date.folders():
        raise FileNotFoundError(
            f"no warehouse at {location}; run the initial load first"
        )
    merge_accounts(bank, warehouse, legacy, collation)
    if legacy:
        append_legacy_fact(bank, warehouse, warehouse.fact_legacy, collation)
    else:
        append_daily_fact(bank, warehouse, restate_from)
    return warehouse


def summarize_quarantine(warehouse: Warehouse) -> DataFrame:
    """Count the rows quarantined by the latest load of each table, by reject reason."""
    reason_dfs = (
        table.read().select(lit(table.spec.name).alias("table_name"), REASON)
        for table in warehouse.quarantines()
    )
    return (
        union_all(reason_dfs)
        .groupBy("table_name", REASON)
        .agg(count("*").alias("row_count"))
    )


def summarize_table_counts(warehouse: Warehouse) -> DataFrame:
    """Count rows, distinct keys and used rows for the five dimensions and the monthly fact.

    A dimension row is used if a fact references it. A fact row is used if all five of its foreign keys resolve.
    """
    fact_table = warehouse.fact_monthly
    parents = warehouse.parents()
    facts = fact_table.read()

    def tag_keys(
        df: DataFrame, table_name: str, key: str, stored: bool, used: bool
    ) -> DataFrame:
        key_expr = f"unix_date({key})" if key == "date_key" else key
        return df.selectExpr(
            f"'{table_name}' AS table_name",
            f"bigint({key_expr}) AS key",
            f"{stored} AS stored",
            f"{used} AS used",
        )

    valid_facts = star_join(
        facts, {key: df.select(key) for key, df in parents.items()}, "left_semi"
    )
    tagged_dfs = []
    for table in (*warehouse.dimensions, fact_table):
        name, key = table.spec.name, table.spec.key[0]
        tagged_dfs += [
            tag_keys(table.read(), name, key, stored=True, used=False),
            tag_keys(
                valid_facts if table is fact_table else facts,
                name,
                key,
                stored=False,
                used=True,
            ),
            # Add a placeholder row so that empty tables still appear in the summary.
            tag_keys(
                warehouse.spark.range(1, numPartitions=1),
                name,
                "id",
                stored=False,
                used=False,
            ),
        ]
    counts_by_key = (
        union_all(tagged_dfs)
        .groupBy("table_name", "key")
        .agg(count_if("stored").alias("rows"), bool_or("used").alias("used"))
    )
    return counts_by_key.groupBy("table_name").agg(
        F.sum("rows").alias("row_count"),
        count_if(col("rows") > 0).alias("key_count"),
        F.sum(when(col("used"), col("rows")).otherwise(0)).alias("used_count"),
    )
