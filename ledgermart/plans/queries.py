"""Self-contained runs of the loads.

Each function takes a session and the source location, runs its load into a new working folder on
shared storage, and returns the stored result. Use them to dry-run a load on real data without
touching the production warehouse.
"""

from datetime import date, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    equal_null,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from ledgermart.functions.dates import CALENDAR
from ledgermart.functions.money import FLOWS, roll_up, total
from ledgermart.operators.joins import lookup
from ledgermart.operators.spreading import partition_count_override
from ledgermart.plans import history
from ledgermart.plans.backfill import Backfill
from ledgermart.plans.deliveries import AccountDeliveries
from ledgermart.plans.dimensions import (
    ACCOUNT_VERSIONS,
    add_new_members,
    compact_accounts,
    load_dimension,
    load_dimensions,
    loadable_members,
    merge_accounts,
)
from ledgermart.plans.facts import append_daily_fact, load_monthly_fact
from ledgermart.plans.legacy import append_legacy_fact
from ledgermart.plans.loading import append_new_rows, last_key
from ledgermart.plans.postings import with_atm_flag
from ledgermart.plans.snapshots import (
    DAILY_SNAPSHOT,
    GRAIN,
    IncrementalSnapshot,
    restate_daily_snapshot,
)
from ledgermart.plans.star import DIM_ACCOUNT, Warehouse
from ledgermart.plans.takeover import take_over, summarize_takeover
from ledgermart.plans.waiting_room import KeyedPostings
from ledgermart.plans.warehouse import (
    summarize_table_counts,
    load_incremental,
    load_initial,
    summarize_quarantine,
)
from ledgermart.session import run_concurrently
from ledgermart.sources.bank import (
    ACCOUNT,
    CITY,
    CURRENCY,
    CUSTOMER,
    EMPLOYEE,
    STORED_DIMENSIONS,
    STORED_FACT,
    Bank,
)
from ledgermart.sources.scratch import Scratch, create_working_folder
from ledgermart.sources.tables import Table, TableSpec, rebalance_by_partition

# For loads that run twice, the first run reads the ledger as of this timestamp.
FIRST_RUN = datetime(2024, 6, 14, 12)

ACCOUNT_DAY_KEYS = TableSpec(
    "account_day_keys",
    "account_id BIGINT, transaction_date DATE, load_no INT, surrogate_key BIGINT",
    key=("surrogate_key",),
)

# The last join's tasks also compute the distinct counts, so ``spread`` sets their parallelism.
FLOWS_BY_YEAR_AND_REGION = """
    WITH days AS (
        SELECT /*+ REPARTITION({spread}) */ year, currency_id, customer.region, account_key, employee_id,
            inflow_amount, outflow_amount, atm_outflow_amount
        FROM {prefix}fact.fact_account_daily
        JOIN {prefix}dimension.dim_date USING (date_key)
        JOIN {prefix}dimension.dim_currency USING (currency_key)
        JOIN {prefix}dimension.dim_employee USING (employee_key)
        JOIN {prefix}dimension.dim_customer AS customer USING (customer_key)
    )
    SELECT year, currency_id, region, count(*) AS row_count,
        count(DISTINCT account_id) AS account_count, count(DISTINCT account_key) AS version_count,
        count(DISTINCT account_number) AS number_count, count(DISTINCT employee_id) AS employee_count,
        sum(inflow_amount) AS inflow_amount, sum(outflow_amount) AS outflow_amount,
        sum(atm_outflow_amount) AS atm_outflow_amount
    FROM days
    JOIN {prefix}dimension.dim_account USING (account_key)
    GROUP BY ALL
"""

_MEMBER_IDS = ("customer_id", "currency_id", "employee_id")
_FACT_COLUMNS_BY_ID = (*GRAIN, *_MEMBER_IDS, "balance", *FLOWS)
_VERSION_COLUMNS = (
    "account_key",
    "account_id",
    "version_no",
    "account_number",
    "allowed_overdraft",
)


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_working_folder(spark))


def _create_warehouse_with_dimensions(
    bank: Bank, account_versions: DataFrame | None = None
) -> Warehouse:
    warehouse = _create_warehouse(bank.spark)
    load_dimensions(bank.verify(), warehouse, account_versions)
    return warehouse


def _create_warehouse_with_stored_accounts(bank: Bank) -> Warehouse:
    warehouse = _create_warehouse(bank.spark)
    warehouse.dim_account.replace(bank.stored_dim_account)
    return warehouse


def _run_no(last_key_of_first_run: int) -> Column:
    return (
        when(col("fact_key") <= last_key_of_first_run, 1).otherwise(2).alias("run_no")
    )


def _with_account_versions(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    versions = ACCOUNT_VERSIONS.with_version_numbers(
        warehouse.key_map(warehouse.dim_account)
    )
    return lookup(facts, versions, "account_key", "inner")


def dim_currency(spark: SparkSession, source: str) -> DataFrame:
    """Load the currency dimension, quarantining rows whose strings exceed their column length."""
    warehouse = _create_warehouse(spark)
    load_dimension(
        Bank(spark, source).verify([CURRENCY]), warehouse, warehouse.dim_currency
    )
    return warehouse.dim_currency.read()


def dim_employee(spark: SparkSession, source: str) -> DataFrame:
    """Load the employee dimension with denormalized city attributes."""
    warehouse = _create_warehouse(spark)
    load_dimension(
        Bank(spark, source).verify([EMPLOYEE, CITY]), warehouse, warehouse.dim_employee
    )
    return warehouse.dim_employee.read()


def dim_customer(spark: SparkSession, source: str) -> DataFrame:
    """Load the customer dimension with denormalized city attributes."""
    warehouse = _create_warehouse(spark)
    load_dimension(
        Bank(spark, source).verify([CUSTOMER, CITY]), warehouse, warehouse.dim_customer
    )
    return warehouse.dim_customer.read()


def dim_account(spark: SparkSession, source: str) -> DataFrame:
    """Run the initial load of the account dimension, with one version per account."""
    warehouse = _create_warehouse(spark)
    load_dimension(
        Bank(spark, source).verify([ACCOUNT]), warehouse, warehouse.dim_account
    )
    return warehouse.dim_account.read()


def join_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Load the date dimension and join daily counts of postings and active accounts, to detect gaps."""
    bank = Bank(spark, source)
    warehouse = _create_warehouse(spark)
    load_dimension(bank, warehouse, warehouse.dim_date)
    activity = bank.ledger.groupBy(col("transaction_date").alias("date_key")).agg(
        count("*").alias("row_count"),
        count_distinct("account_id").alias("account_count"),
    )
    return (
        warehouse.dim_date.read()
        .join(activity, "date_key", "left")
        .fillna(0, ["row_count", "account_count"])
    )


def dim_account_incremental(spark: SparkSession, source: str) -> DataFrame:
    """Merge the current accounts into a copy of the stored dimension, and report each row's merge status."""
    bank = Bank(spark, source).verify([ACCOUNT])
    warehouse = _create_warehouse_with_stored_accounts(bank)
    merge_accounts(bank, warehouse)
    before = bank.stored_dim_account.select(
        "account_key", struct("account_number").alias("before")
    )
    status = (
        when(isnull("before") & (col("version_no") == 1), "new_member")
        .when(isnull("before"), "new_version")
        .when(equal_null("account_number", "before.account_number"), "kept")
        .otherwise("renumbered")
    )
    after = ACCOUNT_VERSIONS.with_version_numbers(warehouse.dim_account.read())
    return after.join(before, "account_key", "left").select(
        *_VERSION_COLUMNS, status.alias("row_status")
    )


def dim_account_incremental_as_written(spark: SparkSession, source: str) -> DataFrame:
    """Run the account merge twice under legacy rules, which are not idempotent and add versions on every run."""
    bank = Bank(spark, source).verify([ACCOUNT])
    warehouse = _create_warehouse_with_stored_accounts(bank)
    added_in_run = lit(0)
    for _ in range(2):
        added_in_run += (col("account_key") > last_key(warehouse.dim_account)).cast(
            "int"
        )
        merge_accounts(bank, warehouse, legacy=True)
    versions = ACCOUNT_VERSIONS.with_version_numbers(warehouse.dim_account.read())
    return versions.select(*_VERSION_COLUMNS, added_in_run.alias("added_in_run"))


def scd_new_members(spark: SparkSession, source: str) -> DataFrame:
    """Preview the new accounts that a merge would insert into the stored dimension."""
    bank = Bank(spark, source)
    return ACCOUNT_VERSIONS.new_members(
        bank.stored_dim_account, loadable_members(bank, DIM_ACCOUNT)
    )


def scd1_overwrite(spark: SparkSession, source: str) -> DataFrame:
    """Preview SCD Type 1 updates: the stored versions with their current account numbers."""
    bank = Bank(spark, source)
    return ACCOUNT_VERSIONS.overwrite(
        bank.stored_dim_account, loadable_members(bank, DIM_ACCOUNT)
    )


def scd2_add_version(spark: SparkSession, source: str) -> DataFrame:
    """Preview SCD Type 2 inserts: the accounts whose changed overdraft limit would create a new version."""
    bank = Bank(spark, source)
    return ACCOUNT_VERSIONS.new_versions(
        bank.stored_dim_account, loadable_members(bank, DIM_ACCOUNT)
    )


def dim_account_compaction(spark: SparkSession, source: str) -> DataFrame:
    """Collapse consecutive versions with the same limit, and map every old key to its surviving key."""
    return compact_accounts(_create_warehouse_with_stored_accounts(Bank(spark, source)))


def dim_account_history_replay(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild the account dimension, with validity dates, from the backlog of dated extracts."""
    account_history = history.AccountHistory(spark, create_working_folder(spark))
    account_history.apply(Bank(spark, source).account_extract, batch=1)
    return account_history.versions.read().drop("last_seen")


def account_change_capture(spark: SparkSession, source: str) -> DataFrame:
    """Derive a CDC log of inserts, updates and deletes from successive full account extracts."""
    return history.build_change_log(Bank(spark, source).account_extract)


def fact_account_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Load the monthly fact: closing balance, inflows, outflows and ATM outflows per account."""
    warehouse = load_initial(spark, source, create_working_folder(spark))
    return warehouse.with_ids(warehouse.fact_monthly.read()).select(
        "fact_key", *_FACT_COLUMNS_BY_ID
    )


def fact_account_incremental(
    spark: SparkSession, source: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Load the daily fact in two runs; the second appends only the account-days still missing."""
    bank = Bank(spark, source)
    warehouse = _create_warehouse_with_dimensions(bank)
    append_daily_fact(bank.as_of(first_run), warehouse)
    run_no = _run_no(last_key(warehouse.fact_daily))
    append_daily_fact(bank, warehouse)
    return warehouse.with_ids(warehouse.fact_daily.read()).select(
        "fact_key", *_FACT_COLUMNS_BY_ID, run_no
    )


def fact_account_incremental_as_written(
    spark: SparkSession, source: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Load the fact in two runs under legacy rules: a finer grain and a balance that resets on each run."""
    bank = Bank(spark, source)
    warehouse = _create_warehouse_with_dimensions(bank)
    fact = warehouse.fact_legacy
    append_legacy_fact(bank.as_of(first_run), warehouse, fact)
    run_no = _run_no(last_key(fact))
    append_legacy_fact(bank, warehouse, fact)
    return warehouse.with_ids(fact.read()).select(*_FACT_COLUMNS_BY_ID, run_no)


def fact_daily_restate(
    spark: SparkSession,
    source: str,
    first_run: datetime = FIRST_RUN,
    restate_from: date = date(2024, 5, 15),
) -> DataFrame:
    """Build a daily snapshot, then recompute it from ``restate_from`` to include late-arriving postings."""
    bank = Bank(spark, source)
    table = Table(spark, create_working_folder(spark), DAILY_SNAPSHOT)
    restate_daily_snapshot(
        table, with_atm_flag(bank.as_of(first_run)), CALENDAR.first_day
    )
    restate_daily_snapshot(table, with_atm_flag(bank), restate_from)
    return table.read()


def fact_monthly_upsert(
    spark: SparkSession, source: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Build a monthly snapshot, upsert the postings since ``first_run``, and report each row's merge status."""
    bank = Bank(spark, source)
    snapshot = IncrementalSnapshot(spark, create_working_folder(spark), "month")
    snapshot.merge(with_atm_flag(bank.as_of(first_run)), batch=1)
    snapshot.merge(with_atm_flag(bank, bank.posted_since(first_run)), batch=2)
    status = (
        when(col("added_in") == 2, "inserted")
        .when(col("changed_in") == 2, "updated")
        .otherwise("kept")
    )
    return snapshot.read().select(*GRAIN, "balance", *FLOWS, status.alias("row_status"))


def fact_quarantine_retry(spark: SparkSession, source: str) -> DataFrame:
    """Look up account keys, quarantine unmatched postings, add new accounts and retry. Return totals per account."""
    bank = Bank(spark, source)
    warehouse = _create_warehouse_with_stored_accounts(bank)
    postings = KeyedPostings(spark, f"{warehouse.location}/fact")
    postings.load(bank.ledger, warehouse.dim_account.read(), batch=1)
    add_new_members(bank, warehouse, warehouse.dim_account)
    postings.retry(warehouse.dim_account.read())

    loaded = postings.target().withColumn(
        "outcome", when(col("retried"), "released").otherwise("loaded")
    )
    quarantined = postings.quarantine().withColumn("outcome", lit("waiting"))
    stored_key = when(col("outcome") == "loaded", col("account_key")).alias(
        "stored_key"
    )
    return (
        loaded.unionByName(quarantined)
        .groupBy("account_id", "outcome", stored_key)
        .agg(count("*").alias("row_count"), total("amount").alias("net_amount"))
    )


def surrogate_keys(
    spark: SparkSession, source: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Assign gapless surrogate keys to account-days in date order, continuing the sequence across loads."""
    bank = Bank(spark, source)
    key_table = Table(spark, create_working_folder(spark), ACCOUNT_DAY_KEYS)
    business_key = ["transaction_date", "account_id"]
    for load_no, ledger in enumerate(
        [bank.as_of(first_run).ledger, bank.ledger], start=1
    ):
        append_new_rows(
            key_table,
            ledger.select(business_key).distinct().withColumn("load_no", lit(load_no)),
            business_key,
        )
    return key_table.read()


def load_all_or_nothing(spark: SparkSession, source: str) -> DataFrame:
    """Attempt a full refresh from each account extract, and log which ones were accepted."""
    deliveries = AccountDeliveries(spark, create_working_folder(spark))
    deliveries.offer(Bank(spark, source).account_extract)
    return deliveries.offers.read()


def warehouse_initial_load(spark: SparkSession, source: str) -> DataFrame:
    """Run the initial load twice in the same location, and return each table's final row count."""
    location = create_working_folder(spark)
    load_initial(spark, source, location)
    return summarize_table_counts(load_initial(spark, source, location))


def warehouse_quarantine_report(spark: SparkSession, source: str) -> DataFrame:
    """Run the initial load and count the quarantined dimension members and account-months by reason."""
    return summarize_quarantine(
        load_initial(spark, source, create_working_folder(spark))
    )


def warehouse_incremental_load(
    spark: SparkSession, source: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Run the incremental load on a warehouse seeded with the stored accounts and an earlier daily fact."""
    bank = Bank(spark, source)
    warehouse = _create_warehouse_with_dimensions(bank, bank.stored_dim_account)
    append_daily_fact(bank.as_of(first_run), warehouse)
    run_no = _run_no(last_key(warehouse.fact_daily))
    load_incremental(spark, source, warehouse.location)
    facts = _with_account_versions(warehouse.fact_daily.read(), warehouse)
    return facts.select(*GRAIN, "version_no", run_no, "balance", *FLOWS)


def warehouse_incremental_load_as_written(
    spark: SparkSession, source: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Run the incremental load under legacy rules, which duplicate and reload facts for each account version."""
    bank = Bank(spark, source)
    warehouse = _create_warehouse_with_dimensions(bank, bank.stored_dim_account)
    fact = warehouse.fact_legacy
    append_legacy_fact(bank.as_of(first_run), warehouse, fact)
    run_no = _run_no(last_key(fact))
    load_incremental(spark, source, warehouse.location, legacy=True)
    facts = _with_account_versions(
        warehouse.with_ids(fact.read(), warehouse.dim_employee), warehouse
    )
    return facts.select(
        "account_id", "version_no", "date_key", "employee_id", run_no, "balance", *FLOWS
    )


def warehouse_mixed_grain_as_written(spark: SparkSession, source: str) -> DataFrame:
    """Append a legacy run to the monthly fact, reproducing the mixed-grain table of a legacy warehouse."""
    bank = Bank(spark, source)
    warehouse = _create_warehouse_with_dimensions(bank)
    fact = warehouse.fact_monthly
    load_monthly_fact(bank, warehouse)
    loaded_by = when(col("fact_key") <= last_key(fact), "initial").otherwise(
        "incremental"
    )
    append_legacy_fact(bank, warehouse, fact)
    return warehouse.with_ids(fact.read()).select(
        loaded_by.alias("loaded_by"), *_FACT_COLUMNS_BY_ID
    )


def warehouse_backfill_restart(spark: SparkSession, source: str) -> DataFrame:
    """Simulate a backfill that is interrupted halfway and restarted, and return its control totals."""
    bank = Bank(spark, source).verify()
    location = create_working_folder(spark)

    interrupted = Backfill(bank, Warehouse(spark, location))
    interrupted.prepare()
    years = interrupted.pending_years()
    for year in years:
        interrupted.write_year(year)
        if year == years[len(years) // 2]:
            break
        interrupted.record_year(year)

    warehouse = Warehouse(spark, location)
    Backfill(bank, warehouse).run()
    return (
        warehouse.with_ids(warehouse.fact_monthly.read(), warehouse.dim_currency)
        .groupBy("date_key", "currency_id")
        .agg(
            count("*").alias("row_count"),
            F.sum("balance").alias("balance"),
            *roll_up(*FLOWS),
        )
    )


def warehouse_sql_names(
    spark: SparkSession, source: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Register the tables in the catalog once, and run the same SQL report before and after the incremental load."""
    bank = Bank(spark, source)
    prefix = f"rehearsal_{uuid4().hex}_"
    warehouse = _create_warehouse_with_dimensions(bank, bank.stored_dim_account)
    append_daily_fact(bank.as_of(first_run), warehouse)
    warehouse.register(prefix)
    num_partitions = partition_count_override(warehouse.fact_daily.read())
    query = FLOWS_BY_YEAR_AND_REGION.format(
        prefix=prefix,
        spread=f"{num_partitions}, account_key" if num_partitions else "account_key",
    )

    def run_report(run_no: int) -> DataFrame:
        report = spark.sql(query)
        return Scratch(spark).freeze(
            report.select(lit(run_no).alias("reading_no"), "*")
        )

    try:
        before = run_report(1)
        load_incremental(spark, source, warehouse.location)
        return before.union(run_report(2))
    finally:
        for namespace in warehouse.namespaces:
            spark.sql(f"DROP NAMESPACE {prefix}{namespace} CASCADE")


def warehouse_takeover(spark: SparkSession, source: str) -> DataFrame:
    """Migrate the stored dimensions and fact, preserving their keys, and count the loaded and rejected rows."""
    return summarize_takeover(take_over(spark, source, create_working_folder(spark)))


def fact_rekey_after_compaction(spark: SparkSession, source: str) -> DataFrame:
    """Compact a copy of the stored accounts, rekey the facts to the surviving versions, and report which changed."""
    bank = Bank(spark, source)
    warehouse = _create_warehouse_with_stored_accounts(bank)
    fact = warehouse.fact_legacy
    fact.replace(rebalance_by_partition(bank.stored_fact, fact.spec))
    compact_accounts(warehouse)

    old_keys = bank.stored_fact.select("fact_key", col("account_key").alias("old_key"))
    rekeyed = lookup(fact.read(), warehouse.dim_account.read(), "account_key").join(
        old_keys, "fact_key"
    )
    status = (
        when(isnull("account_id"), "unknown")
        .when(expr("account_key = old_key"), "kept")
        .otherwise("moved")
    )
    return rekeyed.select(
        *STORED_FACT.schema.names,
        "account_id",
        "allowed_overdraft",
        status.alias("row_status"),
    )


def late_arriving_members(spark: SparkSession, source: str) -> DataFrame:
    """Load the daily fact against the stored dimensions, add late-arriving members, and retry the quarantined days."""
    bank = Bank(spark, source).verify()
    warehouse = _create_warehouse(spark)
    tables = (warehouse.dim_customer, warehouse.dim_currency, warehouse.dim_employee)
    dimensions = {table.spec.key[0]: table for table in tables}
    run_concurrently(
        spark,
        *(
            partial(table.replace, bank.read(STORED_DIMENSIONS[key]))
            for key, table in dimensions.items()
        ),
        *(
            partial(load_dimension, bank, warehouse, table)
            for table in (warehouse.dim_date, warehouse.dim_account)
        ),
    )
    fact = warehouse.fact_daily
    append_daily_fact(bank, warehouse)
    outcome = when(isnull("fact_key"), "waiting").when(
        col("fact_key") > last_key(fact), "released"
    )
    run_concurrently(
        spark,
        *(
            partial(add_new_members, bank, warehouse, table)
            for table in dimensions.values()
        ),
    )
    append_daily_fact(bank, warehouse)

    # Join the business keys to the account keys first, so the fact table needs only one join.
    accounts = warehouse.key_map(warehouse.dim_account).join(bank.account, "account_id")
    loaded = fact.read().join(accounts, "account_key")
    quarantined = warehouse.quarantine(fact).read().join(accounts, "account_id")
    return loaded.unionByName(quarantined, allowMissingColumns=True).select(
        *GRAIN,
        outcome.otherwise("loaded").alias("outcome"),
        *_MEMBER_IDS,
        *dimensions,
        "balance",
        *FLOWS,
    )
