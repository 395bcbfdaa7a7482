"""Test warehouse loads against hand-calculated results, including reruns, constraint violations and crash recovery."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from ledgermart.functions.dates import Calendar
from ledgermart.functions.texts import exactly, loosely
from ledgermart.operators.constraints import ConstraintError, enforce_constraints
from ledgermart.operators.joins import HotKeys
from ledgermart.plans.backfill import Backfill
from ledgermart.plans.dimensions import (
    add_new_members,
    compact_accounts,
    load_dimension,
    load_dimensions,
    merge_accounts,
)
from ledgermart.plans.facts import append_daily_fact, load_monthly_fact
from ledgermart.plans.legacy import append_legacy_fact
from ledgermart.plans.star import Warehouse
from ledgermart.plans.takeover import take_over, summarize_takeover
from ledgermart.plans.warehouse import load_incremental, load_initial
from ledgermart.sources.bank import Bank
from tests.support import (
    evaluated_frames,
    get_input_files,
    sorted_rows,
    stop_before_publishing,
)
from tests.tiny_bank import (
    ACCOUNTS,
    CUSTOMERS,
    LEDGER,
    account,
    get_balances,
    customer,
    figures,
    posting,
    write_tiny_bank,
)

CHANGED_ACCOUNTS = [
    account(10, "B-10", 800),
    account(20, "A-20", 100, owner=2),
    account(40, "A-40", 50),
]
OVERFLOW_POSTINGS = [posting(10, "2020-05-01", 9 * 10**15)] * 2


@pytest.fixture
def bank_with(spark, tmp_path_factory):
    return lambda **tables: Bank(
        spark, write_tiny_bank(tmp_path_factory.mktemp("bank"), **tables)
    )


@pytest.fixture
def warehouse(spark, tmp_path, bank_with):
    """Return a warehouse with dimensions loaded from the tiny bank dataset and no facts."""
    test_warehouse = Warehouse(spark, str(tmp_path))
    load_dimensions(bank_with(), test_warehouse)
    return test_warehouse


def test_monthly_fact(warehouse, bank_with):
    load_monthly_fact(bank_with(), warehouse)
    assert figures(warehouse, warehouse.fact_monthly) == [
        (10, "2020-01-31", 1, 780, 1, 1000, 4, -320, 2, -100),
        (10, "2020-03-31", 1, 1080, 1, 300, 0, 0, 0, 0),
        (20, "2020-01-31", 2, None, 0, 0, 0, 0, 0, 0),
        (20, "2020-02-29", 2, -75, 0, 0, 1, -75, 0, 0),
    ]
    assert len(warehouse.fact_monthly.read().columns) == 13
    assert warehouse.dim_customer.read().count() == 2


def test_daily_fact_appends_new_days_and_restates_on_request(warehouse, bank_with):
    fact = warehouse.fact_daily
    append_daily_fact(bank_with(), warehouse)
    assert figures(warehouse, fact) == [
        (10, "2020-01-05", 1, 1100, 1, 1000, 0, 0, 0, 0),
        (10, "2020-01-10", 1, 980, 0, 0, 3, -120, 2, -100),
        (10, "2020-01-31", 1, 780, 0, 0, 1, -200, 0, 0),
        (10, "2020-03-02", 1, 780, 0, 0, 0, 0, 0, 0),
        (10, "2020-03-15", 1, 1080, 1, 300, 0, 0, 0, 0),
        (20, "2020-01-20", 2, None, 0, 0, 0, 0, 0, 0),
        (20, "2020-02-29", 2, -75, 0, 0, 1, -75, 0, 0),
    ]
    initial_rows = sorted_rows(fact.read())

    updated_bank = bank_with(
        ledger=[*LEDGER, posting(10, "2020-01-10", -5), posting(10, "2020-04-01", 10)]
    )
    append_daily_fact(updated_bank, warehouse)
    assert sorted_rows(fact.read())[:7] == initial_rows
    assert get_balances(warehouse, fact, 10) == [1100, 980, 780, 780, 1080, 1085]

    append_daily_fact(updated_bank, warehouse, restate_from=date(2020, 1, 10))
    assert get_balances(warehouse, fact, 10) == [1100, 975, 775, 775, 1075, 1085]
    assert sorted_rows(fact.read())[0] == initial_rows[0]
    enforce_constraints(fact.read(), fact.spec, warehouse.parents())


def test_legacy_fact_balance_drops_duplicate_postings_and_resets_each_load(
    warehouse, bank_with
):
    fact = warehouse.fact_legacy
    append_legacy_fact(bank_with(), warehouse, fact)
    assert figures(warehouse, fact) == [
        (10, "2020-01-05", 1, 1000, 1, 1000, 0, 0, 0, 0),
        (10, "2020-01-10", 2, 930, 0, 0, 1, -20, 0, 0),
        (10, "2020-01-10", 2, 930, 0, 0, 2, -100, 2, -100),
        (10, "2020-01-31", 1, 730, 0, 0, 1, -200, 0, 0),
        (10, "2020-03-02", 1, 730, 0, 0, 0, 0, 0, 0),
        (10, "2020-03-15", 1, 1030, 1, 300, 0, 0, 0, 0),
        (20, "2020-01-20", 2, None, 0, 0, 0, 0, 0, 0),
    ]
    append_legacy_fact(
        bank_with(ledger=[*LEDGER, posting(10, "2020-04-01", 10)]), warehouse, fact
    )
    assert get_balances(warehouse, fact, 10) == [1000, 930, 930, 730, 730, 1030, 10]


@pytest.mark.parametrize("hot_account", [10, 20])
def test_legacy_fact_is_consistent_for_hot_and_regular_keys(
    warehouse, bank_with, monkeypatch, hot_account
):
    monkeypatch.setattr(HotKeys, "is_hot", lambda *_: col("account_id") == hot_account)
    fact = warehouse.fact_legacy
    day1_postings = [
        posting(account_id, "2020-01-05", 100) for account_id in (10, 10, 20, 20)
    ]
    append_legacy_fact(bank_with(ledger=day1_postings), warehouse, fact)

    day2_postings = [
        posting(account_id, "2020-01-06", amount)
        for account_id in (10, 20)
        for amount in (1, 2)
    ]
    updated_bank = bank_with(
        account=CHANGED_ACCOUNTS, ledger=day1_postings + day2_postings
    )
    merge_accounts(updated_bank, warehouse)
    append_legacy_fact(updated_bank, warehouse, fact)
    # Day 1 is reloaded for the new account version, and day 2's balance sums across both versions.
    assert (
        get_balances(warehouse, fact, 10)
        == get_balances(warehouse, fact, 20)
        == [100, 100, 106, 106, 106, 106]
    )


def test_legacy_fact_skips_month_ends_already_in_monthly_fact(warehouse, bank_with):
    load_monthly_fact(bank_with(), warehouse)
    append_legacy_fact(bank_with(), warehouse, warehouse.fact_monthly)
    assert get_balances(warehouse, warehouse.fact_monthly, 10) == [
        1000,
        930,
        930,
        780,
        930,
        1230,
        1080,
    ]


@pytest.mark.parametrize(
    "legacy, after_one_run, after_two_runs",
    [
        (False, [(6, 20, "A-20", 100)], [(6, 20, "A-20", 100)]),
        (True, [], [(6, 10, "B-10", 800)]),
    ],
)
def test_account_merge(
    spark, tmp_path, bank_with, legacy, after_one_run, after_two_runs
):
    warehouse = Warehouse(spark, str(tmp_path))
    load_dimension(bank_with(), warehouse, warehouse.dim_account)
    existing_rows = [(1, 10, "B-10", 500), (2, 20, "A-20", None), (3, 30, "A-30", 0)]
    common_rows = [*existing_rows, (4, 40, "A-40", 50), (5, 10, "B-10", 800)]
    for extra_rows in (after_one_run, after_two_runs):
        merge_accounts(bank_with(account=CHANGED_ACCOUNTS), warehouse, legacy)
        assert sorted_rows(warehouse.dim_account.read()) == common_rows + extra_rows


def test_account_merge_quarantines_overlong_numbers_and_rejects_duplicate_ids(
    spark, tmp_path, bank_with
):
    warehouse = Warehouse(spark, str(tmp_path))
    table = warehouse.dim_account
    merge_accounts(bank_with(account=[*ACCOUNTS, account(40, "9" * 21, 1)]), warehouse)
    assert warehouse.quarantine(table).read().collect() == [
        (40, "9" * 21, 1, "account_number exceeds 20 characters")
    ]
    with pytest.raises(ConstraintError, match="account_id is null or repeated"):
        merge_accounts(bank_with(account=CHANGED_ACCOUNTS * 2), warehouse)
    assert sorted_rows(table.read()) == [
        (1, 10, "A-10", 500),
        (2, 20, "A-20", None),
        (3, 30, "A-30", 0),
    ]


def test_decimal_overflow_fails_load_only_for_non_quarantined_rows(
    warehouse, bank_with
):
    fact = warehouse.fact_monthly
    load_monthly_fact(
        bank_with(ledger=LEDGER + [(99, *row[1:]) for row in OVERFLOW_POSTINGS]),
        warehouse,
    )
    initial_rows = sorted_rows(fact.read())
    assert warehouse.quarantine(fact).read().first().account_id == 99

    with pytest.raises(ConstraintError, match="inflow_amount exceeds 16 digits"):
        load_monthly_fact(bank_with(ledger=OVERFLOW_POSTINGS), warehouse)
    with pytest.raises(ConstraintError, match="balance exceeds 16 digits"):
        load_monthly_fact(
            bank_with(
                ledger=[OVERFLOW_POSTINGS[0], posting(10, "2020-06-01", 9 * 10**15)]
            ),
            warehouse,
        )
    assert sorted_rows(fact.read()) == initial_rows


def test_quarantined_facts_load_once_dimension_members_arrive(warehouse, bank_with):
    fact = warehouse.fact_daily
    bank = bank_with(
        ledger=[posting(50, "2020-01-01", 7)],
        account=[(50, "A-50", None, 4, 1, 1)],
        customer=[*CUSTOMERS, customer(4, 1)],
    )
    append_daily_fact(bank, warehouse)
    assert (
        warehouse.quarantine(fact).read().first().reason
        == "customer_key is missing; account_key is missing"
    )

    for table in warehouse.member_dimensions:
        add_new_members(bank, warehouse, table)
    append_daily_fact(bank, warehouse)
    assert get_balances(warehouse, fact, 50) == [7]
    assert warehouse.quarantine(fact).read().isEmpty()


@pytest.mark.parametrize(
    "table",
    [
        "dimension/dim_account",
        "ledger_intake",
        "fact/fact_account_daily",
        "quarantine/fact_account_daily",
    ],
)
def test_incremental_load_recovers_from_crash_and_is_idempotent(
    spark, warehouse, bank_with, table
):
    append_daily_fact(bank_with(), warehouse)
    source = bank_with(
        account=CHANGED_ACCOUNTS, ledger=[*LEDGER, posting(10, "2021-01-01", 1)]
    ).source
    with stop_before_publishing(table):
        load_incremental(spark, source, warehouse.location)
    assert warehouse.fact_daily.read().count() == (
        7 if table.startswith(("dimension", "fact")) else 8
    )

    for _ in range(2):
        load_incremental(spark, source, warehouse.location)
        assert warehouse.dim_account.read().count() == 6
        keys = sorted_rows(
            warehouse.fact_daily.read().select("fact_key", "account_key")
        )
        assert keys == [(1, 1), (2, 1), (3, 2), (4, 1), (5, 2), (6, 1), (7, 1), (8, 5)]


def test_initial_load_overwrites_all_tables_and_supports_sql_queries(
    spark, warehouse, bank_with
):
    append_daily_fact(
        bank_with(ledger=[*LEDGER, posting(99, "2020-01-01", 1)]), warehouse
    )
    reloaded = load_initial(
        spark, bank_with().source, warehouse.location, Calendar(1999, 1)
    )
    assert figures(reloaded, reloaded.fact_monthly) == [
        (10, "1999-12-31", 1, 100, 1, 100, 0, 0, 0, 0)
    ]
    assert warehouse.fact_daily.read().isEmpty()
    assert warehouse.quarantine(warehouse.fact_daily).read().isEmpty()

    reloaded.register("test_")
    from_clause = (
        "test_fact.fact_account_monthly JOIN test_dimension.dim_date USING (date_key)"
    )
    assert sorted_rows(spark.sql(f"SELECT month_year, balance FROM {from_clause}")) == [
        ("Dec1999", 100)
    ]
    assert (
        spark.table("test_fact.fact_account_daily").dtypes
        == reloaded.fact_monthly.read().dtypes
    )


def test_backfill_resumes_without_rerunning_completed_steps(spark, tmp_path, bank_with):
    orphan_postings = [(99, *row[1:]) for row in OVERFLOW_POSTINGS]
    bank = bank_with(
        ledger=[posting(10, f"{year}-06-01", 10) for year in (1999, 2019, 2020, 2021)]
        + orphan_postings
    )
    warehouse = Warehouse(spark, str(tmp_path))
    interrupted_backfill = Backfill(bank, warehouse)
    interrupted_backfill.prepare()
    interrupted_backfill.write_year(2019)
    interrupted_backfill.record_year(2019)
    interrupted_backfill.write_year(2020)
    dimension_versions = [table.version for table in warehouse.dimensions]
    completed_dir, incomplete_dir = warehouse.fact_monthly.folders()

    Backfill(bank, Warehouse(spark, str(tmp_path))).run()
    assert get_balances(warehouse, warehouse.fact_monthly, 10) == [20, 30, 40]
    assert sorted_rows(warehouse.fact_monthly.read().select("fact_key")) == [
        (1,),
        (2,),
        (3,),
    ]
    assert [table.version for table in warehouse.dimensions] == dimension_versions
    assert completed_dir in warehouse.fact_monthly.folders()
    assert warehouse.fact_monthly.retired_folders() == [incomplete_dir]
    assert warehouse.quarantine(warehouse.fact_monthly).read().first().account_id == 99


def test_compaction_remaps_facts_to_retained_account_versions(warehouse, bank_with):
    bank = bank_with(account=CHANGED_ACCOUNTS)
    merge_accounts(bank, warehouse, legacy=True)
    append_daily_fact(bank, warehouse)
    merge_accounts(bank, warehouse, legacy=True)
    initial_measures = figures(warehouse, warehouse.fact_daily)

    def compact() -> list[tuple]:
        return sorted_rows(
            compact_accounts(warehouse)
            .filter("NOT is_kept")
            .select("account_key", "kept_key")
        )

    with stop_before_publishing("dimension/dim_account"):
        compact()
    assert figures(warehouse, warehouse.fact_daily) == initial_measures
    assert compact() == [(5, 6)]
    assert warehouse.dim_account.read().count() == 5

    version = warehouse.fact_daily.version
    assert compact() == [(5, 6)] and warehouse.fact_daily.version == version
    merge_accounts(bank, warehouse, legacy=True)
    assert compact() == [(5, 7), (6, 7)]
    assert figures(warehouse, warehouse.fact_daily) == initial_measures


def test_single_day_load_prunes_year_partitions_and_includes_late_postings(
    spark, warehouse, bank_with
):
    fact = warehouse.fact_daily
    quarantine = warehouse.quarantine(warehouse.fact_daily)
    ledger = [*LEDGER, posting(99, "2020-01-01", 1), posting(10, "2022-01-01", 20)]
    append_daily_fact(bank_with(ledger=ledger), warehouse)
    ledger += [
        posting(10, day, -5, posted=datetime(2022, 1, 2))
        for day in ("2020-01-10", "2020-01-11")
    ]
    append_daily_fact(bank_with(ledger=ledger), warehouse)

    bank = bank_with(
        ledger=[*ledger, posting(10, "2022-01-03", 1, posted=datetime(2022, 1, 3))]
    )
    quarantine_dirs = quarantine.folders()
    with evaluated_frames(spark) as dfs:
        append_daily_fact(bank, warehouse)
    assert get_input_files(dfs, "year=2022") and not get_input_files(
        dfs, "year=2020"
    ) - get_input_files(dfs, quarantine.path)
    assert quarantine.folders() == quarantine_dirs
    assert get_balances(warehouse, fact, 10) == [
        1100,
        980,
        970,
        780,
        780,
        1080,
        1100,
        1091,
    ]

    versions = [table.version for table in (fact, quarantine, warehouse.intake)]
    append_daily_fact(bank, warehouse)
    assert [table.version for table in (fact, quarantine, warehouse.intake)] == versions


def test_restatement_preserves_facts_of_purged_account(warehouse, bank_with):
    append_daily_fact(bank_with(), warehouse)
    purged_bank = bank_with(
        account=ACCOUNTS[:1], ledger=[*LEDGER, posting(20, "2020-02-29", 5)]
    )
    append_daily_fact(purged_bank, warehouse, restate_from=date(2020, 1, 1))
    assert get_balances(warehouse, warehouse.fact_daily, 20) == [None, -70]
    assert warehouse.fact_daily.read().count() == 7


def test_incremental_load_uses_stored_calendar_and_refreshes_catalog(
    spark, tmp_path, bank_with
):
    source = bank_with().source
    warehouse_path = str(tmp_path)
    load_initial(spark, source, warehouse_path, Calendar(1995, 30)).register(
        "followed_"
    )
    assert spark.table("followed_fact.fact_account_daily").isEmpty()
    load_incremental(spark, source, warehouse_path)
    year_counts_df = spark.sql(
        "SELECT year(date_key), count(*) FROM followed_fact.fact_account_daily GROUP BY ALL"
    )
    assert sorted_rows(year_counts_df) == [(1999, 1), (2020, 7)]


@pytest.mark.parametrize(
    "collation, number, atm_rows", [(exactly, "A-10", [0, 1]), (loosely, "a-10 ", [2])]
)
def test_legacy_load_collation_can_ignore_case_and_trailing_spaces(
    spark, tmp_path, bank_with, collation, number, atm_rows
):
    bank = bank_with(
        ledger=[
            posting(10, "2020-01-01", -5, location=location) for location in (1, 2)
        ],
        location_type=[(1, "ATM"), (2, "atm ")],
        stored_dim_account=[(1, *account(10, "a-10 ", 500)[:3])],
    )
    load_dimensions(bank, Warehouse(spark, str(tmp_path)), bank.stored_dim_account)
    warehouse = load_incremental(
        spark, bank.source, str(tmp_path), legacy=True, collation=collation
    )
    assert sorted_rows(warehouse.dim_account.read())[0][2] == number
    assert [row[-2] for row in figures(warehouse, warehouse.fact_legacy)] == atm_rows


def test_takeover_quarantines_invalid_rows_with_their_facts_and_rejects_duplicate_keys(
    spark, tmp_path, bank_with
):
    def make_fact_row(
        fact_key: int,
        account_key: int,
        day: str = "2020-01-01",
        customer_key: int | None = 1,
    ) -> tuple:
        return (
            fact_key,
            customer_key,
            1,
            1,
            account_key,
            date.fromisoformat(day),
            None,
            *[0] * 6,
        )

    stored_dimensions = {
        "stored_dim_customer": [
            (1, 1, "First", "Last", *[None] * 5, True, *[None] * 4)
        ],
        "stored_dim_currency": [(1, 1, *[None] * 4)],
        "stored_dim_employee": [(1, 1, "First", "Last", *[None] * 10)],
        "stored_dim_account": [(7, 10, "A", None), (8, 10, "9" * 21, None)],
    }
    facts = [
        make_fact_row(50, 7),
        make_fact_row(51, 8),
        make_fact_row(52, 7, "1999-01-01"),
        make_fact_row(53, 8, customer_key=None),
    ]
    source = bank_with(stored_fact_account=facts, **stored_dimensions).source
    for _ in range(2):
        outcomes_df = summarize_takeover(
            take_over(spark, source, str(tmp_path))
        ).filter("lowest_key > 1")
        assert sorted_rows(
            outcomes_df.select("lowest_key", "outcome", "row_count")
        ) == [
            (7, "loaded", 1),
            (8, "too_long", 1),
            (50, "loaded", 1),
            (51, "no_account", 1),
            (52, "no_date", 1),
            (53, "null_value", 1),
        ]
    with pytest.raises(ConstraintError, match="fact_key is null or repeated"):
        take_over(
            spark,
            bank_with(stored_fact_account=facts * 2, **stored_dimensions).source,
            str(tmp_path),
        )
