"""End-to-end tests for the CLI."""

import re
from datetime import date, datetime

import pytest

from ledgermart.catalog import discover_queries
from ledgermart.cli import main, parse_parameters
from ledgermart.plans.star import Warehouse
from ledgermart.sources.bank import Bank
from ledgermart.streaming.loads import LedgerIngest
from tests.support import sorted_rows
from tests.tiny_bank import LEDGER, get_balances, posting, write_tiny_bank


def test_stage_load_and_inspect(spark, tmp_path, capsys):
    staging_path = str(tmp_path / "staged")
    warehouse_path = str(tmp_path / "warehouse")
    main(
        ["stage", "--source", write_tiny_bank(tmp_path / "bank"), "--to", staging_path]
    )
    for command in ("initial-load", "add-members", "incremental-load"):
        main([command, "--source", staging_path, "--warehouse", warehouse_path])
    for command in ("compact-facts", "status"):
        main([command, "--warehouse", warehouse_path])

    warehouse = Warehouse(spark, warehouse_path)
    assert get_balances(warehouse, warehouse.fact_monthly, 10) == [780, 1080]
    assert get_balances(warehouse, warehouse.fact_daily, 10) == [
        1100,
        980,
        780,
        780,
        1080,
    ]
    assert "|fact_account_monthly|4 " in capsys.readouterr().out

    landing_path = f"{staging_path}/bank_ledger.parquet"
    tables_path = str(tmp_path / "stream")
    main(
        [
            "stream",
            "ledger-ingest",
            "--source",
            staging_path,
            "--landing",
            landing_path,
            "--tables",
            tables_path,
        ]
    )
    assert (
        LedgerIngest(Bank(spark, staging_path), landing_path, tables_path)
        .postings.read()
        .count()
        == 9
    )


def test_take_over_and_audit(spark, tmp_path, capsys):
    warehouse_path = str(tmp_path / "warehouse")
    source = write_tiny_bank(
        tmp_path / "bank", stored_dim_account=[(77, 20, "old", None)]
    )
    with pytest.raises(FileNotFoundError, match="run the initial load first"):
        main(["incremental-load", "--source", source, "--warehouse", warehouse_path])
    main(
        [
            "initial-load",
            "--take-over",
            "--source",
            source,
            "--warehouse",
            warehouse_path,
        ]
    )
    accounts_df = Warehouse(spark, warehouse_path).dim_account.read()
    assert sorted_rows(accounts_df.select("account_key", "account_number")) == [
        (77, "A-20"),
        (78, "A-10"),
        (79, "A-30"),
    ]

    updated_source = write_tiny_bank(
        tmp_path / "later", ledger=[*LEDGER, posting(10, "2020-03-01", 1)]
    )
    main(["audit", "--source", updated_source, "--warehouse", warehouse_path])
    assert re.findall(r"\| *([\d-]+)\| *(\d+)\| *(\d+)\|", capsys.readouterr().out) == [
        ("2020-03-01", "1", "1")
    ]


def test_rejected_load_exits_with_violated_constraint(spark, tmp_path):
    source = write_tiny_bank(
        tmp_path / "bank", ledger=[posting(10, "2020-05-01", 9 * 10**15)] * 2
    )
    with pytest.raises(
        SystemExit,
        match="fact_account_monthly refused: inflow_amount exceeds 16 digits",
    ):
        main(
            [
                "initial-load",
                "--source",
                source,
                "--warehouse",
                str(tmp_path / "warehouse"),
            ]
        )


def test_query_accepts_parameters_and_writes_output(spark, tmp_path):
    query_args = ["--set", "first=2020-01-01", "--set", "channels=ATM"]
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "filter_flows",
            "--source",
            write_tiny_bank(tmp_path / "bank"),
            *query_args,
            "--output",
            output_path,
        ]
    )
    assert [row.amount for row in spark.read.parquet(output_path).collect()] == [
        -50,
        -50,
    ]


def test_parameter_types_are_inferred_from_defaults():
    queries = discover_queries()
    date_params = parse_parameters(
        queries["balance_as_of"], ["days=2020-01-01,2020-02-01"]
    )
    assert date_params == {"days": (date(2020, 1, 1), date(2020, 2, 1))}
    timestamp_params = parse_parameters(
        queries["surrogate_keys"], ["first_run=2020-01-01T06:00"]
    )
    assert timestamp_params == {"first_run": datetime(2020, 1, 1, 6)}
    with pytest.raises(SystemExit, match="no parameter size"):
        parse_parameters(queries["top_n"], ["size=3"])


def test_every_query_is_listed_with_a_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition("(")[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)
