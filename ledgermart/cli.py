"""Load, maintain and query the warehouse from a scheduler or a shell."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from ledgermart.catalog import Query, discover_queries
from ledgermart.functions.dates import CALENDAR, Calendar
from ledgermart.functions.texts import exactly, loosely
from ledgermart.operators.constraints import ConstraintError
from ledgermart.plans.backfill import Backfill
from ledgermart.plans.dimensions import add_new_members, compact_accounts
from ledgermart.plans.star import Warehouse
from ledgermart.plans.takeover import take_over, summarize_takeover
from ledgermart.plans.warehouse import (
    summarize_table_counts,
    load_incremental,
    load_initial,
    summarize_quarantine,
)
from ledgermart.quality.reconciliation import summarize_drift_by_month
from ledgermart.reports.listings import export_fact_listing
from ledgermart.session import start_session
from ledgermart.sources.bank import Bank, SchemaError
from ledgermart.sources.staging import stage
from ledgermart.streaming import loads, monitors

STREAMS = {
    "ledger-ingest": loads.LedgerIngest,
    "daily-snapshot": loads.DailySnapshot,
    "month-close": loads.MonthClose,
    "account-dimension": loads.AccountDimension,
    "atm-windows": monitors.AtmWindows,
    "overdraft-alerts": monitors.OverdraftAlerts,
    "twin-postings": monitors.TwinPostings,
}

MAX_DISPLAY_ROWS = 50


def _open_bank(args: argparse.Namespace) -> Bank:
    return Bank(start_session(), args.source)


def _calendar(args: argparse.Namespace) -> Calendar:
    return Calendar(args.first_year, args.years)


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(start_session(), args.warehouse)


def _show_summary(summary: DataFrame) -> None:
    """Print a summary whose length the rules bound."""
    rows = summary.toArrow()
    summary.sparkSession.createDataFrame(rows).show(len(rows), truncate=False)


def _initial_load(args: argparse.Namespace) -> None:
    """Set up the star schema and fill its dimensions and the monthly fact."""
    load_initial(
        start_session(), args.source, args.warehouse, _calendar(args), args.take_over
    )


def _incremental_load(args: argparse.Namespace) -> None:
    """Merge the account dimension, then append new account-days."""
    collation = loosely if args.ignore_case else exactly
    load_incremental(
        start_session(),
        args.source,
        args.warehouse,
        args.restate_from,
        args.legacy,
        collation,
    )


def _take_over(args: argparse.Namespace) -> None:
    """Set up the star schema from another warehouse's stored tables, keeping their keys."""
    warehouse = take_over(start_session(), args.source, args.warehouse, _calendar(args))
    _show_summary(summarize_takeover(warehouse).orderBy("table_name", "outcome"))


def _backfill(args: argparse.Namespace) -> None:
    """Do the initial load year by year, or resume it after a stop."""
    Backfill(
        _open_bank(args).verify(),
        Warehouse(start_session(), args.warehouse, _calendar(args)),
        args.name,
    ).run()


def _add_members(args: argparse.Namespace) -> None:
    """Add new members to all dimensions, so that the next load can release their quarantined facts."""
    bank = _open_bank(args).verify()
    warehouse = _open_warehouse(args)
    for table in warehouse.member_dimensions:
        add_new_members(bank, warehouse, table)


def _compact_accounts(args: argparse.Namespace) -> None:
    """Remove redundant account versions and move their facts to the kept ones."""
    compact_accounts(_open_warehouse(args))


def _compact_facts(args: argparse.Namespace) -> None:
    """Rewrite each fact as one folder per year, after many incremental loads."""
    warehouse = _open_warehouse(args)
    for table in (*warehouse.facts, warehouse.intake):
        table.compact()


def _list_fact(args: argparse.Namespace) -> None:
    """Write a fact with its business ids to a new folder, in key order."""
    warehouse = _open_warehouse(args)
    export_fact_listing(
        getattr(warehouse, f"fact_{args.fact}").read(), warehouse.parents(), args.to
    )


def _register(args: argparse.Namespace) -> None:
    """Name the tables in the session's catalog. Later loads keep the names current."""
    _open_warehouse(args).register(args.prefix)


def _status(args: argparse.Namespace) -> None:
    """Print table sizes, quarantine counts and the folders that are no longer in use."""
    warehouse = _open_warehouse(args)
    summarize_table_counts(warehouse).orderBy("table_name").show(truncate=False)
    _show_summary(summarize_quarantine(warehouse).orderBy("row_count", ascending=False))
    for table in (
        *warehouse.dimensions,
        *warehouse.facts,
        *warehouse.quarantines(),
        warehouse.intake,
    ):
        for folder in table.retired_folders():
            print("retired:", folder)


def _audit(args: argparse.Namespace) -> None:
    """Compare the stored balances with the ledger, and print from which months they are wrong."""
    warehouse = _open_warehouse(args)
    ledger = _open_bank(args).ledger
    for fact in warehouse.facts:
        if fact.folders():
            print(fact.spec.name)
            summarize_drift_by_month(warehouse, fact, ledger).orderBy(
                "first_wrong_month"
            ).show(12 * warehouse.calendar.years)


def _stage(args: argparse.Namespace) -> None:
    """Copy the source tables to a new folder that later loads can use as their source."""
    stage(_open_bank(args), args.to)


def _stream(args: argparse.Namespace) -> None:
    """Run a stream over a landing folder, resuming from its checkpoint."""
    STREAMS[args.name](_open_bank(args), args.landing, args.tables).start(
        args.every, args.max_files
    ).awaitTermination()


def _query(args: argparse.Namespace) -> None:
    """Run a ready-made query, and write its result or show the first rows."""
    query = discover_queries()[args.name]
    parameters = parse_parameters(query, args.set)
    result = query(start_session(), args.source, **parameters)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries and their parameters."""
    for name, query in discover_queries().items():
        print(
            f"{name}({', '.join(_get_default_parameters(query))}): {inspect.getdoc(query)}"
        )


def _get_default_parameters(query: Query) -> dict[str, object]:
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def parse_parameters(query: Query, settings: Sequence[str]) -> dict[str, object]:
    """Read ``name=value`` settings, each as the type of that parameter's default. Lists use commas."""

    def parse(text: str, default: object) -> object:
        if isinstance(default, tuple):
            return tuple(parse(item, default[0]) for item in text.split(","))
        if isinstance(default, date):
            return type(default).fromisoformat(text)
        return text if default is None else type(default)(text)

    defaults = _get_default_parameters(query)
    given = {
        name: text for name, _, text in (setting.partition("=") for setting in settings)
    }
    if unknown := given.keys() - defaults.keys():
        raise SystemExit(
            f"{query.__name__} has no parameter {', '.join(sorted(unknown))}"
        )
    return {name: parse(text, defaults[name]) for name, text in given.items()}


def _build_parser() -> argparse.ArgumentParser:
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument(
        "--source",
        required=True,
        help="folder of <table>.parquet, or catalog:<database>",
    )
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument("--warehouse", required=True, help="folder of the warehouse")
    calendar = argparse.ArgumentParser(add_help=False)
    calendar.add_argument(
        "--first-year",
        type=int,
        default=CALENDAR.first_year,
        help="first year of the calendar",
    )
    calendar.add_argument(
        "--years", type=int, default=CALENDAR.years, help="length of the calendar"
    )

    parser = argparse.ArgumentParser(prog="ledgermart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        name: str, run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        subparser.set_defaults(run=run)
        return subparser

    command("initial-load", _initial_load, source, warehouse, calendar).add_argument(
        "--take-over",
        action="store_true",
        help="keep the keys and versions of the source's stored_dim_account",
    )
    command("take-over", _take_over, source, warehouse, calendar)
    incremental = command("incremental-load", _incremental_load, source, warehouse)
    incremental.add_argument(
        "--ignore-case",
        action="store_true",
        help="with --legacy: compare texts loosely",
    )
    rules = incremental.add_mutually_exclusive_group()
    rules.add_argument(
        "--restate-from",
        type=date.fromisoformat,
        help="recompute stored days from this date on",
    )
    rules.add_argument(
        "--legacy",
        action="store_true",
        help="apply the legacy rules, for parity checks",
    )
    command("backfill", _backfill, source, warehouse, calendar).add_argument(
        "--name",
        default="backfill",
        help="the same name resumes, a new one starts over",
    )
    command("add-members", _add_members, source, warehouse)
    command("compact-accounts", _compact_accounts, warehouse)
    command("compact-facts", _compact_facts, warehouse)
    command("register", _register, warehouse).add_argument(
        "--prefix", default="", help="prefix of the namespaces"
    )
    listing = command("list-fact", _list_fact, warehouse)
    listing.add_argument("fact", choices=("monthly", "daily", "legacy"))
    listing.add_argument("--to", required=True, help="new folder for the listing")
    command("status", _status, warehouse)
    command("audit", _audit, source, warehouse)
    command("stage", _stage, source).add_argument(
        "--to", required=True, help="new folder for the copies"
    )

    stream = command("stream", _stream, source)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--tables", required=True, help="folder of the stream's tables and checkpoint"
    )
    stream.add_argument(
        "--every",
        help="batch interval such as '1 minute'; without it, stop when caught up",
    )
    stream.add_argument("--max-files", type=int, help="most files in one batch")

    query = command("query", _query, source)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    query.add_argument("--output", help="new folder for the whole result as Parquet")
    command("list", _list)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(args)
    except (ConstraintError, SchemaError) as refusal:
        raise SystemExit(f"ledgermart: {refusal}") from refusal
