"""Stage a snapshot of the source tables so that a long-running load reads consistent data."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from ledgermart.functions.money import coalesce_zero
from ledgermart.session import run_concurrently
from ledgermart.sources.bank import ACCOUNT, LEDGER, OPERATIONAL_TABLES, Bank
from ledgermart.sources.tables import TableSpec

_MONEY_COLUMNS = {LEDGER: "amount", ACCOUNT: "allowed_overdraft"}


def stage(bank: Bank, location: str) -> Bank:
    """Validate the operational tables, copy them to ``location`` and return a ``Bank`` that reads the copy."""
    bank.verify()
    tasks = (
        partial(bank.read(spec).write.parquet, f"{location}/{spec.name}.parquet")
        for spec in OPERATIONAL_TABLES
    )
    run_concurrently(bank.spark, *tasks)
    return Bank(bank.spark, location)


def compute_control_totals(bank: Bank, spec: TableSpec) -> DataFrame:
    """Return one row of control totals for reconciling a table copy with its source."""
    columns = spec.schema.names
    money_total = (
        coalesce_zero(F.sum(_MONEY_COLUMNS[spec]))
        if spec in _MONEY_COLUMNS
        else lit(None)
    )
    nulls_in_row = expr(" + ".join(f"int(`{name}` IS NULL)" for name in columns))
    return bank.read(spec).agg(
        lit(spec.name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct(columns[0]).alias("id_count"),
        coalesce_zero(F.sum(nulls_in_row)).alias("null_count"),
        money_total.cast("decimal(30,3)").alias("money_total"),
    )
