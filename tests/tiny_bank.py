"""Synthetic dataset of three accounts and ten postings, small enough to calculate expected results by hand."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from ledgermart.functions.money import FLOWS
from tests.support import write_bank

POSTED_AT = datetime(2022, 1, 1)


def money(value):
    return None if value is None else Decimal(str(value))


def posting(
    account_id, transaction_date, amount, employee=1, location=2, posted=POSTED_AT
):
    """Build a ledger row. Location 1 is an ATM and location 2 is a branch."""
    return (
        account_id,
        date.fromisoformat(transaction_date),
        money(amount),
        employee,
        location,
        posted,
    )


def account(account_id, account_number, limit, owner=1):
    return account_id, account_number, money(limit), owner, owner, owner


def customer(customer_id, city_id):
    return customer_id, "First", "Last", "F", None, None, None, True, city_id


ACCOUNTS = [
    account(10, "A-10", 500),
    account(20, "A-20", None, owner=2),
    account(30, "A-30", 0),
]
CUSTOMERS = [customer(1, 1), customer(2, 2), customer(3, None)]
LEDGER = [
    posting(10, "1999-12-31", 100),
    posting(10, "2020-01-05", 1000),
    posting(10, "2020-01-10", -50, employee=2, location=1),
    posting(10, "2020-01-10", -50, employee=2, location=1),
    posting(10, "2020-01-10", -20, employee=2),
    posting(10, "2020-01-31", -200),
    posting(10, "2020-03-02", 0),
    posting(10, "2020-03-15", 300, location=1),
    posting(20, "2020-01-20", None, employee=2),
    posting(20, "2020-02-29", -75, employee=2, location=None),
]


def write_tiny_bank(folder: Path, **table_overrides) -> str:
    tables = {
        "ledger": LEDGER,
        "account": ACCOUNTS,
        "customer": CUSTOMERS,
        "employee": [
            (i, "First", "Last", None, "Teller", None, "S", "M", None, i)
            for i in (1, 2)
        ],
        "currency": [(i, f"00{i}", "Crown", "CRN", None) for i in (1, 2)],
        "city": [(i, f"City {i}", "North", 1000, "E") for i in (1, 2)],
        "location": [(1, 1), (2, 2)],
        "location_type": [(1, "ATM"), (2, "Branch")],
    }
    return write_bank(folder, **tables | table_overrides)


def figures(warehouse, fact_table) -> list[tuple]:
    """Return fact table rows as sorted (account, date, employee, balance, six flow measures) tuples."""
    columns = ("account_id", "string(date_key)", "employee_id", "balance", *FLOWS)
    fact_df = warehouse.with_ids(fact_table.read()).selectExpr(*columns)
    return [tuple(row) for row in fact_df.orderBy(fact_df.columns).collect()]


def get_balances(warehouse, fact_table, account_id) -> list:
    return [row[3] for row in figures(warehouse, fact_table) if row[0] == account_id]
