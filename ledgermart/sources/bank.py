"""The bank's operational tables and their declared schemas."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermart.functions.dates import wall_clock
from ledgermart.operators.joins import HotKeys
from ledgermart.session import run_concurrently
from ledgermart.sources.tables import TableSpec

T = TypeVar("T")

CATALOG_PREFIX = "catalog:"

LEDGER = TableSpec(
    "bank_ledger",
    """account_id BIGINT NOT NULL, transaction_date DATE NOT NULL, amount DECIMAL(18,2),
    employee_id BIGINT, location_id BIGINT, posted_at TIMESTAMP_NTZ NOT NULL""",
)
ACCOUNT = TableSpec(
    "bank_account",
    """account_id BIGINT NOT NULL, account_number STRING, allowed_overdraft DECIMAL(10,3),
    customer_id BIGINT, currency_id BIGINT, employee_id BIGINT""",
    key=("account_id",),
)
CUSTOMER = TableSpec(
    "bank_customer",
    """customer_id BIGINT NOT NULL, first_name STRING, last_name STRING, gender STRING,
    national_id_number STRING, date_of_birth DATE, phone_number STRING, is_active BOOLEAN,
    city_id BIGINT""",
    key=("customer_id",),
)
EMPLOYEE = TableSpec(
    "bank_employee",
    """employee_id BIGINT NOT NULL, first_name STRING, last_name STRING, national_id_number STRING,
    job_title STRING, date_of_birth DATE, marital_status STRING, gender STRING, hire_date DATE,
    city_id BIGINT""",
    key=("employee_id",),
)
CURRENCY = TableSpec(
    "bank_currency",
    "currency_id BIGINT NOT NULL, code STRING, name STRING, short_name STRING, country_name STRING",
    key=("currency_id",),
)
CITY = TableSpec(
    "bank_city",
    "city_id BIGINT NOT NULL, city_name STRING, region STRING, population INT, east_west STRING",
    key=("city_id",),
)
LOCATION = TableSpec(
    "bank_location",
    "location_id BIGINT NOT NULL, location_type_id BIGINT",
    key=("location_id",),
)
LOCATION_TYPE = TableSpec(
    "bank_location_type",
    "location_type_id BIGINT NOT NULL, location_type_name STRING",
    key=("location_type_id",),
)
ACCOUNT_EXTRACT = TableSpec(
    "bank_account_extract",
    """account_id BIGINT NOT NULL, extract_date DATE NOT NULL, account_number STRING,
    allowed_overdraft DECIMAL(10,3)""",
)
STORED_DIM_ACCOUNT = TableSpec(
    "stored_dim_account",
    """account_key BIGINT NOT NULL, account_id BIGINT NOT NULL, account_number STRING,
    allowed_overdraft DECIMAL(10,3)""",
    key=("account_key",),
)
STORED_DIM_CURRENCY = TableSpec(
    "stored_dim_currency", f"currency_key BIGINT NOT NULL, {CURRENCY.columns}"
)
_STORED_CITY_COLUMNS = (
    "city_name STRING, region STRING, population INT, east_west STRING"
)
STORED_DIM_EMPLOYEE = TableSpec(
    "stored_dim_employee",
    f"""employee_key BIGINT NOT NULL, employee_id BIGINT NOT NULL, first_name STRING, last_name STRING,
    national_id_number STRING, job_title STRING, date_of_birth DATE, marital_status STRING, gender STRING,
    hire_date DATE, {_STORED_CITY_COLUMNS}""",
)
STORED_DIM_CUSTOMER = TableSpec(
    "stored_dim_customer",
    f"""customer_key BIGINT NOT NULL, customer_id BIGINT NOT NULL, first_name STRING, last_name STRING,
    gender STRING, national_id_number STRING, date_of_birth DATE, region_name STRING, phone_number STRING,
    is_active BOOLEAN, {_STORED_CITY_COLUMNS}""",
)
STORED_FACT = TableSpec(
    "stored_fact_account",
    """fact_key BIGINT NOT NULL, customer_key BIGINT, currency_key BIGINT, employee_key BIGINT,
    account_key BIGINT NOT NULL, date_key DATE NOT NULL, balance DECIMAL(18,2),
    inflow_count BIGINT, inflow_amount DECIMAL(18,2), outflow_count BIGINT, outflow_amount DECIMAL(18,2),
    atm_outflow_count BIGINT, atm_outflow_amount DECIMAL(18,2)""",
)

# Dimension tables of an existing warehouse, keyed by the fact table's foreign key column.
STORED_DIMENSIONS = {
    "customer_key": STORED_DIM_CUSTOMER,
    "currency_key": STORED_DIM_CURRENCY,
    "employee_key": STORED_DIM_EMPLOYEE,
    "account_key": STORED_DIM_ACCOUNT,
}
# Source tables for the star schema load.
OPERATIONAL_TABLES = (
    LEDGER,
    ACCOUNT,
    CUSTOMER,
    EMPLOYEE,
    CURRENCY,
    CITY,
    LOCATION,
    LOCATION_TYPE,
)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has a different type."""


def _table(spec: TableSpec) -> property:
    return property(lambda bank: bank.read(spec), doc=f"The rows of ``{spec.name}``.")


@dataclass(frozen=True)
class Bank:
    """Reader for the source system: a directory of ``<table>.parquet``, or ``catalog:<database>``.

    If ``posted_before`` is set, the ledger includes only rows posted before that timestamp.
    """

    spark: SparkSession
    source: str
    posted_before: datetime | None = None
    _kept: dict[str, object] = field(default_factory=dict, repr=False, compare=False)

    ledger = _table(LEDGER)
    account = _table(ACCOUNT)
    customer = _table(CUSTOMER)
    employee = _table(EMPLOYEE)
    currency = _table(CURRENCY)
    city = _table(CITY)
    location = _table(LOCATION)
    location_type = _table(LOCATION_TYPE)
    account_extract = _table(ACCOUNT_EXTRACT)
    stored_dim_account = _table(STORED_DIM_ACCOUNT)
    stored_fact = _table(STORED_FACT)

    @property
    def ledger_keys(self) -> HotKeys:
        """The ledger's hot account, employee and location keys, detected in one scan shared by all joins."""
        return self.once(
            "ledger keys",
            lambda: HotKeys(self.ledger, "account_id", "employee_id", "location_id"),
        )

    def once(self, cache_key: str, factory: Callable[[], T]) -> T:
        """Memoize the result of ``factory`` under ``cache_key``. The cache is shared by all :meth:`as_of` views."""
        if cache_key not in self._kept:
            self._kept[cache_key] = factory()
        return self._kept[cache_key]

    def as_of(self, cutoff: datetime) -> "Bank":
        return replace(self, posted_before=cutoff)

    def posted_since(self, cutoff: datetime) -> DataFrame:
        """Return the ledger rows posted at or after ``cutoff``, which :meth:`as_of` excludes."""
        return self.ledger.filter(col("posted_at") >= wall_clock(cutoff))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared schema. The file listing is cached, so all steps read the same files."""

        def open_table() -> DataFrame:
            return self._open(
                (
                    self.spark.read
                    if self._in_catalog
                    else self.spark.read.schema(spec.schema)
                ),
                spec,
            )

        df = self.once(spec.name, open_table)
        if self._in_catalog:
            df = df.select(*spec.schema.names)
        if spec is LEDGER and self.posted_before is not None:
            df = df.filter(col("posted_at") < wall_clock(self.posted_before))
        return df

    def verify(self, specs: Iterable[TableSpec] = OPERATIONAL_TABLES) -> "Bank":
        """Validate tables against their declared schemas; a missing column would otherwise be read as null."""
        errors_by_table = run_concurrently(
            self.spark, *(partial(self._differences, spec) for spec in specs)
        )
        errors = [error for table_errors in errors_by_table for error in table_errors]
        if errors:
            raise SchemaError("; ".join(errors))
        return self

    @property
    def _in_catalog(self) -> bool:
        return self.source.startswith(CATALOG_PREFIX)

    def _open(self, reader, spec: TableSpec) -> DataFrame:
        if self._in_catalog:
            return reader.table(
                f"{self.source.removeprefix(CATALOG_PREFIX)}.{spec.name}"
            )
        return reader.parquet(f"{self.source}/{spec.name}.parquet")

    def _differences(self, spec: TableSpec) -> list[str]:
        actual_types = dict(self._open(self.spark.read, spec).dtypes)
        return [
            f"{spec.name}.{f.name} is {actual_types.get(f.name, 'missing')}, declared {f.dataType.simpleString()}"
            for f in spec.schema
            if actual_types.get(f.name) != f.dataType.simpleString()
        ]
