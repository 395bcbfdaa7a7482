"""The star schema: five dimensions around the account snapshot facts."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.functions.dates import CALENDAR, Calendar
from ledgermart.operators.constraints import OVERFLOW
from ledgermart.operators.joins import star_join
from ledgermart.sources.files import Location
from ledgermart.sources.tables import Table, TableSpec

_CITY_COLUMNS = (
    "city_name VARCHAR(100), region VARCHAR(100), population INT, east_west VARCHAR(1)"
)

MEASURES = """balance DECIMAL(18,2),
    inflow_count BIGINT NOT NULL, inflow_amount DECIMAL(18,2) NOT NULL,
    outflow_count BIGINT NOT NULL, outflow_amount DECIMAL(18,2) NOT NULL,
    atm_outflow_count BIGINT NOT NULL, atm_outflow_amount DECIMAL(18,2) NOT NULL"""

BY_YEAR = "year(date_key) AS year"

DIM_DATE = TableSpec(
    "dim_date",
    """date_key DATE NOT NULL, day TINYINT NOT NULL, day_suffix VARCHAR(2) NOT NULL,
    weekday TINYINT NOT NULL, weekday_name VARCHAR(10) NOT NULL, is_weekend BOOLEAN NOT NULL,
    is_holiday BOOLEAN NOT NULL, holiday_text VARCHAR(64), dow_in_month TINYINT NOT NULL,
    day_of_year SMALLINT NOT NULL, week_of_month TINYINT NOT NULL, week_of_year TINYINT NOT NULL,
    iso_week_of_year TINYINT NOT NULL, month TINYINT NOT NULL, month_name VARCHAR(10) NOT NULL,
    quarter TINYINT NOT NULL, quarter_name VARCHAR(6) NOT NULL, year INT NOT NULL,
    mmyyyy VARCHAR(6) NOT NULL, month_year VARCHAR(7) NOT NULL,
    first_day_of_month DATE NOT NULL, last_day_of_month DATE NOT NULL,
    first_day_of_quarter DATE NOT NULL, last_day_of_quarter DATE NOT NULL,
    first_day_of_year DATE NOT NULL, last_day_of_year DATE NOT NULL,
    first_day_of_next_month DATE NOT NULL, first_day_of_next_year DATE NOT NULL""",
    key=("date_key",),
)
DIM_CURRENCY = TableSpec(
    "dim_currency",
    """currency_key BIGINT NOT NULL, currency_id BIGINT NOT NULL, code VARCHAR(5), name VARCHAR(100),
    short_name VARCHAR(20), country_name VARCHAR(100)""",
    key=("currency_key",),
)
DIM_EMPLOYEE = TableSpec(
    "dim_employee",
    f"""employee_key BIGINT NOT NULL, employee_id BIGINT NOT NULL, first_name VARCHAR(100) NOT NULL,
    last_name VARCHAR(100) NOT NULL, national_id_number VARCHAR(15), job_title VARCHAR(50),
    date_of_birth DATE, marital_status VARCHAR(1), gender VARCHAR(1), hire_date DATE, {_CITY_COLUMNS}""",
    key=("employee_key",),
)
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    f"""customer_key BIGINT NOT NULL, customer_id BIGINT NOT NULL, first_name VARCHAR(100) NOT NULL,
    last_name VARCHAR(100) NOT NULL, gender VARCHAR(1), national_id_number VARCHAR(15),
    date_of_birth DATE, region_name VARCHAR(100), phone_number VARCHAR(20),
    is_active BOOLEAN NOT NULL, {_CITY_COLUMNS}""",
    key=("customer_key",),
)
DIM_ACCOUNT = TableSpec(
    "dim_account",
    """account_key BIGINT NOT NULL, account_id BIGINT NOT NULL, account_number VARCHAR(20),
    allowed_overdraft DECIMAL(10,3)""",
    key=("account_key",),
)

MEMBER_KEYS = ("customer_key", "currency_key", "employee_key", "account_key")


def _build_fact_spec(name: str) -> TableSpec:
    key_columns = ", ".join(
        f"{key} BIGINT NOT NULL" for key in ("fact_key", *MEMBER_KEYS)
    )
    return TableSpec(
        name,
        f"{key_columns}, date_key DATE NOT NULL, {MEASURES}",
        key=("fact_key",),
        split_by=BY_YEAR,
    )


FACT_MONTHLY = _build_fact_spec("fact_account_monthly")
FACT_DAILY = _build_fact_spec("fact_account_daily")
FACT_LEGACY = _build_fact_spec("fact_account_legacy")

LEDGER_INTAKE = TableSpec(
    "ledger_intake",
    f"""account_id BIGINT NOT NULL, date_key DATE NOT NULL, net DECIMAL(28,2),
    inflow_count BIGINT, inflow_amount DECIMAL(18,2), outflow_count BIGINT, outflow_amount DECIMAL(18,2),
    atm_outflow_count BIGINT, atm_outflow_amount DECIMAL(18,2), {OVERFLOW} STRING, reading BIGINT""",
    split_by="if(reading IS NULL, string(year(date_key)), 'totals') AS year",
)


def get_business_key(dimension: TableSpec) -> str:
    """Return the name of the column that identifies a dimension's members in the source system."""
    return dimension.key[0].replace("_key", "_id")


class Warehouse:
    """The star schema's tables under one location, in a ``dimension`` and a ``fact`` namespace.

    Each grain has its own fact table to avoid double counting flows. The six flow measures are fully
    additive; the balance is semi-additive and must not be summed over time. Only a load that
    initializes the warehouse passes a ``calendar``.
    """

    def __init__(
        self, spark: SparkSession, location: str, calendar: Calendar | None = None
    ):
        self.spark = spark
        self.location = location
        self._calendar = calendar
        self.dimensions = self._named(
            "dimension", DIM_DATE, DIM_CURRENCY, DIM_EMPLOYEE, DIM_CUSTOMER, DIM_ACCOUNT
        )
        self.facts = self._named("fact", FACT_MONTHLY, FACT_DAILY, FACT_LEGACY)
        (
            self.dim_date,
            self.dim_currency,
            self.dim_employee,
            self.dim_customer,
            self.dim_account,
        ) = self.dimensions
        self.fact_monthly, self.fact_daily, self.fact_legacy = self.facts
        self.member_dimensions = self.dimensions[1:]
        self.namespaces = {"dimension": self.dimensions, "fact": self.facts}
        self.intake = self.table("control", LEDGER_INTAKE)

    @cached_property
    def calendar(self) -> Calendar:
        """The configured calendar, falling back to the stored date dimension's range, then to the default."""
        if self._calendar or not self.dim_date.folders():
            return self._calendar or CALENDAR
        first_year, last_year = (
            self.dim_date.read().agg(F.min("year"), F.max("year")).first()
        )
        return Calendar(first_year, last_year - first_year + 1)

    def table(self, namespace: str, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.location}/{namespace}", spec)

    def quarantine(self, table: Table) -> Table:
        """Return the table holding the rows rejected by the latest load of ``table``, with reject reasons."""
        if table in self.facts:
            columns = f"account_id BIGINT, date_key DATE, {MEASURES}"
        else:
            columns = table.spec.schema[1:].toDDL()
        partition_expr = BY_YEAR if table is self.fact_daily else None
        return self.table(
            "quarantine",
            TableSpec(
                table.spec.name,
                f"{columns}, reason STRING NOT NULL",
                (),
                partition_expr,
            ),
        )

    def quarantines(self) -> list[Table]:
        return [
            self.quarantine(table) for table in (*self.member_dimensions, *self.facts)
        ]

    def create(self) -> None:
        """Create the namespaces, drop and recreate every table, and clear the state of earlier loads.

        Facts are recreated before dimensions to preserve referential integrity throughout.
        """
        for namespace in ("fact", "dimension"):
            Location(self.spark, f"{self.location}/{namespace}").make_folder()
            for table in self.namespaces[namespace]:
                table.create()
        for table in (*self.quarantines(), self.intake):
            if table.version.number:
                table.create()

    def parents(self) -> dict[str, DataFrame]:
        """Map each of a fact's five foreign keys to the dimension it references."""
        return {table.spec.key[0]: table.read() for table in self.dimensions}

    def key_map(self, dimension: Table) -> DataFrame:
        """Return a dimension's surrogate key and business key columns."""
        return dimension.read().select(
            *dimension.spec.key, get_business_key(dimension.spec)
        )

    def current_keys(self, dimension: Table) -> DataFrame:
        """Return the highest surrogate key for each business key."""
        (surrogate_key,) = dimension.spec.key
        if dimension.version.notes.get("ids_are_unique"):
            return self.key_map(dimension)
        return (
            self.key_map(dimension)
            .groupBy(get_business_key(dimension.spec))
            .agg(F.max(surrogate_key).alias(surrogate_key))
        )

    def with_ids(self, facts: DataFrame, *dimensions: Table) -> DataFrame:
        """Add business keys to ``facts`` from the given dimensions (default: all four member dimensions)."""
        return with_ids(
            facts,
            {
                table.spec.key[0]: table.read()
                for table in dimensions or self.member_dimensions
            },
        )

    def register(self, prefix: str = "") -> None:
        """Register the tables as the SQL views ``<prefix>dimension.*`` and ``<prefix>fact.*``.

        The prefix is persisted in the warehouse, and every later load refreshes the views when it commits.
        """
        if f"prefix={prefix}" not in self._names.names():
            self._names.add_file(f"prefix={prefix}", "")
        for table in (*self.dimensions, *self.facts):
            self._refresh_views(table)

    @cached_property
    def _names(self) -> Location:
        return Location(self.spark, f"{self.location}/control/sql_names")

    def _named(self, namespace: str, *specs: TableSpec) -> tuple[Table, ...]:
        return tuple(
            Table(self.spark, f"{self.location}/{namespace}", spec, self._refresh_views)
            for spec in specs
        )

    def _refresh_views(self, table: Table) -> None:
        for marker_name in self._names.names():
            namespace = marker_name.removeprefix("prefix=") + (
                "fact" if table in self.facts else "dimension"
            )
            namespace_path = f"{self.location}/control/namespaces/{namespace}"
            folders = ",".join(table.version.folders)
            query = (
                f"SELECT * FROM parquet.`{table.path}/{{{folders}}}`"
                if folders
                else table.spec.empty_query
            )
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{namespace_path}'"
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW `{namespace}`.{table.spec.name} AS {query}"
            )


def with_ids(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Add the business key for each given surrogate key, or null where that key is null or unmatched."""
    return star_join(
        facts,
        {
            key: df.select(key, key.replace("_key", "_id"))
            for key, df in dimensions.items()
        },
    )
