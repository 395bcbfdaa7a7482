"""Pre-load validation of the source tables against the warehouse's integrity constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from ledgermart.functions.dates import CALENDAR, Calendar
from ledgermart.operators.constraints import (
    allowed_size,
    key_violations,
    find_orphan_keys,
    null_counts,
)
from ledgermart.operators.joins import union_all
from ledgermart.plans.dimensions import build_date_spine
from ledgermart.plans.star import (
    DIM_ACCOUNT,
    DIM_CURRENCY,
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    FACT_MONTHLY,
)
from ledgermart.sources import bank as tables
from ledgermart.sources.bank import Bank
from ledgermart.sources.scratch import Scratch
from ledgermart.sources.tables import Table, TableSpec

CANDIDATE_KEYS = {
    "dimension_key": (tables.STORED_DIM_ACCOUNT, ["account_key"]),
    "dimension_account": (tables.STORED_DIM_ACCOUNT, ["account_id"]),
    "extract_account": (tables.ACCOUNT_EXTRACT, ["account_id", "extract_date"]),
    "account_number": (tables.ACCOUNT, ["account_number"]),
    "national_id": (tables.CUSTOMER, ["national_id_number"]),
}

# Each foreign key column has the same name as its parent table's primary key.
PARENT_TABLES = {
    tables.LEDGER: (tables.ACCOUNT, tables.EMPLOYEE, tables.LOCATION),
    tables.ACCOUNT: (tables.CUSTOMER, tables.CURRENCY, tables.EMPLOYEE),
    tables.CUSTOMER: (tables.CITY,),
    tables.EMPLOYEE: (tables.CITY,),
    tables.LOCATION: (tables.LOCATION_TYPE,),
}

REQUIRED_COLUMNS = {
    tables.CUSTOMER: ("first_name", "last_name", "is_active"),
    tables.EMPLOYEE: ("first_name", "last_name"),
    tables.ACCOUNT: ("customer_id", "currency_id", "employee_id"),
    tables.LEDGER: ("account_id", "transaction_date", "employee_id", "location_id"),
}

# Maps each source table to the dimension that declares the maximum lengths of its string columns.
TEXT_TARGETS = {
    tables.CUSTOMER: DIM_CUSTOMER,
    tables.EMPLOYEE: DIM_EMPLOYEE,
    tables.ACCOUNT: DIM_ACCOUNT,
    tables.CURRENCY: DIM_CURRENCY,
    tables.CITY: DIM_CUSTOMER,
}

OVERSIZED_VALUES = TableSpec(
    "oversized_values",
    "table_name STRING, column_name STRING, id BIGINT, allowed_size INT, size INT",
)


def _with_label(df: DataFrame, column: str, label: str) -> DataFrame:
    return df.select(lit(label).alias(column), "*")


def find_duplicate_keys(bank: Bank) -> DataFrame:
    """Find duplicate and null values in each of the :data:`CANDIDATE_KEYS`."""
    return union_all(
        _with_label(key_violations(bank.read(spec), key), "check_name", name)
        for name, (spec, key) in CANDIDATE_KEYS.items()
    )


def find_orphan_references(bank: Bank, calendar: Calendar = CALENDAR) -> DataFrame:
    """Find foreign keys missing from their parent table, and transaction dates outside the calendar."""
    orphan_dfs = []
    for spec, parent_specs in PARENT_TABLES.items():
        parents = {parent.key[0]: bank.read(parent) for parent in parent_specs}
        if spec is tables.LEDGER:
            date_spine = build_date_spine(
                bank.spark, calendar.first_day, calendar.last_day
            )
            parents["transaction_date"] = date_spine.toDF("transaction_date")
        orphan_dfs.append(
            _with_label(
                find_orphan_keys(bank.read(spec), parents), "table_name", spec.name
            )
        )
    return union_all(orphan_dfs)


def count_missing_values(bank: Bank) -> DataFrame:
    """Count the nulls in each of the :data:`REQUIRED_COLUMNS`."""
    counts = union_all(
        _with_label(
            null_counts(bank.read(spec), columns, spec.schema.names[0]),
            "table_name",
            spec.name,
        )
        for spec, columns in REQUIRED_COLUMNS.items()
    )
    return counts.withColumn("passed", col("null_count") == 0)


def oversized_values(bank: Bank, violations: Table, scratch: Scratch) -> DataFrame:
    """Return one summary row per size rule and write each oversized value to ``violations``.

    An account's turnover is an upper bound on every sum that a fact can hold for it, so if the
    turnover fits the facts' decimal precision, none of those sums can overflow.
    """
    turnover = bank.ledger.groupBy("account_id").agg(
        F.sum(F.abs("amount")).alias("amount")
    )
    integer_digits = length(floor("amount").cast("string"))
    size_dfs = [
        _measure_value_sizes(
            turnover,
            tables.LEDGER,
            {
                "amount": (
                    allowed_size(FACT_MONTHLY.declared["balance"]),
                    integer_digits,
                )
            },
        )
    ]
    for spec, target in TEXT_TARGETS.items():
        string_columns = [
            field.name for field in spec.schema if field.dataType == StringType()
        ]
        rules = {
            name: (allowed_size(target.declared[name]), length(name))
            for name in string_columns
        }
        size_dfs.append(_measure_value_sizes(bank.read(spec), spec, rules))

    # Valid values are aggregated into one row per rule; oversized values keep their id.
    rule_columns = ["table_name", "column_name", "allowed_size"]
    violating_id = when(col("size") > col("allowed_size"), col("id")).alias("id")
    max_sizes = scratch.freeze(
        union_all(size_dfs)
        .groupBy(*rule_columns, violating_id)
        .agg(F.max("size").alias("size"))
    )
    violations.replace(max_sizes.filter(isnotnull("id")))
    return max_sizes.groupBy(rule_columns).agg(
        F.max("size").alias("largest_size"), count("id").alias("violation_count")
    )


def _measure_value_sizes(
    df: DataFrame, spec: TableSpec, rules: dict[str, tuple[int, Column]]
) -> DataFrame:
    """Return one row per value and rule, plus a null-size row per rule so that empty tables are still reported."""
    placeholder_row = df.sparkSession.range(1, numPartitions=1).drop("id")
    size_structs = (
        struct(
            lit(name).alias("column_name"),
            lit(size_limit).alias("allowed_size"),
            size.alias("size"),
        )
        for name, (size_limit, size) in rules.items()
    )
    return df.unionByName(placeholder_row, allowMissingColumns=True).select(
        lit(spec.name).alias("table_name"),
        col(spec.schema.names[0]).alias("id"),
        inline(array(*size_structs)),
    )
