"""Steps shared by all loads with surrogate keys: assign keys, validate, quarantine, write."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from ledgermart.operators.constraints import (
    REASON,
    accepted,
    enforce_constraints,
    narrow_decimals,
    rejected,
)
from ledgermart.operators.numbering import highest_key, number_rows
from ledgermart.operators.spreading import partition_count_override
from ledgermart.plans.star import BY_YEAR
from ledgermart.session import run_concurrently
from ledgermart.sources.scratch import Scratch
from ledgermart.sources.tables import PartitionedRows, Table, TableSpec


def last_key(table: Table) -> int:
    """Return the highest surrogate key assigned, or 0 if none. Scans the table unless the last write recorded it."""
    if "last_key" in table.version.notes or not table.folders():
        return table.version.notes.get("last_key", 0)
    return highest_key(table.read(), table.spec.key[0])


class KeyedRows(NamedTuple):
    """Accepted rows, rejected rows, and the highest surrogate key assigned."""

    accepted: DataFrame
    rejected: DataFrame
    last_key: int


def assign_keys_and_validate(
    spec: TableSpec,
    df: DataFrame,
    order_by: Sequence[str],
    scratch: Scratch,
    key_offset: int = 0,
    parents: Mapping[str, DataFrame] | None = None,
) -> KeyedRows:
    """Assign surrogate keys to rows with no rejection reason, and raise if they violate any constraint.

    Keys follow ``order_by``. The input is computed once: numbering materializes it for validation
    and writing. Rejected rows sort last, so that they consume no keys.
    """
    (key_col,) = spec.key
    if REASON not in df.columns:
        df = df.withColumn(REASON, lit(None).cast("string"))
    # Spark compares the first sort key fastest, so use the leading column there rather than just a flag.
    rejected_last = when(isnull(REASON), col(order_by[0])).asc_nulls_last()
    numbered = number_rows(
        narrow_decimals(df, spec),
        [rejected_last, *order_by],
        key_col,
        scratch,
        key_offset,
    )
    accepted_rows = accepted(numbered)
    max_key, _ = run_concurrently(
        accepted_rows.sparkSession,
        lambda: highest_key(accepted_rows, key_col),
        lambda: enforce_constraints(accepted_rows, spec, parents),
    )
    return KeyedRows(accepted_rows, rejected(numbered), max(key_offset, max_key))


def split_large_year_partitions(df: DataFrame) -> PartitionedRows:
    """Split out the ``date_key`` years too large for one task, to be written without a shuffle or sort.

    ``df`` is scanned once per large year, so it must be materialized. ``date_key`` must not be null.
    """
    num_partitions = partition_count_override(df)
    if not num_partitions:
        return PartitionedRows(df)
    date_col = col("date_key")
    counts_by_year = dict(df.groupBy(F.year(date_col)).count().collect())
    large_years = [
        year
        for year, count in counts_by_year.items()
        if count * num_partitions > sum(counts_by_year.values())
    ]
    # A date range predicate is pushed down to the scan, unlike a filter on year().
    large_partitions = {
        str(year): df.filter(date_col.between(date(year, 1, 1), date(year, 12, 31)))
        for year in large_years
    }
    return PartitionedRows(
        df.filter(~F.year(date_col).isin(large_years)), large_partitions
    )


def load_with_surrogate_keys(
    table: Table,
    df: DataFrame,
    order_by: Sequence[str],
    quarantine: Table,
    parents: Mapping[str, DataFrame] | None = None,
    **metadata,
) -> None:
    """Overwrite a table and its quarantine with the result of :func:`assign_keys_and_validate`, unless it raises."""
    with Scratch(table.spark) as scratch:
        keyed = assign_keys_and_validate(
            table.spec, df, order_by, scratch, parents=parents
        )
        rows = (
            split_large_year_partitions(keyed.accepted)
            if table.spec.split_by == BY_YEAR
            else keyed.accepted
        )
        run_concurrently(
            table.spark,
            lambda: table.replace(rows, last_key=keyed.last_key, **metadata),
            lambda: quarantine.replace(keyed.rejected),
        )


def append_new_rows(table: Table, df: DataFrame, business_key: Sequence[str]) -> None:
    """Append rows whose ``business_key`` is new, continuing the surrogate key sequence in business key order.

    ``df`` must be unique on ``business_key``. Existing surrogate keys never change.
    """
    new_rows = df.join(
        table.read().select(*business_key).distinct(), list(business_key), "left_anti"
    )
    with Scratch(table.spark) as scratch:
        table.append(
            number_rows(
                new_rows, business_key, table.spec.key[0], scratch, last_key(table)
            )
        )
