"""Integrity constraint checks. Parquet enforces no constraints, so loads validate them before writing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, DecimalType, LongType, StructField, VarcharType

from ledgermart.operators.joins import union_all
from ledgermart.session import run_concurrently
from ledgermart.sources.tables import TableSpec

REASON = "reason"
OVERFLOW = "_overflow"


class ConstraintError(ValueError):
    """Raised when rows fail validation. ``violations`` maps each violated constraint to its row count."""

    def __init__(self, table: str, violations: dict[str, int]):
        details = ", ".join(
            f"{rule} ({count} rows)" for rule, count in sorted(violations.items())
        )
        super().__init__(f"{table} refused: {details}")
        self.violations = violations


def allowed_size(field: StructField) -> int | None:
    """Return the maximum code points for a varchar, the maximum integer digits for a decimal, or None."""
    if isinstance(field.dataType, VarcharType):
        return field.dataType.length
    if isinstance(field.dataType, DecimalType):
        return field.dataType.precision - field.dataType.scale
    return None


def constraint_violations(spec: TableSpec, columns: Sequence[str]) -> Column:
    """Describe a row's not-null, length and precision violations of ``spec`` in ``columns``; null if none."""
    checks = {}
    for field in spec.declared:
        if field.name not in columns:
            continue
        name, size = field.name, allowed_size(field)
        if not field.nullable:
            checks[f"{name} is missing"] = f"`{name}` IS NULL"
        if isinstance(field.dataType, VarcharType):
            checks[f"{name} exceeds {size} characters"] = f"length(`{name}`) > {size}"
        if isinstance(field.dataType, DecimalType):
            checks[f"{name} exceeds {size} digits"] = f"abs(`{name}`) >= {10**size}"
    reasons_sql = "".join(
        f", if({condition}, '{rule}', NULL)" for rule, condition in checks.items()
    )
    return expr(
        f"if({' OR '.join(checks.values()) or 'false'}, concat_ws('; '{reasons_sql}), NULL)"
    )


def add_reject_reason(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a :data:`REASON` column listing each row's constraint violations, or null for valid rows."""
    return df.withColumn(REASON, constraint_violations(spec, df.columns))


def narrow_decimals(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast wide decimals to their declared precision, recording overflows for :func:`enforce_constraints`.

    Sums produce decimals with more than 18 digits, which Spark sorts, shuffles and writes several
    times more slowly. A plain cast would fail even on rows that will never be written.
    """
    dtypes = dict(df.dtypes)
    decimal_types = {
        f.name: f.dataType.simpleString()
        for f in spec.schema
        if isinstance(f.dataType, DecimalType)
    }
    wide_cols = [
        name
        for name, declared in decimal_types.items()
        if dtypes.get(name, declared) != declared
    ]
    overflow = constraint_violations(spec, wide_cols)
    return df.withColumns(
        {name: col(name).try_cast(decimal_types[name]) for name in wide_cols}
        | {OVERFLOW: coalesce(OVERFLOW, overflow) if OVERFLOW in dtypes else overflow}
    )


def accepted(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter(isnull(REASON)).drop(REASON)


def rejected(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter(isnotnull(REASON))


def key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys as ``key_value`` strings with their ``row_count``.

    All rows with a null in the key are reported together under a null ``key_value``.
    """
    is_complete = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in key_cols))
    counts = df.groupBy(
        *(when(is_complete, col(name)).alias(name) for name in key_cols)
    ).count()
    key_string = concat_ws("|", *(col(name).cast("string") for name in key_cols))
    return counts.filter((col("count") > 1) | ~is_complete).select(
        when(is_complete, key_string).alias("key_value"),
        col("count").alias("row_count"),
    )


def _key_bitmask(key: Column) -> Column:
    """Aggregate the keys in a :func:`_bitmask_bucket` into a bitmask with one bit per key."""
    return zeroifnull(
        bit_or(
            call_function("shiftleft", lit(1).cast("bigint"), pmod(key, 64).cast("int"))
        )
    )


def _bitmask_bucket(key: Column) -> Column:
    """Return the key's bucket. Surrogate keys and dates are dense, so they are packed 64 per shuffled row."""
    return shiftright(key, 6)


def count_invalid_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return partial ``row_count`` values that sum to the number of null keys and extra occurrences of a key."""
    if len(key_cols) > 1 or df.schema[key_cols[0]].dataType != LongType():
        return key_violations(df, key_cols).selectExpr(
            "row_count - int(key_value IS NOT NULL) AS row_count"
        )
    key = col(key_cols[0])
    invalid_count = (F.count("*") - bit_count(_key_bitmask(key))).alias("row_count")
    return (
        df.groupBy(_bitmask_bucket(key))
        .agg(invalid_count)
        .filter("row_count > 0")
        .select("row_count")
    )


def find_violated_foreign_keys(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> list[str]:
    """Return the integer or date foreign key columns that contain orphan values.

    The check is exact, but much cheaper than :func:`find_orphan_keys` because only bitmasks are shuffled.
    """
    fk_cols = list(parents)
    key_exprs = [
        (
            f"unix_date(`{name}`)"
            if df.schema[name].dataType == DateType()
            else f"`{name}`"
        )
        for name in fk_cols
    ]
    child_keys = df.selectExpr(
        f"posexplode(array({', '.join(key_exprs)})) AS (reference, key)", "true AS used"
    )
    parent_keys = (
        parent.selectExpr(
            f"{index} AS reference", f"{key_exprs[index]} AS key", "false AS used"
        )
        for index, parent in enumerate(parents.values())
    )
    key, is_child = col("key"), col("used")
    violations = (
        union_all([child_keys, *parent_keys])
        .groupBy("reference", _bitmask_bucket(key))
        .agg(
            _key_bitmask(when(is_child, key)).alias("used"),
            _key_bitmask(when(~is_child, key)).alias("known"),
        )
        .filter("used & ~known <> 0")
    )
    return [
        fk_cols[row.reference]
        for row in violations.select("reference").distinct().collect()
    ]


def find_orphan_keys(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``column_name``, ``missing_value`` and ``row_count`` for foreign key values with no parent row.

    ``parents`` maps each foreign key column to its parent table, which must use the same column name.
    Nulls are not violations. Values in all columns are counted in a single scan, so the anti join
    processes each distinct value only once.
    """
    counts = df.groupingSets([[name] for name in parents], *parents).count()
    names_sql = ", ".join(f"if(`{name}` IS NULL, NULL, '{name}')" for name in parents)
    values_sql = ", ".join(f"string(`{name}`)" for name in parents)
    child_keys = counts.selectExpr(
        f"coalesce({names_sql}) AS column_name",
        f"coalesce({values_sql}) AS missing_value",
        "count AS row_count",
    ).dropna()
    parent_keys = union_all(
        parent.selectExpr(
            f"'{name}' AS column_name", f"string(`{name}`) AS missing_value"
        )
        for name, parent in parents.items()
    )
    return child_keys.join(parent_keys, ["column_name", "missing_value"], "left_anti")


def null_counts(df: DataFrame, columns: Sequence[str], id_column: str) -> DataFrame:
    """Return each column's ``row_count``, ``null_count`` and lowest ID with a null value, in a single scan."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            F.min(when(isnull(name), col(id_column))).alias("first_id"),
        )
        for name in columns
    )
    return df.agg(array(*column_stats).alias("findings")).select(inline("findings"))


def enforce_constraints(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame] | None = None
) -> None:
    """Raise :class:`ConstraintError` if ``df`` violates a constraint in ``spec`` or a foreign key to ``parents``."""
    invalid_counts, orphan_counts = run_concurrently(
        df.sparkSession,
        lambda: _count_invalid_rows(df, spec),
        lambda: _count_orphaned_rows(df, parents or {}),
    )
    if invalid_counts or orphan_counts:
        raise ConstraintError(spec.name, invalid_counts | orphan_counts)


def _count_invalid_rows(df: DataFrame, spec: TableSpec) -> dict[str, int]:
    reason = constraint_violations(spec, df.columns)
    if OVERFLOW in df.columns:
        reason = coalesce(OVERFLOW, reason)
    violations = [
        rejected(df.select(reason.alias(REASON))).selectExpr(REASON, "1L AS row_count")
    ]
    if spec.key:
        rule = f"{', '.join(spec.key)} is null or repeated"
        violations.append(
            count_invalid_keys(df, spec.key).select(
                lit(rule).alias(REASON), "row_count"
            )
        )
    return dict(union_all(violations).groupBy(REASON).sum("row_count").collect())


def _count_orphaned_rows(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> dict[str, int]:
    violated_cols = find_violated_foreign_keys(df, parents) if parents else []
    if not violated_cols:
        return {}
    orphans = (
        find_orphan_keys(df, {name: parents[name] for name in violated_cols})
        .groupBy("column_name")
        .sum("row_count")
    )
    return {f"{name} has no parent": count for name, count in orphans.collect()}
