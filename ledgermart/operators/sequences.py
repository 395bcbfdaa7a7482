"""Skew-resistant window calculations over each key's ordered rows.

A window sends all rows for a key to one task. That is safe after aggregating to one row per key
and date, because the date range bounds the partition size. Rows that cannot be aggregated are split
into blocks: windows run within each block, and only one summary row per block is combined across blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    equal_null,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    shiftright,
    zeroifnull,
)

from ledgermart.operators.joins import lookup
from ledgermart.operators.numbering import POSITION, SLICE, sort_into_slices
from ledgermart.sources.scratch import Scratch

BLOCK = "_block"


def cumulative_window(key: str | Sequence[str], order_col: str) -> WindowSpec:
    """Return a window from a key's first row to the current row. ``order_col`` must be unique within the key."""
    return (
        Window.partitionBy(key)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def closing_totals(
    df: DataFrame, key: str, date_col: str, amount_col: str, output_col: str
) -> DataFrame:
    """Return one row per key and date, with the running total through that date.

    The total is null until the key has a non-null amount.
    """
    daily_df = df.groupBy(key, date_col).agg(F.sum(amount_col).alias(output_col))
    return daily_df.withColumn(
        output_col,
        F.sum(output_col)
        .over(cumulative_window(key, date_col))
        .cast(daily_df.schema[output_col].dataType),
    )


def with_closing_total(
    df: DataFrame, key: str, date_col: str, amount_col: str, output_col: str
) -> DataFrame:
    """Join :func:`closing_totals` to every row, so rows with the same key and date share a total."""
    return lookup(
        df,
        closing_totals(df, key, date_col, amount_col, output_col),
        [key, date_col],
        "inner",
    )


def block_id(id_col: str, bits: int = 16) -> Column:
    """Bucket dense, unique integers into blocks of at most ``2 ** bits`` rows."""
    return shiftright(id_col, bits)


def sort_into_blocks(
    df: DataFrame, order_cols: Sequence[Column | str], scratch: Scratch
) -> DataFrame:
    """Materialize ``df`` with a unique ``POSITION`` ordered by ``order_cols`` and a :data:`BLOCK` of bounded size."""
    return (
        sort_into_slices(df, order_cols, scratch)
        .withColumn(BLOCK, block_id(POSITION))
        .drop(SLICE)
    )


def replicate_per_block(
    lookup_df: DataFrame, blocked_df: DataFrame, key: str
) -> DataFrame:
    """Replicate each ``lookup_df`` row once per block that contains its ``key``.

    Joining on the key and :data:`BLOCK` then spreads a hot key across partitions, and any window
    within the blocks can reuse the same shuffle.
    """
    return blocked_df.select(key, BLOCK).distinct().join(lookup_df, key)


def running_sums(
    df: DataFrame,
    key: str,
    block_col: str,
    order_col: str,
    sum_exprs: dict[str, Column],
) -> DataFrame:
    """Add a running total per key for each of ``sum_exprs``, treating nulls as zero.

    ``order_col`` must be unique within a key, and ``block_col`` must be non-decreasing in that order.
    """
    values_df = df.withColumns(sum_exprs)
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        values_df.groupBy(key, block_col)
        .agg(*(F.sum(name).alias(name) for name in sum_exprs))
        .select(
            key,
            block_col,
            *(
                F.sum(name).over(preceding_window).alias(f"_{name}")
                for name in sum_exprs
            ),
        )
        .dropna(how="all", subset=[f"_{name}" for name in sum_exprs])
    )
    block_window = cumulative_window([key, block_col], order_col)
    totals = {name: zeroifnull(f"_{name}") + zeroifnull(name) for name in sum_exprs}
    return (
        values_df.withColumns(
            {name: F.sum(name).over(block_window) for name in sum_exprs}
        )
        .join(offsets_df, [key, block_col], "left")
        .withColumns(totals)
        .select(*df.columns, *sum_exprs)
    )


def number_within_key(
    df: DataFrame, key: str, block_col: Column, order_col: str, output_col: str
) -> DataFrame:
    """Number each key's rows from 1. See :func:`running_sums` for ``block_col`` and ``order_col``."""
    return running_sums(
        df.withColumn(BLOCK, block_col), key, BLOCK, order_col, {output_col: lit(1)}
    ).drop(BLOCK)


def is_run_start(value_col: str, window: WindowSpec) -> Column:
    """Return true for a window's first row and wherever ``value_col`` changes, using null-safe equality."""
    return (row_number().over(window) == 1) | ~equal_null(
        value_col, lag(value_col).over(window)
    )


def number_runs(
    df: DataFrame,
    key: str,
    block_col: Column,
    order_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Number each key's runs of consecutive equal ``value_col`` values from 1 (gaps and islands).

    Runs are first numbered within each block. A block's first run is then merged with the previous
    block's last run if they have the same value.
    """
    block_window = Window.partitionBy(key, BLOCK).orderBy(order_col)
    local_runs_df = (
        df.withColumn(BLOCK, block_col)
        .withColumn(output_col, is_run_start(value_col, block_window))
        .withColumn(
            output_col,
            count_if(output_col).over(cumulative_window([key, BLOCK], order_col)),
        )
    )
    block_summary_df = local_runs_df.groupBy(key, BLOCK).agg(
        F.max(output_col).alias("runs"),
        min_by(value_col, order_col).alias("first"),
        max_by(value_col, order_col).alias("last"),
    )
    key_window = Window.partitionBy(key).orderBy(BLOCK)
    continues_run = (row_number().over(key_window) > 1) & equal_null(
        "first", lag("last").over(key_window)
    )
    offsets_df = (
        block_summary_df.withColumn("new_runs", col("runs") - continues_run.cast("int"))
        .select(
            key,
            BLOCK,
            (F.sum("new_runs").over(cumulative_window(key, BLOCK)) - col("runs")).alias(
                "_shift"
            ),
        )
        .filter(col("_shift") > 0)
    )
    run_number = (col(output_col) + zeroifnull("_shift")).cast("int")
    return local_runs_df.join(offsets_df, [key, BLOCK], "left").select(
        *df.columns, run_number.alias(output_col)
    )
