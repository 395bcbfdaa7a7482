"""Global sorting and row numbering without moving all rows to a single partition."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from ledgermart.operators.spreading import repartition_by_range
from ledgermart.sources.scratch import Scratch

SLICE = "_slice"
POSITION = "_position"
_ORIGIN = "_origin"
_BAND = "_band"


def sort_into_slices(
    df: DataFrame, order_by: Sequence[Column | str], scratch: Scratch
) -> DataFrame:
    """Sort globally and materialize the result with partition ID and position columns.

    :data:`SLICE` identifies consecutive range partitions of similar size. :data:`POSITION` increases
    with the sort order and is contiguous within a partition. Range bounds are sampled, so without
    materialization they could change between evaluations. Ties are broken by input partition ID,
    so even a large group of identical rows is spread across several partitions.
    """
    sorted_df = (
        repartition_by_range(
            df.withColumn(_ORIGIN, spark_partition_id()), *order_by, _ORIGIN
        )
        .sortWithinPartitions(*order_by)
        .drop(_ORIGIN)
    )
    return scratch.freeze(
        sorted_df.withColumns(
            {SLICE: spark_partition_id(), POSITION: monotonically_increasing_id()}
        )
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    scratch: Scratch,
    after: int = 0,
) -> DataFrame:
    """Add unique, consecutive row numbers as ``output_col``, sorted by ``order_by`` and starting at ``after`` + 1.

    Numbering depends only on the sort order, not the input partitioning. One count per partition is
    collected; a row's number is its position in its partition plus the row counts of earlier partitions.
    """
    sorted_df = sort_into_slices(df, order_by, scratch)
    partition_stats = sorted(
        sorted_df.groupBy(SLICE).agg(F.min(POSITION), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = after + 1 - first_position
        after += row_count
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), SLICE)
    return sorted_df.withColumn(output_col, col(POSITION) + offset).drop(
        SLICE, POSITION
    )


def highest_key(df: DataFrame, key: str) -> int:
    """Return the maximum key, after which new rows are numbered, or 0 for an empty table."""
    return df.agg(F.max(key)).first()[0] or 0


def top_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    bucket: Column,
    limit_fn: Callable[[int], int],
    output_col: str,
    scratch: Scratch,
    prefilter: Callable[[int], Column] = lambda _: lit(True),
) -> DataFrame:
    """Return the top ``limit_fn(row_count)`` rows by ``order_by``, numbered from 1 in ``output_col``.

    ``orderBy().limit()`` gathers the result in a single task, which fails when the limit grows with
    the data. Instead, ``bucket`` maps the sort order to a few thousand increasing integers, or null
    for ineligible rows. A histogram identifies the cutoff bucket, and only rows up to and including
    it are sorted. ``prefilter(cutoff_bucket)`` must return a predicate that holds for all those rows
    and is simple enough to be pushed down to the scan.
    """
    histogram = dict(df.groupBy(bucket.alias(_BAND)).count().collect())
    limit = limit_fn(sum(histogram.values()))
    cutoff_bucket, cumulative_count = 0, 0
    for cutoff_bucket in sorted(histogram.keys() - {None}):
        cumulative_count += histogram[cutoff_bucket]
        if cumulative_count >= limit:
            break
    ranked_df = number_rows(
        df.filter(prefilter(cutoff_bucket) & (bucket <= cutoff_bucket)),
        order_by,
        output_col,
        scratch,
    )
    return ranked_df.filter(col(output_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the ``keys`` and ``order_by`` columns of each group's first row, sorted ascending with nulls first.

    Partial aggregation runs before the shuffle, so even a large group shuffles only one row per task.
    """
    return (
        df.groupBy(*keys)
        .agg(F.min(struct(*order_by)).alias("first"))
        .select(*keys, "first.*")
    )
