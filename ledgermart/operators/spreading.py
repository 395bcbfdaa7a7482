"""Repartitioning that scales the partition count, rather than the partition size, with the input.

By default, Spark coalesces shuffle partitions to a target size in compressed bytes and never exceeds the
session's configured partition count. Rows of keys and amounts compress so well that one task can receive
millions of them, and every aggregate and sort in that task holds its own uncompressed copy.
"""

import math

from pyspark.sql import Column, DataFrame

# About half a million ledger rows in Parquet.
BYTES_PER_TASK = 8 * 2**20


def estimate_partitions(df: DataFrame) -> int:
    """Estimate a partition count from the sizes of the source tables of ``df``, without running a job.

    Leaf sizes are summed because Spark estimates a join's size as the product of its inputs.
    Tables of unknown size are ignored.
    """
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return math.ceil(
        sum(size for size in sizes if size < default_size) / BYTES_PER_TASK
    )


def partition_count_override(df: DataFrame) -> int | None:
    """Return the result of :func:`estimate_partitions`, or None to let Spark choose.

    No override is needed if the estimate exceeds neither the default parallelism nor the shuffle partition count.
    """
    spark = df.sparkSession
    num_partitions = estimate_partitions(df)
    threshold = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return num_partitions if num_partitions > threshold else None


def repartition_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` so that downstream aggregates, windows and joins share one shuffle.

    The partition count comes from :func:`partition_count_override`.
    """
    num_partitions = partition_count_override(df)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def repartition_by_range(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition by ``order``, with the partition count from :func:`partition_count_override`."""
    num_partitions = partition_count_override(df)
    return (
        df.repartitionByRange(num_partitions, *order)
        if num_partitions
        else df.repartitionByRange(*order)
    )
