"""Sketches for approximate distinct counts that can be persisted and merged."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    isnotnull,
    spark_partition_id,
    when,
    xxhash64,
)

_LANES = 512

# 2^14 registers take at most 16 kB and give a standard error of about 0.8%.
_LOG2_REGISTERS = 14


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values.

    Values are hashed first, because the sketch supports few input types and would skip empty strings.
    """
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _LOG2_REGISTERS)


def lane() -> Column:
    """Return a salt key for two-stage aggregation, so that no single task merges all the sketches."""
    return (spark_partition_id() % _LANES).alias("lane")
