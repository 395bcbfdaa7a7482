"""Shared runtime utilities for the corpus jobs: size-bounded Arrow batches and scratch space."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermart.llm.kernels.arrays import (
    balanced_row_ranges,
    lengths_to_offsets,
    run_offsets,
)
from ledgermart.sources.scratch import Scratch
from ledgermart.sources.shipping import ship_library

# Result columns keyed by name, as Arrow arrays, NumPy arrays or lists.
Columns = Mapping[str, object]

# Target amount of text per batch, which bounds task memory.
BATCH_BYTES = 1 << 20

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class Workspace(Scratch):
    """Scratch space for steps whose shuffles are as large as the corpus.

    Materialized data survives executor loss, so its upstream shuffle files are cleaned up
    immediately. Peak shuffle disk usage is then that of the largest step, not the sum of all steps.
    """

    def freeze(self, df: DataFrame) -> DataFrame:
        with _override_conf(df.sparkSession, _MATERIALIZE_CONF):
            return super().freeze(df)


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize a result so that it outlives the workspace in which it was computed."""
    return Workspace(df.sparkSession).freeze(df)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    size: int = BATCH_BYTES,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to each partition, as batches of whole rows with about ``size`` bytes or items in ``sized_by``."""

    def rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                batch[start:end]
                for start, end in balanced_row_ranges(
                    _size_offsets(batch[sized_by]), size
                )
            )

    return _map_in_arrow(df, lambda batches: func(rebatch(batches)), schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = BATCH_BYTES,
    sized_by: str = "text",
) -> DataFrame:
    """Like :func:`map_partitions`, but call ``func`` once per batch."""
    return map_partitions(df, partial(map, func), schema, size, sized_by)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str,
) -> DataFrame:
    """Like :func:`map_batches`, but each batch holds complete groups, sorted by the integer ``key``.

    Groups must be of bounded size. Unlike ``applyInArrow``, this processes many small groups per call.
    """

    def rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            starts = run_offsets(batch[key].to_numpy())[:-1]
            for first, last in balanced_row_ranges(
                _size_offsets(batch[sized_by])[starts], BATCH_BYTES
            ):
                yield batch[starts[first] : starts[last]]
            pending = [batch[starts[-1] :]]
        yield from pending

    return _map_in_arrow(
        df.repartition(key).sortWithinPartitions(key),
        lambda batches: map(func, rebatch(batches)),
        schema,
    )


def _map_in_arrow(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_array(values, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [to_array(columns[field.name], field.type) for field in arrow_schema],
                arrow_schema,
            )

    return df.mapInArrow(process_partition, schema)


def _size_offsets(values: pa.Array) -> np.ndarray:
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return lengths_to_offsets(sizes.fill_null(0).to_numpy())


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
