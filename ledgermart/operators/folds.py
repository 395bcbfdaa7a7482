"""Rules in which every step depends on the one before, for keys with any number of steps.

Such a rule cannot be split, so the caller first rules out, in parallel, the steps that cannot
matter. The rest stream past the rule once, in order. The sort spills, and only one Arrow batch and
one state are held at a time, so a long key costs time but neither memory nor further jobs.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermart.sources.shipping import ship_library

_RESULTS_PER_BATCH = 10_000


def fold_in_order(
    rows: DataFrame,
    key: str,
    order: str,
    values: Sequence[str],
    rule: Callable[[Iterable[tuple]], tuple],
    result: str,
) -> DataFrame:
    """One row per ``key``, with the columns ``result`` (DDL) that ``rule`` makes of its ``values`` in ``order``."""
    ship_library(rows.sparkSession)
    schema = StructType([rows.schema[key], *StructType.fromDDL(result)])
    fields = to_arrow_schema(schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            [column.to_pylist() for column in batch.columns] for batch in batches
        )
        steps = (step for keys, *others in columns for step in zip(keys, zip(*others)))
        results = (
            (owner, *rule(map(itemgetter(1), own)))
            for owner, own in groupby(steps, itemgetter(0))
        )
        while portion := list(islice(results, _RESULTS_PER_BATCH)):
            yield pa.record_batch([*map(list, zip(*portion))], fields)

    return (
        rows.repartition(key)
        .sortWithinPartitions(key, order)
        .select(key, *values)
        .mapInArrow(fold, schema)
    )
