"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place loses the table if the job fails, and cannot work when the
new rows are derived from the old ones. Instead, every write goes to a new folder and is committed
by a small version file that lists the folders that make up the table::

    <table>/data/<write id>/[<partition>/]*.parquet
    <table>/versions/0000000007.json

Until that file exists, readers see the previous version. Data files are never modified or
deleted, so a DataFrame stays pinned to the version it was read from. Each table supports one writer.
"""

import json
import logging
from collections import Counter
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from functools import cached_property, partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, VarcharType

from ledgermart.session import run_concurrently
from ledgermart.sources.files import Location

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, key and partitioning.

    ``columns`` is DDL and may use ``NOT NULL`` and ``VARCHAR(n)``, which
    :mod:`ledgermart.operators.constraints` validates. ``split_by`` is an aliased, low-cardinality
    SQL expression, such as ``year(date_key) AS year``. Each value defines a partition, which has
    its own folder and can be overwritten independently.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    split_by: str | None = None

    @cached_property
    def declared(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @cached_property
    def schema(self) -> StructType:
        """The Parquet storage schema: all columns nullable, with ``VARCHAR(n)`` widened to ``STRING``."""
        return StructType(
            [
                StructField(
                    f.name,
                    StringType() if isinstance(f.dataType, VarcharType) else f.dataType,
                )
                for f in self.declared
            ]
        )

    def align(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the declared columns, order and types. Missing nullable columns are set to null.

        A value that cannot be cast to its declared type fails the job, regardless of ANSI mode.
        """
        actual_types = dict(df.dtypes)
        missing = [
            f.name
            for f in self.declared
            if not f.nullable and f.name not in actual_types
        ]
        if missing:
            raise ValueError(
                f"rows for {self.name} lack the required columns {missing}"
            )
        return df.selectExpr(
            *(self._as_declared(f, actual_types.get(f.name)) for f in self.schema)
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.sql(self.empty_query)

    @property
    def empty_query(self) -> str:
        return f"SELECT {', '.join(self._as_declared(f, None) for f in self.schema)} WHERE false"

    def _as_declared(self, column: StructField, actual_type: str | None) -> str:
        name = f"`{column.name}`"
        declared_type = column.dataType.simpleString()
        if actual_type == declared_type:
            return name
        if actual_type is None:
            return f"CAST(NULL AS {declared_type}) AS {name}"
        error_expr = (
            f"raise_error('{self.name}.{column.name} does not fit {declared_type}')"
        )
        return f"coalesce(try_cast({name} AS {declared_type}), if({name} IS NULL, NULL, {error_expr})) AS {name}"


@dataclass(frozen=True)
class TableVersion:
    """A committed table version: its data folders and the ID of the last batch they include.

    ``notes`` holds metadata that the writer saves for its next run, such as the maximum key.
    """

    number: int = 0
    columns: str = ""
    folders: list[str] = field(default_factory=list)
    batch: int | None = None
    notes: dict = field(default_factory=dict)


@dataclass(frozen=True)
class PartitionedRows:
    """Rows to write, with some complete partitions supplied separately in ``apart``, keyed by ``split_by`` value.

    Those partitions are written directly to their folders. Only ``rest`` is sorted by partition,
    which buffers each task's rows in memory.
    """

    rest: DataFrame
    apart: dict[str, DataFrame] = field(default_factory=dict)


def part_of(folder: str) -> str:
    return folder.partition("=")[2]


class Table:
    """A versioned table that reads as empty until first written. ``on_publish`` is called after each commit."""

    def __init__(
        self,
        spark: SparkSession,
        parent: str,
        spec: TableSpec,
        on_publish: Callable[["Table"], None] | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.path = f"{parent}/{spec.name}"
        self._on_publish = on_publish
        self._known: TableVersion | None = None
        self._opened: dict[tuple[str, ...], DataFrame] = {}

    @cached_property
    def _versions(self) -> Location:
        return Location(self.spark, f"{self.path}/versions")

    @property
    def version(self) -> TableVersion:
        """The latest committed version."""
        if (
            self._known is None
            or (self._versions / f"{self._known.number + 1:010d}.json").exists()
        ):
            version_files = self._versions.names()
            latest = (
                json.loads((self._versions / version_files[-1]).read_text())
                if version_files
                else {}
            )
            self._known, self._opened = TableVersion(**latest), {}
        return self._known

    def includes(self, batch: int) -> bool:
        """Return whether ``batch`` is already committed. Batch IDs increase monotonically."""
        last_batch = self.version.batch
        return last_batch is not None and batch <= last_batch

    def parts(self) -> set[str]:
        """Return the table's partition values as strings."""
        return {part_of(name) for name in self.version.folders}

    def folders(
        self, partition_filter: Callable[[str], bool] = lambda _: True
    ) -> list[str]:
        """Return the current version's data folders, optionally filtered by partition value."""
        return [
            f"{self.path}/{name}"
            for name in self.version.folders
            if partition_filter(part_of(name))
        ]

    def retired_folders(self) -> list[str]:
        """Return folders not referenced by the current version, for a retention job to delete between loads."""
        write_ids = Location(self.spark, f"{self.path}/data").names()
        all_folders = {
            folder
            for write_id in write_ids
            for folder in self._folders_of(f"data/{write_id}")
        }
        return [
            f"{self.path}/{name}"
            for name in sorted(all_folders.difference(self.version.folders))
        ]

    def read(self) -> DataFrame:
        return self.read_parts(lambda _: True)

    def read_parts(self, partition_filter: Callable[[str], bool]) -> DataFrame:
        """Read the partitions matching ``partition_filter``. The others are pruned before file listing."""
        return self._read_files(self.folders(partition_filter))

    def create(self) -> None:
        """Commit an empty version with the declared schema, replacing any existing contents."""
        self._publish(self.version, [], None, {})

    def replace(
        self, data: DataFrame | PartitionedRows, batch: int | None = None, **notes
    ) -> None:
        """Overwrite the table with ``data``, which may be derived from the table itself."""
        self.replace_parts(data, lambda _: True, batch, **notes)

    def append(
        self, data: DataFrame | PartitionedRows, batch: int | None = None, **notes
    ) -> None:
        self.replace_parts(data, lambda _: False, batch, **notes)

    def compact(self, max_folders: int = 1) -> None:
        """Compact each partition spanning more than ``max_folders`` folders into one, leaving the others unchanged."""
        fragmented = {
            value
            for value, n in Counter(map(part_of, self.version.folders)).items()
            if n > max_folders
        }
        if fragmented:
            is_fragmented = fragmented.__contains__
            rebalanced_df = rebalance_by_partition(
                self.read_parts(is_fragmented), self.spec
            )
            self.replace_parts(rebalanced_df, is_fragmented, **self.version.notes)

    def replace_parts(
        self,
        data: DataFrame | PartitionedRows,
        is_stale: Callable[[str], bool],
        batch: int | None = None,
        **notes,
    ) -> None:
        """Atomically drop the partitions matching ``is_stale``, add ``data`` and replace the version's ``notes``.

        Writes with a ``batch`` ID are idempotent: a batch that is already committed is skipped.
        """
        if batch is not None and self.includes(batch):
            log.info("%s already includes batch %d", self.path, batch)
            return
        base = self.version
        retained_folders = [
            name for name in base.folders if not is_stale(part_of(name))
        ]
        self._publish(
            base,
            retained_folders + self._write_files(data),
            base.batch if batch is None else batch,
            notes,
        )

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``, which only needs the columns used by ``split_by``."""
        if not self.spec.split_by:
            return {""}
        return {
            str(value)
            for (value,) in df.selectExpr(self.spec.split_by).distinct().collect()
        }

    def _read_files(self, folders: list[str]) -> DataFrame:
        """Read ``folders``. Committed folders are immutable, so file listings are cached per version."""
        if not folders:
            return self.spec.empty(self.spark)
        cache, cache_key = self._opened, tuple(folders)
        if cache_key not in cache:
            cache[cache_key] = self.spark.read.schema(self.spec.schema).parquet(
                *folders
            )
        return cache[cache_key]

    def _write_files(self, data: DataFrame | PartitionedRows) -> list[str]:
        write_path = f"data/{uuid4().hex}"
        partitioned = (
            data if isinstance(data, PartitionedRows) else PartitionedRows(data)
        )
        data = self.spec.align(partitioned.rest)
        if self.spec.split_by:
            data = data.selectExpr("*", self.spec.split_by)
        partition_col = data.columns[-1] if self.spec.split_by else None
        data.write.parquet(f"{self.path}/{write_path}", partitionBy=partition_col)

        def write_partition(value: str) -> None:
            self.spec.align(partitioned.apart[value]).write.parquet(
                f"{self.path}/{write_path}/{partition_col}={value}"
            )

        run_concurrently(
            self.spark,
            *(partial(write_partition, value) for value in partitioned.apart),
        )
        return self._folders_of(write_path)

    def _folders_of(self, write_path: str) -> list[str]:
        if not self.spec.split_by:
            return [write_path]
        return [
            f"{write_path}/{name}"
            for name in Location(self.spark, f"{self.path}/{write_path}").names()
        ]

    def _publish(
        self, base: TableVersion, folders: list[str], batch: int | None, notes: dict
    ) -> None:
        version = TableVersion(
            base.number + 1, " ".join(self.spec.columns.split()), folders, batch, notes
        )
        self._versions.add_file(
            f"{version.number:010d}.json", json.dumps(asdict(version))
        )
        self._known, self._opened = version, {}
        log.info(
            "published %s version %d with %d folders",
            self.path,
            version.number,
            len(folders),
        )
        if self._on_publish:
            self._on_publish(self)


def rebalance_by_partition(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cluster rows by partition value before a write, so that each task does not write to every partition.

    Rebalancing splits large partitions across tasks and coalesces small ones.
    """
    if not spec.split_by:
        return df
    keyed_df = spec.align(df).selectExpr("*", spec.split_by)
    return keyed_df.hint("rebalance", keyed_df.columns[-1]).select(spec.schema.names)
