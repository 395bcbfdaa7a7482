"""Test helpers for writing small source tables, comparing Spark and DuckDB results, and simulating load failures."""

import math
from contextlib import ExitStack, contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermart.sources.bank import (
    ACCOUNT_EXTRACT,
    OPERATIONAL_TABLES,
    STORED_DIMENSIONS,
    STORED_FACT,
)
from ledgermart.sources.tables import Table, TableSpec

SOURCE_TABLES = (
    *OPERATIONAL_TABLES,
    ACCOUNT_EXTRACT,
    *STORED_DIMENSIONS.values(),
    STORED_FACT,
)


def write_bank(directory: Path, **tables: list[tuple]) -> str:
    """Write all source tables as Parquet. Pass table names without the ``bank_`` prefix; omitted tables are empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for spec in SOURCE_TABLES:
        write_rows(
            directory / f"{spec.name}.parquet",
            spec,
            tables.pop(spec.name.removeprefix("bank_"), []),
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(directory)


def write_rows(path: Path, spec: TableSpec, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(spec.schema, rows), path)


def frame(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(StructType.fromDDL(schema_ddl), rows))


def _to_arrow_table(schema: StructType, rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def run_sql(source: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for spec in SOURCE_TABLES:
            connection.read_parquet(f"{source}/{spec.name}.parquet").create_view(
                spec.name
            )
        return connection.sql(sql).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return sorted row tuples, nulls first. Sort by float columns last, as they may differ in the last bit."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    column_order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in column_order
        ],
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows


def _is_close(a, b) -> bool:
    return (
        math.isclose(a, b, rel_tol=1e-12)
        if isinstance(a, float) and isinstance(b, float)
        else a == b
    )


def plan_of(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


@contextmanager
def evaluated_frames(spark: SparkSession):
    """Record every DataFrame collected or written in the block, to track the Spark jobs it triggers."""
    dataframe_cls = type(spark.range(0))
    evaluated_dfs = []

    def spy_on(action):
        return lambda rows, *args: evaluated_dfs.append(rows) or action(rows, *args)

    with ExitStack() as patches:
        for name in ("collect", "count", "isEmpty", "toArrow"):
            patches.enter_context(
                patch.object(dataframe_cls, name, spy_on(getattr(dataframe_cls, name)))
            )
        patches.enter_context(
            patch.object(
                dataframe_cls, "write", property(spy_on(dataframe_cls.write.fget))
            )
        )
        yield evaluated_dfs


def get_input_files(dfs: list[DataFrame], path_fragment: str) -> set[str]:
    return {path for df in dfs for path in df.inputFiles() if path_fragment in path}


class SimulatedCrash(Exception):
    """Raised to simulate a Spark application crash."""


@contextmanager
def stop_before_publishing(table_name: str):
    """Inject a crash between writing and publishing the named table's files, and assert that the block raises."""
    original_publish = Table._publish

    def publish_or_crash(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise SimulatedCrash(f"stopped before publishing {table_name}")
        original_publish(table, *args)

    with patch.object(Table, "_publish", publish_or_crash), pytest.raises(
        Exception, match="stopped before publishing"
    ):
        yield
