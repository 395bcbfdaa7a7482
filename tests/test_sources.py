"""Tests for bank sources, table storage, scratch space and exports."""

from itertools import product
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit
from ledgermart.reports.queries import account_statement_export
from ledgermart.sources.bank import CURRENCY, LEDGER, LOCATION, Bank, SchemaError
from ledgermart.sources.exports import CsvExport, write_in_order
from ledgermart.sources.files import Location
from ledgermart.sources.scratch import Scratch, get_shared_folder
from ledgermart.sources.staging import stage
from ledgermart.sources.tables import Table, TableSpec
from tests.support import frame, sorted_rows, write_rows
from tests.tiny_bank import money, posting, write_tiny_bank

NUMBERS = TableSpec(
    "numbers", "id BIGINT NOT NULL, size TINYINT, note VARCHAR(5)", key=("id",)
)


@pytest.mark.parametrize(
    "columns, complaint",
    [
        ("location_id BIGINT, kind BIGINT", "location_type_id is missing"),
        ("location_id BIGINT, location_type_id STRING", "location_type_id is string"),
    ],
)
def test_verify_rejects_source_schema_mismatch(spark, tmp_path, columns, complaint):
    source = write_tiny_bank(tmp_path)
    write_rows(
        tmp_path / "bank_location.parquet", TableSpec(LOCATION.name, columns), []
    )
    with pytest.raises(SchemaError, match=complaint):
        Bank(spark, source).verify()


def test_reads_source_from_catalog_database(spark, tmp_path):
    currency_df = Bank(spark, write_tiny_bank(tmp_path)).currency
    spark.sql("CREATE DATABASE core")
    currency_df.withColumn("undeclared", lit(1)).write.saveAsTable("core.bank_currency")
    assert sorted_rows(
        Bank(spark, "catalog:core").verify([CURRENCY]).currency
    ) == sorted_rows(currency_df)


def test_staged_copy_is_isolated_from_source_changes(spark, tmp_path):
    bank = Bank(spark, write_tiny_bank(tmp_path / "source"))
    original_rows = sorted_rows(bank.ledger)
    staged_bank = stage(bank, str(tmp_path / "staged"))
    write_rows(tmp_path / "source/bank_ledger.parquet", LEDGER, [])
    assert sorted_rows(staged_bank.ledger) == original_rows


def test_table_can_be_overwritten_from_its_own_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), NUMBERS)
    assert table.read().dtypes == [
        ("id", "bigint"),
        ("size", "tinyint"),
        ("note", "string"),
    ]
    table.append(spark.range(2))
    previous_df = table.read()
    previous_folders = table.folders()
    table.replace(previous_df.selectExpr("id + 10 AS id", "id AS size"))
    assert sorted_rows(Table(spark, str(tmp_path), NUMBERS).read()) == [
        (10, 0, None),
        (11, 1, None),
    ]
    assert sorted_rows(previous_df) == [(0, None, None), (1, None, None)]
    assert table.retired_folders() == previous_folders


def test_compaction_preserves_rows_and_batch_id(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), TableSpec("ids", "id BIGINT", split_by="id % 2 AS parity")
    )
    for batch_id in range(3):
        table.append(spark.range(2), batch_id)
    table.compact()
    assert sorted_rows(table.read()) == [(0,)] * 3 + [(1,)] * 3
    assert len(table.folders()) == 2 and table.includes(2)

    _, odd_partition_folder = table.folders()
    table.append(spark.range(1))
    table.compact()
    assert len(table.folders()) == 2 and odd_partition_folder in table.folders()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    table = Table(session, str(tmp_path), NUMBERS)
    table.replace(session.range(3))
    with pytest.raises(Exception, match="numbers.size does not fit tinyint"):
        table.replace(session.range(200).withColumn("size", col("id")))
    with pytest.raises(ValueError, match="required columns"):
        table.replace(session.range(1).toDF("size"))
    assert table.read().count() == 3


def test_add_file_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    folder.add_file("version", "first")
    with pytest.raises(FileExistsError):
        folder.add_file("version", "second")
    assert (folder.names(), (folder / "version").read_text()) == (["version"], "first")


def test_scratch_materializes_to_shared_storage_and_deletes_only_its_own_folder(spark):
    other_df = Scratch(spark).freeze(spark.range(1))
    with Scratch(spark) as scratch:
        materialized_df = scratch.freeze(
            spark.range(5).selectExpr("unix_micros(current_timestamp()) AS now")
        )
        assert sorted_rows(materialized_df) == sorted_rows(
            materialized_df.select("now")
        )
        file = Location(spark, materialized_df.inputFiles()[0])
        assert get_shared_folder(spark).removeprefix("file:") in file.path
    assert not file.exists()
    assert other_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_spark)


def test_csv_round_trip_preserves_strings_and_decimal_precision(spark, tmp_path):
    # Build synthetic strings from characters and tokens that commonly break CSV parsers.
    tokens = ["", *' ,"\\\n\r\t\0#\N{BOM}\N{LINE SEPARATOR}', "é😀", "null", "\\N"]
    texts = [
        None,
        "x" * 50_000,
        *("".join(parts) for parts in product(tokens, repeat=3)),
    ]
    amount = money("-99999999999999999999999999.99")
    rows = [(row_id, text, amount, text) for row_id, text in enumerate(texts)]
    spec = TableSpec(
        "texts",
        "id INT, inner STRING, amount DECIMAL(28,2), last STRING",
        split_by="id % 2 AS parity",
    )
    export = CsvExport(spark, str(tmp_path / "export"), spec)
    for _ in range(2):
        export.replace(frame(spark, spec.columns, rows))
    assert sorted_rows(export.read()) == rows
    assert (
        next(tmp_path.glob("export/parity=0/*.csv"))
        .read_bytes()
        .startswith(b"id,inner,amount,last\n")
    )


def test_rerunning_export_removes_stale_files(spark, tmp_path):
    destination = tmp_path / "statements"
    for run_id, years in enumerate([(2020, 2021), (2021,)]):
        source = write_tiny_bank(
            tmp_path / str(run_id),
            ledger=[posting(10, f"{year}-05-01", 7) for year in years],
        )
        account_statement_export(spark, source, str(destination))
    assert [folder.name for folder in destination.iterdir()] == ["year=2021"]
    lines = [
        line
        for file in destination.rglob("*.csv")
        for line in file.read_text().splitlines()[1:]
    ]
    assert lines == ["10,2021,A-10,First,Last,0.00,7.00,0.00,7.00"]


def test_write_in_order_sorts_by_key_within_and_across_files(spark, tmp_path):
    write_in_order(
        spark.range(1000).selectExpr("id * 7919 % 1000 AS key"),
        "key",
        str(tmp_path / "listing"),
    )
    files = sorted((tmp_path / "listing").glob("*.parquet"))
    assert len(files) > 1
    assert [
        key for file in files for key in pq.read_table(file)["key"].to_pylist()
    ] == list(range(1000))
