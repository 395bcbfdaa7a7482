"""File exports for downstream consumers: lossless CSV, and Parquet listings sorted by key."""

from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from ledgermart.sources.files import Location, TemporaryFolder
from ledgermart.sources.tables import TableSpec, rebalance_by_partition

# Spark pads file numbers to five digits, so only this many files sort correctly by name.
MAX_LISTING_FILES = 100_000

_CSV = {
    "header": "true",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class CsvExport:
    """Standard CSV files with a header, in one directory per partition directly under ``path``.

    Strings round-trip exactly: quotes are doubled, line breaks are quoted, null is an empty field
    and the empty string is ``""``.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spec = spec
        self._folder = Location(spark, path.rstrip("/"))
        self._part = spec.split_by.rpartition(" ")[2]

    def replace(self, df: DataFrame) -> None:
        """Overwrite the export with ``df``, so that the directory holds files from only one export.

        New files are fully staged before the existing ones are replaced. Old files are not deleted, but
        moved to ``<path>.retired`` for a retention job. If interrupted, rerun the export.
        """
        spark = self._folder.spark
        retired_root = Location(spark, f"{self._folder.path}.retired")
        staging_dir = TemporaryFolder(spark, retired_root.path)
        retired_dir = retired_root / uuid4().hex
        try:
            partitioned_df = rebalance_by_partition(df, self.spec).selectExpr(
                "*", self.spec.split_by
            )
            partitioned_df.write.partitionBy(self._part).options(**_CSV).csv(
                (staging_dir / "parts").path
            )
            self._folder.make_folder()
            for name in self._parts():
                retired_dir.make_folder()
                (self._folder / name).move_to(retired_dir / name)
            for name in (staging_dir / "parts").names():
                (staging_dir / "parts" / name).move_to(self._folder / name)
        finally:
            staging_dir.remove()

    def read(self) -> DataFrame:
        spark = self._folder.spark
        partition_paths = [(self._folder / name).path for name in self._parts()]
        # By default Spark reads "" as null too. A null marker that never occurs in the data preserves empty strings.
        reader = spark.read.options(
            **_CSV, multiLine=True, mode="FAILFAST", nullValue=uuid4().hex
        )
        return (
            reader.csv(partition_paths, self.spec.schema)
            if partition_paths
            else self.spec.empty(spark)
        )

    def _parts(self) -> list[str]:
        return [
            name for name in self._folder.names() if name.startswith(f"{self._part}=")
        ]


def write_in_order(df: DataFrame, sort_key: str, path: str) -> None:
    """Write ``df`` to a new directory, globally sorted by ascending ``sort_key`` when read in file name order."""
    num_files = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_LISTING_FILES
    )
    df.repartitionByRange(num_files, sort_key).sortWithinPartitions(
        sort_key
    ).write.option("maxRecordsPerFile", 0).parquet(path)


def read_in_order(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a listing and add ``line_no``, a global row number ordered by file name and row index."""
    listing = spark.read.schema(schema).parquet(path)
    indexed_df = listing.select(
        "*", col("_metadata.file_name").alias("file"), "_metadata.row_index"
    )
    first_lines, next_line = {}, 1
    for file_name, row_count in sorted(indexed_df.groupBy("file").count().collect()):
        first_lines[file_name] = next_line
        next_line += row_count
    file_offsets = pa.table(
        {
            "file": pa.array(first_lines, pa.string()),
            "first_line": pa.array(first_lines.values(), pa.int64()),
        }
    )
    # One row per file, so at most MAX_LISTING_FILES rows are broadcast.
    return indexed_df.join(
        broadcast(spark.createDataFrame(file_offsets)), "file"
    ).select((col("first_line") + col("row_index")).alias("line_no"), *schema.names)
