"""Scratch space on shared storage for intermediate data that must survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgermart.sources.files import TemporaryFolder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgermart-"))
    return sc.getCheckpointDir()


class Scratch:
    """A private temporary folder under :func:`get_shared_folder`.

    When used as a context manager, the folder is deleted when the block ends. Otherwise it is
    kept until the application exits, so lazily evaluated results can still read from it.
    """

    def __init__(self, spark: SparkSession):
        self._folder = TemporaryFolder(spark, get_shared_folder(spark))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def release(self) -> None:
        """Delete the folder. DataFrames materialized in it can no longer be read."""
        self._folder.remove()

    def new_path(self, prefix: str) -> str:
        """Return a unique, unused path inside the scratch folder."""
        return f"{self._folder.path}/{prefix}-{uuid4().hex[:12]}"

    def freeze(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and return it with its lineage truncated.

        Downstream steps see the same rows even if the source changes or executors are lost.
        Parquet is used so that those steps still get column pruning and size estimates.
        """
        path = self.new_path("frozen")
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def create_working_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage for a self-contained run, kept until the application exits."""
    return TemporaryFolder(spark, get_shared_folder(spark)).path
