"""Distribute this library to the executors for the few steps that run Python there."""

import io
import zipfile
from importlib import resources
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from ledgermart.sources.files import Location
from ledgermart.sources.scratch import create_working_folder

_PACKAGE_NAME = __name__.partition(".")[0]
_contexts_with_library = WeakSet()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in Python workers. Later calls in the same application are no-ops."""
    with _shipping_lock:
        if spark.sparkContext not in _contexts_with_library:
            folder = Location(spark, create_working_folder(spark))
            archive_name = f"{_PACKAGE_NAME}-tasks.zip"
            folder.add_file(archive_name, _build_archive())
            spark.sparkContext.addPyFile((folder / archive_name).path)
            _contexts_with_library.add(spark.sparkContext)


def _build_archive() -> bytes:
    buffer = io.BytesIO()
    pending = [(_PACKAGE_NAME, resources.files(_PACKAGE_NAME))]
    with zipfile.ZipFile(buffer, "w") as archive:
        while pending:
            entry_path, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{entry_path}/{child.name}", child) for child in entry.iterdir()
                ]
            elif entry_path.endswith(".py"):
                archive.writestr(entry_path, entry.read_bytes())
    return buffer.getvalue()
