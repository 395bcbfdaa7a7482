"""Basic file operations on any file system accessible to the Spark session."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, excluding hidden and marker files."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith((".", "_")))

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, content: str | bytes) -> None:
        """Atomically create a file in this folder by writing a temporary file and renaming it."""
        temp_file = self / f"_draft-{uuid4().hex}"
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, raising ``FileExistsError`` if it already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")


class TemporaryFolder(Location):
    """A uniquely named temporary folder. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/ledgermart-{uuid4().hex}")
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
