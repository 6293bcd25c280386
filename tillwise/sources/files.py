"""Basic file operations for any file system that Spark supports.

These operations never delete or overwrite a file.
"""

from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the folder's entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names(pattern)``, if any, without fetching the other names."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def _matches(self, pattern: str):
        return self._fs.globStatus((self / pattern)._path) or []

    def signature(self) -> str:
        """Return a fingerprint of file count, size and modification time for change detection."""
        summary = self._fs.getContentSummary(self._path)
        modified_at = self._fs.getFileStatus(self._path).getModificationTime()
        return f"{summary.getFileCount()}:{summary.getLength()}:{modified_at}"

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def create(self, content: bytes) -> None:
        """Write a small file. Fails if it already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(content)

    def rename(self, target: "Location") -> None:
        """Rename the file. Raises ``FileExistsError`` if ``target`` exists or the rename fails."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot rename {self} to {target}")
