"""Basic file operations for any Hadoop-compatible file system."""

import posixpath
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, posixpath.join(self.path, name))

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme even if the path omits it."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of the files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        self.write_bytes(b"")

    def write_bytes(self, content: bytes) -> None:
        with closing(self._system.create(self._path)) as stream:
            stream.write(content, 0, len(content))

    def read_bytes(self) -> bytes:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def remove(self) -> None:
        """Recursively delete this path. Intended for directories created by the current run."""
        self._system.delete(self._path, True)

    def move_to(self, target: "Location") -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")
