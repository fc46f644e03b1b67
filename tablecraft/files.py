"""File utilities for any file system that Spark supports."""

import copy
import os

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Location:
    """A file or directory on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The fully qualified, normalized URI."""
        return self._path.toString()

    @property
    def path(self) -> str:
        """The path component of the URI, without the scheme and host."""
        return self._path.toUri().getPath()

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        """Return True if a file or directory exists at this path."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def find(self, pattern: str) -> list[str]:
        """Recursively list the non-empty files whose names match a glob pattern."""
        paths, glob_prefix = [], "/"
        while len(self._system.globStatus(self._path.suffix(f"{glob_prefix}*")) or []):
            matches = self._system.globStatus(self._path.suffix(glob_prefix + pattern))
            paths += [
                status.getPath().toString()
                for status in matches
                if status.isFile() and status.getLen()
            ]
            glob_prefix += "*/"
        return paths

    def touch(self) -> None:
        """Create an empty file at this path."""
        self._system.create(self._path, False).close()

    def make_temporary_folder(self) -> None:
        """Create a new directory at this path that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def contains(self, other: "Location") -> bool:
        """Return True if ``other`` is this location or is nested under it."""
        return f"{other._resolved()}/".startswith(f"{self._resolved().rstrip('/')}/")

    def _resolved(self) -> str:
        """Return the path with symlinks resolved if it is local, otherwise the URI."""
        return os.path.realpath(self.path) if self.uri.startswith("file:") else self.uri
