"""Basic file operations for tables, on any file system that Spark can write to."""

from __future__ import annotations

from bisect import bisect_left

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# By default, a file stream silently skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


class HadoopDirectory:
    """A directory accessed through the session's Hadoop FileSystem API. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def create(self, name: str = "") -> None:
        if not self.has(name):
            self._files.mkdirs(self._inside(name))

    def has(self, name: str = "") -> bool:
        """Return whether ``name`` exists, or whether the directory itself exists if no name is given."""
        return self._files.exists(self._inside(name))

    def names(self, prefix: str, subdir: str = "") -> list[str]:
        """List the entry names that start with ``prefix``, in this directory or in ``subdir``."""
        statuses = (
            self._files.listStatus(self._inside(subdir)) if self.has(subdir) else []
        )
        return sorted(
            name
            for status in statuses
            if (name := status.getPath().getName()).startswith(prefix)
        )

    def count_numbered(self, prefix: str) -> int:
        """Count the consecutive entries ``<prefix>0``, ``<prefix>1``, ... using exponential search instead of a listing."""
        upper_bound = 1
        while self.has(f"{prefix}{upper_bound - 1}"):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda index: not self.has(f"{prefix}{index}"),
        )

    def remove(self, name: str) -> None:
        self._files.delete(self._inside(name), True)

    def rename(self, name: str, new_name: str) -> None:
        if self.has(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._files.rename(self._inside(name), self._inside(new_name)):
            raise OSError(f"Could not rename {self.path}/{name} to {new_name}")

    def read_text(self, name: str) -> str:
        input_stream = self._files.open(self._inside(name))
        try:
            return bytes(input_stream.readAllBytes()).decode()
        finally:
            input_stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        output_stream = self._files.create(self._inside(name), False)
        try:
            output_stream.write(text.encode())
        finally:
            output_stream.close()

    def _inside(self, name: str) -> JavaObject:
        return self._to_path(f"{self.path}/{name}")
