"""File operations missing from the DataFrame API, for any file system configured in Spark."""

from __future__ import annotations

import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


def list_input_files(df: DataFrame) -> list[str]:
    """Fetch ``DataFrame.inputFiles`` in one JVM call instead of two calls per file."""
    string_utils = getattr(df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils")
    joined_paths = string_utils.join("\0", df._jdf.inputFiles())
    return joined_paths.split("\0") if joined_paths else []


class Folder:
    """A directory on HDFS, an object store or a local disk. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark

    @cached_property
    def _hadoop_path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _files(self):
        return self._hadoop_path(self.path).getFileSystem(
            self._spark._jsc.hadoopConfiguration()
        )

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._locate(name))

    def last(self, pattern: str) -> str | None:
        """Return the file name of the last glob match in sort order, or None if nothing matches."""
        statuses = self._files.globStatus(self._locate(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        prefix = f"{self.uri()}/"
        statuses = self._files.globStatus(self._locate(pattern)) or ()
        return sorted(
            status.getPath().toString().removeprefix(prefix) for status in statuses
        )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        with closing(self._files.create(self._locate(temp_name), False)) as stream:
            stream.write(text.encode())
        try:
            self.rename(temp_name, name)
        except FileExistsError:
            self.remove(temp_name)
            raise

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not already exist."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        target = self._locate(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._locate(name), target):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory that the caller created."""
        self._files.delete(self._locate(name), True)
