"""File listings through the Hadoop FileSystem API, which supports any storage that Spark can read."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
SPARK_OUTPUT_PREFIXES = ("part-", "_", ".part-", "._", ".spark-staging")


def escape_glob(path: str) -> str:
    """Escape glob characters in a literal path, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rpartition("/")[2]


class Store:
    """Wrapper around the Hadoop file system for ``location``. Returned paths are fully qualified."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._files.isDirectory(self._path(path))

    def mark_complete(self, directory: str) -> None:
        self._files.create(self._path(f"{directory}/{SUCCESS_MARKER}"), True).close()

    def complete_partitions(self, table_path: str, column: str) -> list[str]:
        """Return the values of the ``table_path/column=value`` partitions that have a ``_SUCCESS`` marker."""
        markers = self.matching(table_path, f"{column}=*/{SUCCESS_MARKER}")
        return [marker.split("/")[-2].removeprefix(f"{column}=") for marker in markers]

    def matching(self, directory: str, pattern: str) -> list[str]:
        """Return the paths under ``directory`` that match a relative glob pattern."""
        statuses = (
            self._files.globStatus(self._path(f"{escape_glob(directory)}/{pattern}"))
            or ()
        )
        return [status.getPath().toString() for status in statuses]

    def children(self, path: str) -> tuple[list[str], list[str]]:
        """List the files and directories directly under ``path``. A file path lists only that file."""
        if not self.exists(path):
            raise FileNotFoundError(f"No such file or folder: {path}")
        files, subdirs = [], []
        for status in self._files.listStatus(self._path(path)):
            (subdirs if status.isDirectory() else files).append(
                status.getPath().toString()
            )
        return sorted(files), sorted(subdirs)

    def check_replaceable(self, directory: str) -> None:
        """Raise unless ``directory`` is missing, empty, or the complete or partial output of a Spark job."""
        if not self.exists(directory) or self.exists(f"{directory}/{SUCCESS_MARKER}"):
            return
        files, subdirs = self.children(directory)
        if non_spark_paths := [
            path
            for path in files + subdirs
            if not base_name(path).startswith(SPARK_OUTPUT_PREFIXES)
        ]:
            raise FileExistsError(
                f"Not replacing {directory}: {non_spark_paths[0]} is not an earlier output"
            )

    def remove(self, directory: str) -> None:
        self._files.delete(self._path(directory), True)
