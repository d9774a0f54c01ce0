"""Helpers for listing, renaming and marker file I/O on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Safe as a delimiter because it cannot appear in a path.
NAME_SEPARATOR = "\0\0"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on HDFS, an object store or a local disk. Names are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._system.makeQualified(root).toString()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _hadoop_path(self, name: str):
        return self._path_class(self.path_of(name))

    def has(self, name: str) -> bool:
        return self._system.exists(self._hadoop_path(name))

    def is_file(self, name: str = "") -> bool:
        return (
            self.has(name)
            and self._system.getFileStatus(self._hadoop_path(name)).isFile()
        )

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths matching a glob pattern, which may include subdirectories.

        Paths are fetched from the JVM as a single string, which is much faster than one Py4J call per entry.
        """
        statuses = self._system.globStatus(
            self._path_class(f"{escape_glob(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString(NAME_SEPARATOR)
        )
        return sorted(
            path[len(self.path) :].lstrip("/")
            for path in joined_paths.split(NAME_SEPARATOR)
        )

    def changed_at(self, name: str) -> float:
        """Return the latest modification time of a path and its direct children, in epoch seconds."""
        path = self._hadoop_path(name)
        statuses = [self._system.getFileStatus(path), *self._system.listStatus(path)]
        return max(status.getModificationTime() for status in statuses) / 1000

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a path."""
        return self._system.getContentSummary(self._hadoop_path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a new text file, failing if the path already exists."""
        stream = self._system.create(self._hadoop_path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or directory to its final path, which must not already exist."""
        if self.has(name) or not self._system.rename(
            self._hadoop_path(staging_name), self._hadoop_path(name)
        ):
            raise FileExistsError(f"{self.path_of(name)} was written by another job")

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory. Use only on paths the caller has written."""
        self._system.delete(self._hadoop_path(name), True)
