"""Directory listing, renaming and small-file I/O on any storage that Spark can access.

All operations use the session's Hadoop FileSystem API, so the URI scheme selects the backend and
the cluster's credentials apply. This module never reads or writes table data.
"""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Spark's placeholder for null in partition directory names.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def join_path(base_path: str, *segments: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([base_path.rstrip("/\\"), *segments])


def holds_data(name: str) -> bool:
    """Return True unless Spark skips a file or directory with this name as hidden."""
    return not name.startswith(".") and (not name.startswith("_") or "=" in name)


class Storage:
    """A wrapper around a Spark session's Hadoop file systems."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = self._jvm_class("Path")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _jvm_class(self, name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.hadoop.fs.{name}")

    def locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def is_within(self, path: str, directory: str) -> bool:
        """Return whether a path is the given directory or one of its descendants."""
        return join_path(self.qualify(path), "").startswith(
            join_path(self.qualify(directory), "")
        )

    def exists(self, path: str) -> bool:
        """Return whether a path exists. Errors other than "not found" are propagated."""
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def children(self, directory: str, pattern: str = "*") -> list[str]:
        """Return the entry names matching a glob, or an empty list if the directory is missing."""
        fs, hadoop_path = self.locate(directory)
        if not fs.exists(hadoop_path):
            return []
        statuses = fs.listStatus(hadoop_path, self._jvm_class("GlobFilter")(pattern))
        return [status.getPath().getName() for status in statuses]

    def make_folder(self, directory: str) -> None:
        fs, hadoop_path = self.locate(directory)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"could not create {directory}")

    def rename(self, source: str, destination: str) -> None:
        fs, hadoop_path = self.locate(source)
        if not fs.rename(hadoop_path, self._path(destination)):
            raise OSError(f"could not move {source} to {destination}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def text_if_any(self, path: str) -> str:
        return self.read_text(path) if self.exists(path) else ""

    def write_text(self, path: str, text: str = "") -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self.locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()


class ScratchFolder:
    """A randomly named temporary directory. This library never deletes any other kind of path."""

    def __init__(self, storage: Storage, parent: str):
        self.name = uuid.uuid4().hex
        self.path = join_path(parent, self.name)
        self._system, self._located = storage.locate(self.path)

    def remove(self) -> None:
        self._system.delete(self._located, True)
