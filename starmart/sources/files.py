"""Utilities for small control files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API, sharing Spark's file systems and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._path_class(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._qualified = (
            self._file_system.makeQualified(self._path_class(path))
            .toString()
            .rstrip("/")
        )

    def address(self, name: str) -> str:
        """Return the fully qualified path of a file or subdirectory, independent of the working directory."""
        return f"{self._qualified}/{name}"

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._locate(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory, or 0 if it does not exist."""
        return (
            self._file_system.getContentSummary(self._locate("")).getLength()
            if self.exists("")
            else 0
        )

    def list(self, name: str) -> list[str]:
        """Return the sorted names of a subdirectory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._locate(name))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        with closing(self._file_system.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = posixpath.join(posixpath.dirname(name), f".{uuid.uuid4().hex}")
        with closing(
            self._file_system.create(self._locate(temp_name), False)
        ) as stream:
            stream.write(bytearray(text.encode()))
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename a file or subdirectory. The target must not already exist."""
        if self.exists(target) or not self._file_system.rename(
            self._locate(source), self._locate(target)
        ):
            raise FileExistsError(f"{self.path}/{target}")

    def create_folder(self, name: str) -> str:
        """Create a subdirectory if it does not exist, and return its path."""
        self._file_system.mkdirs(self._locate(name))
        return f"{self.path}/{name}"

    def create_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the Spark application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        path = self.create_folder(name)
        self._file_system.deleteOnExit(self._locate(name))
        return path

    def _locate(self, name: str) -> JavaObject:
        return self._path_class(f"{self.path}/{name}")
