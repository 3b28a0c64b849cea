"""Metadata operations on any Hadoop-compatible file system (local, HDFS or an object store)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or directory with this name."""
    return name.startswith(("_", "."))


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``. Table data never passes through Python here."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._utilities = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme, as it appears in Spark's file listings."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a file."""
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of the file or directory at ``path``."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return sorted entry names, excluding hidden ones such as ``_SUCCESS``. Empty if the directory is missing."""
        return [name for name in self.all_names(directory) if not is_hidden(name)]

    def all_names(self, directory: str) -> list[str]:
        """Return sorted entry names, including hidden ones. Fetches them in bulk to avoid a JVM call per entry."""
        if not self.exists(directory):
            return []
        paths = self._utilities.stat2Paths(
            self._system.listStatus(self._path(directory))
        )
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        return sorted(
            f",{listing}".split(f",{self.qualified(directory).rstrip('/')}/")[1:]
        )

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def copy(self, source: str, target: str) -> None:
        """Copy a file to a new path, which may be on another file system."""
        hadoop_conf = self._system.getConf()
        target_path = self._path(target)
        target_fs = target_path.getFileSystem(hadoop_conf)
        self._utilities.copy(
            self._system,
            self._path(source),
            target_fs,
            target_path,
            False,
            False,
            hadoop_conf,
        )

    def move(self, source: str, target: str) -> None:
        """Move a file without overwriting. Raises ``FileExistsError`` if the target exists."""
        target_path = self._path(target)
        if self._system.exists(target_path):
            raise FileExistsError(target)
        if not self._system.exists(target_path.getParent()):
            self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def required_columns(self, parquet_file: str) -> set[str]:
        """Return the top-level columns marked required in the Parquet footer. Spark reads all columns as nullable."""
        reader_class = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        reader = reader_class.open(
            self._system.getConf(), self._path(self._jvm.java.net.URI(parquet_file))
        )
        try:
            fields = reader.getFileMetaData().getSchema().getFields()
            return {
                field.getName()
                for field in fields
                if field.getRepetition().name() == "REQUIRED"
            }
        finally:
            reader.close()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
