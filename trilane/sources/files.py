"""Small-file I/O on any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._jvm = self._gateway.jvm
        self._hadoop_conf = spark._jsc.hadoopConfiguration()
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._path_class(self.location).getFileSystem(
            self._hadoop_conf
        )

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._file_system.exists(self._entry(name))

    def names(self, name: str) -> list[str]:
        """List the entry names in a subfolder, in sorted order."""
        listing = self._file_system.listStatus(self._entry(name))
        return sorted(status.getPath().getName() for status in listing)

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files at or below the location."""
        return self._file_system.getContentSummary(
            self._path_class(self.location)
        ).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        # Unlike FileSystem.rename, FileContext.rename never replaces an existing file.
        context = getattr(self._jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
            self._file_system.getUri(), self._hadoop_conf
        )
        no_options = self._gateway.new_array(
            getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename"), 0
        )
        try:
            context.rename(temp_path, self._entry(name), no_options)
        except Py4JJavaError as error:
            if self.exists(name):
                raise FileExistsError(self.path(name)) from error
            raise

    def _entry(self, name: str) -> JavaObject:
        return self._path_class(self.path(name))
