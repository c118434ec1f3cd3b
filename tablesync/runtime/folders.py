"""Access to folders and small metadata files through Spark's configured Hadoop file system."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, so it resolves the same way everywhere."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def names(self, pattern: str = "*") -> list[str]:
        """List the names in this folder that match a glob pattern, in ascending order."""
        fs, path = (self / pattern)._hadoop()
        return [status.getPath().getName() for status in fs.globStatus(path) or []]

    def read_text(self) -> str:
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. An existing file is never overwritten.

        If two writers race, one fails on local disks and HDFS; object stores offer no such guarantee.
        """
        folder, _, name = self.path.rpartition("/")
        temp_file = Location(self.spark, f"{folder}/_{name}.{uuid.uuid4().hex}.draft")
        fs, path = temp_file._hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if fs.getUri().getScheme() == "file":
                # A local rename would overwrite an existing file; a hard link fails instead.
                os.link(path.toUri().getPath(), self._hadoop()[1].toUri().getPath())
            else:
                temp_file.move_to(self)
        finally:
            fs.delete(path, False)

    def move_to(self, destination: Location) -> None:
        fs, path = self._hadoop()
        if destination.exists() or not fs.rename(path, destination._hadoop()[1]):
            raise FileExistsError(f"{destination.path} already exists")

    def make(self) -> None:
        """Create this folder if it does not exist."""
        fs, path = self._hadoop()
        fs.mkdirs(path)

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Create a uniquely named folder inside this one."""
        folder = ManagedFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)
        folder.make()
        return folder


class ManagedFolder(Location):
    """A folder created by this run with ``new_folder``. The library never deletes any other folder."""

    def remove(self) -> None:
        fs, path = self._hadoop()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = self._hadoop()
        fs.deleteOnExit(path)


def total_size(spark: SparkSession, paths: Iterable[str]) -> int:
    """Return the total size in bytes of all files at or below the given paths."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    return sum(
        path.getFileSystem(hadoop_conf).getContentSummary(path).getLength()
        for path in map(path_class, paths)
    )
