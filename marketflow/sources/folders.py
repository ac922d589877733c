"""Basic file operations on any Hadoop-compatible file system available to the session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from marketflow.session import new_work_folder

_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class Folder:
    """A folder identified by a path or URI. It may not exist yet."""

    spark: SparkSession
    path: str

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession) -> Iterator[Folder]:
        """A new folder under ``spark.checkpoint.dir`` that is removed again after the ``with`` block."""
        folder = cls(spark, new_work_folder(spark, "scratch"))
        try:
            yield folder
        finally:
            folder.discard()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI of the path."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._locate()
        return fs.exists(path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the folder is missing."""
        fs, path = self._locate()
        entries = self._as_text(fs.listStatus(path)) if fs.exists(path) else []
        return sorted(
            name
            for entry in entries
            if (name := entry.rpartition("/")[2]).startswith(prefix)
        )

    def files(self) -> list[str]:
        """List the absolute paths of all entries, including hidden ones. The folder path may be a glob pattern."""
        fs, pattern = self._locate()
        matches = fs.globStatus(pattern)
        return self._as_text(fs.listStatus(self._paths(matches))) if matches else []

    def _paths(self, statuses):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )

    def _as_text(self, statuses) -> list[str]:
        # Join the paths in the JVM and fetch them at once to avoid several Py4J calls per entry.
        joined_paths = (
            getattr(self.spark._jvm, "scala.collection.mutable.ArraySeq")
            .make(self._paths(statuses))
            .mkString("\0")
        )
        return joined_paths.split("\0") if joined_paths else []

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        fs, path = self._locate()
        fs.mkdirs(path)

    def discard(self) -> None:
        """Recursively delete a folder created by this run. Never call this on a caller-supplied folder."""
        fs, path = self._locate()
        fs.delete(path, True)

    def move_to(self, target: Folder) -> None:
        """Rename the folder so that all of its files appear at ``target`` at once."""
        fs, path = self._locate()
        if not fs.rename(path, target._locate()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def mark_complete(self, metadata: str = "") -> None:
        """Write a completion marker with optional metadata for readers. An existing marker is left unchanged."""
        if self.is_complete():
            return
        temp_marker = self / f"{_COMPLETE}.draft"
        fs, path = temp_marker._locate()
        stream = fs.create(path, True)
        try:
            stream.write(metadata.encode())
        finally:
            stream.close()
        temp_marker.move_to(self / _COMPLETE)

    def is_complete(self) -> bool:
        """Return whether ``mark_complete`` has been called since the folder was last overwritten."""
        return (self / _COMPLETE).exists()

    def completion_note(self) -> str:
        """Read the metadata written by ``mark_complete``."""
        fs, path = (self / _COMPLETE)._locate()
        if not fs.exists(path):
            raise FileNotFoundError(
                f"{self.path} is missing or was not written to the end"
            )
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
