"""Directory operations on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path or URI, with the few metadata operations that Spark's readers and writers lack."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def contains(self, name: str) -> bool:
        """Return whether the directory has an entry called `name`."""
        file_system, path = (self / name)._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        file_system, path = (self / name)._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
        file_system, path = (self / name)._resolve()
        temp_path = path.suffix(".unfinished")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not file_system.rename(temp_path, path):
            raise OSError(f"could not create {name} in {self.path}")

    def move_to(self, target: Folder) -> None:
        """Move a directory just written by this application to `target`, which must not exist."""
        (file_system, source_path), (_, target_path) = (
            self._resolve(),
            target._resolve(),
        )
        if not (
            file_system.mkdirs(target_path.getParent())
            and file_system.rename(source_path, target_path)
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def delete(self) -> None:
        """Recursively delete a scratch directory created by this application."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def delete_on_exit(self) -> None:
        """Mark a scratch directory created by this application for deletion on exit."""
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
