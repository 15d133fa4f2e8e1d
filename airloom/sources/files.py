"""Path utilities backed by the Hadoop FileSystem configured for the Spark session."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

_COMPLETION_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class Location:
    """A file or directory path, with the file system operations that DataFrame readers and writers do not provide."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def is_folder(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path) and fs.getFileStatus(path).isDirectory()

    def matching(self, pattern: str) -> list[str]:
        """Return the URIs under this directory that match a glob pattern."""
        fs, path = (self / pattern)._resolve()
        return [status.getPath().toString() for status in fs.globStatus(path) or ()]

    def touch(self) -> None:
        fs, path = self._resolve()
        fs.create(path, True).close()

    def claim(self, name: str) -> Location:
        """Return a child path that is safe to overwrite, recording ownership in a marker file.

        Raises ``FileExistsError`` if the path already exists and was not claimed before.
        """
        child = self / name
        marker = self / f".{name}.airloom"
        if not marker.exists():
            if child.exists():
                raise FileExistsError(
                    f"{child.uri} was not written by this library, so it will not be replaced."
                )
            marker.touch()
        return child

    def mark_complete(self) -> None:
        """Mark this directory as fully written. The marker is an empty file, so it cannot be partially written."""
        (self / _COMPLETION_MARKER).touch()

    def is_complete(self) -> bool:
        return (self / _COMPLETION_MARKER).exists()

    def complete_children(self) -> list[str]:
        """Return the sorted names of the subdirectories that have a completion marker."""
        fs, pattern = (self / "*" / _COMPLETION_MARKER)._resolve()
        return sorted(
            marker.getPath().getParent().getName()
            for marker in fs.globStatus(pattern) or ()
        )

    def write_json(self, document: Any) -> None:
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(json.dumps(document, indent=2, ensure_ascii=False).encode())
        finally:
            stream.close()

    def read_json(self) -> Any:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_for_this_run(self) -> Callable[[], None]:
        """Create a temporary directory and return a cleanup function. If that is never called, delete it on exit."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(
                f"{self.uri} is not new, so it cannot serve as scratch space."
            )
        fs.mkdirs(path)
        fs.deleteOnExit(path)

        def cleanup() -> None:
            if fs.delete(path, True):
                fs.cancelDeleteOnExit(path)

        return cleanup
