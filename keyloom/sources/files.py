"""File system operations that Spark's readers and writers do not provide.

All operations use the session's Hadoop FileSystem, so they support any path Spark can write to,
with the same credentials. This module never deletes or overwrites a file.
"""

from __future__ import annotations

import copy
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to Spark. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path: str = self._files.makeQualified(self._new_path(path)).toString()

    def path_to(self, name: str) -> str:
        """Return the full path of ``name``, resolving relative paths against this folder."""
        return self._at(name).toString()

    def subfolder(self, name: str) -> Folder:
        """Return the subfolder with the given name."""
        child = copy.copy(self)
        child.path = f"{self.path.rstrip('/')}/{name}"
        return child

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._files.exists(self._at(name))

    def make(self, name: str) -> None:
        """Create a folder if it does not exist."""
        self._files.mkdirs(self._at(name))

    def names(self, name: str = ".") -> list[str]:
        """List a folder's non-hidden entries, sorted. A missing folder returns an empty list."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )
        return sorted(entry for entry in names if not entry.startswith((".", "_")))

    def size(self, name: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. Raises ``FileExistsError`` if it already exists.

        Object stores have no atomic rename, so two concurrent writers may both succeed.
        """
        target_path = self._at(name)
        temp_path = self._new_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def move(self, name: str, new_name: str) -> None:
        """Move a file or folder. The destination must not exist, but its parent folder must."""
        if self.exists(new_name):
            raise FileExistsError(self.path_to(new_name))
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(
                f"Could not move {self.path_to(name)} to {self.path_to(new_name)}"
            )

    def _at(self, name: str):
        return self._new_path(self.path, name)
