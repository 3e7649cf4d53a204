"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import SparkSession


def path_and_ancestors(path: str) -> set[str]:
    """Return the path and all of its ancestor directories."""
    return set(accumulate(path.split("/"), "{}/{}".format))


class HadoopDirectory:
    """A directory accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def location(self) -> str:
        """The fully qualified path of the directory, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a randomly named subdirectory, yield its path and delete it on exit."""
        temp_dir = self._new_path(self._path, f"temporary-{uuid4().hex}")
        self._files.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists.

        On HDFS, a rename fails if the target exists. On a mounted file system, a rename would overwrite the
        target but a hard link fails, so rename is only the fallback there when hard links are unsupported.
        """
        temp_path, target_path = (
            self._new_path(self._path, child)
            for child in (f".{name}.{uuid4().hex}", name)
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self._files.getUri().getScheme() == "file":
                with suppress(OSError):
                    os.link(
                        *(
                            self._files.makeQualified(path).toUri().getPath()
                            for path in (temp_path, target_path)
                        )
                    )
                    return True
            return not self.has(name) and self._files.rename(temp_path, target_path)
        finally:
            self._files.delete(temp_path, False)
