"""Filesystem operations via the Hadoop FileSystem API, for any storage Spark can write to."""

import re
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import SparkSession

# Storage calls have high latency, but many can run concurrently.
MAX_CONCURRENT_CALLS = 32


def escape_glob(name: str) -> str:
    """Escape glob characters so that Spark readers treat the file name literally."""
    return re.sub(r"([*?\[\]{},\\])", r"\\\1", name)


class Folder:
    """A directory on any Hadoop filesystem. Methods take relative paths and never delete."""

    def __init__(self, spark: SparkSession, root: str):
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self.root = root
        self._store = self._path("").getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _path(self, rel_path: str):
        return self._path_class(f"{self.root}/{rel_path}")

    def uri(self) -> str:
        """Return the fully qualified URI, matching the prefix of the paths Spark reports."""
        return self._store.makeQualified(self._path("")).toString()

    def exists(self, rel_path: str = "") -> bool:
        """Return whether a file or directory exists at the path."""
        return self._store.exists(self._path(rel_path))

    def is_file(self, rel_path: str = "") -> bool:
        """Return whether the path is a file."""
        return self._store.isFile(self._path(rel_path))

    def children(self, rel_path: str = "") -> list[str]:
        """List the sorted names visible to Spark readers; empty if the directory is missing."""
        return sorted(self._visible_names(rel_path))

    def first_file(self, rel_path: str = "") -> str | None:
        """Search recursively for a file visible to Spark readers and return its URI, or None."""
        if self.is_file(rel_path):
            return self._store.makeQualified(self._path(rel_path)).toUri().toString()
        files = (
            self.first_file(f"{rel_path}/{name}")
            for name in self._visible_names(rel_path)
        )
        return next(filter(None, files), None)

    def _visible_names(self, rel_path: str) -> Iterator[str]:
        entries = (
            self._store.listStatus(self._path(rel_path))
            if self.exists(rel_path)
            else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return (name for name in names if not name.startswith(("_", ".")))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(f"{self.root}/{target}")
        destination = self._path(target)
        self._store.mkdirs(destination.getParent())
        if not self._store.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target} in {self.root}")

    def write_text(self, rel_path: str, text: str) -> None:
        """Write a small UTF-8 file."""
        stream = self._store.create(self._path(rel_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, rel_path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._store.open(self._path(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_end(self, rel_path: str, most: int) -> bytes:
        """Read up to `most` bytes from the end of a file."""
        path = self._path(rel_path)
        stream = self._store.open(path)
        try:
            stream.seek(max(self._store.getFileStatus(path).getLen() - most, 0))
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_times(self, rel_path: str) -> dict[str, float]:
        """Return the modification time of each entry in `children`, in epoch seconds."""
        entries = self._store.listStatus(self._path(rel_path))
        times = {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }
        return {
            name: mtime
            for name, mtime in times.items()
            if not name.startswith(("_", "."))
        }


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any paths are equal or nested, since Spark clears output before reading input."""
    uris = sorted(f"{Folder(spark, path).uri().rstrip('/')}/" for path in paths)
    for prev_uri, uri in pairwise(uris):
        if uri.startswith(prev_uri):
            raise ValueError(
                f"{uri} overlaps {prev_uri}; give each table a folder of its own"
            )
