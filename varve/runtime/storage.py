"""Directory listings and small control files on any file system that Spark can access.

Table data never passes through this module; it goes through Spark's readers and writers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, TypeVar

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# URI schemes of object stores, which have no real directories and rename by copying every file.
_OBJECT_STORES = ("s3", "s3a", "s3n", "gs", "wasb", "wasbs", "oss")
_MAX_CONCURRENT_REQUESTS = 8

Item = TypeVar("Item")
Answer = TypeVar("Answer")


class StorageUsage(NamedTuple):
    files: int
    bytes: int


class ParquetFooter:
    """The footer metadata of a Parquet file."""

    def __init__(self, metadata: JavaObject):
        self._metadata = metadata

    def get(self, key: str) -> str | None:
        return self._metadata.getFileMetaData().getKeyValueMetaData().get(key)

    @property
    def codec(self) -> str | None:
        """The compression codec, or ``None`` if the file has no rows."""
        row_groups = self._metadata.getBlocks()
        return (
            row_groups[0].getColumns()[0].getCodec().name().lower()
            if row_groups
            else None
        )


def as_literal_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return "".join(f"\\{char}" if char in "{}[]*?\\" else char for char in path)


def run_requests_concurrently(
    request: Callable[[Item], Answer], items: Iterable[Item]
) -> list[Answer]:
    """Make one small storage request per item, using a thread pool because the requests are I/O-bound."""
    items = list(items)
    if len(items) < 2:
        return [request(item) for item in items]
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(request, items))


class Storage:
    """A wrapper around the Hadoop file system for ``root``, using the session's credentials and config."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._parquet = getattr(
            spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(root).getFileSystem(self._conf)
        self.root: str = self.qualify(root)
        self.renames_by_copying = self.root.partition(":")[0] in _OBJECT_STORES

    def qualify(self, path: str) -> str:
        """Return the fully qualified ``path``, with its scheme and without a trailing slash."""
        return self._fs.makeQualified(self._path(path)).toString().rstrip("/")

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of the entries directly in ``directory``, or an empty list if it is missing."""
        return sorted(entry.getPath().getName() for entry in self._entries(directory))

    def filled_files(self, directory: str) -> Iterator[str]:
        """Lazily yield the names of the non-empty files directly in ``directory``."""
        for entry in self._entries(directory):
            if entry.getLen() > 0 and entry.isFile():
                yield entry.getPath().getName()

    def count(self, directory: str, pattern: str) -> int:
        """Count the entries directly in ``directory`` whose names match the glob ``pattern``."""
        return len(
            self._fs.listStatus(self._path(directory), self._glob_filter(pattern))
        )

    def usage(self, path: str) -> StorageUsage:
        """Return the recursive file count and total size of ``path``."""
        summary = self._fs.getContentSummary(self._path(path))
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def footer(self, path: str) -> ParquetFooter:
        return ParquetFooter(self._parquet.readFooter(self._conf, self._path(path)))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "", *, overwrite: bool = False) -> None:
        """Write a small text file. Fail if it already exists, unless ``overwrite`` is set."""
        self.write_bytes(path, text.encode(), overwrite=overwrite)

    def write_bytes(
        self, path: str, content: bytes, *, overwrite: bool = False
    ) -> None:
        stream = self._fs.create(self._path(path), overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"cannot create {path}")

    def claim(self, path: str) -> OwnedFolder:
        """Create a directory that must not exist yet. Only directories created this way can be cleaned up."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        return OwnedFolder(self, self.qualify(path))

    def _entries(self, directory: str) -> Iterator[JavaObject]:
        path = self._path(directory)
        if self._fs.isDirectory(path):
            entries = self._fs.listStatusIterator(path)
            while entries.hasNext():
                yield entries.next()


class OwnedFolder:
    """A directory created by this process. All moves and deletes in the library go through this class."""

    def __init__(self, storage: Storage, root: str):
        self.storage = storage
        self.root = root

    def holds(self, path: str) -> bool:
        return f"{self.storage.qualify(path)}/".startswith(f"{self.root}/")

    def move(self, source: str, target: str) -> None:
        """Move ``source``, which must be within this directory, to ``target``, which must not exist."""
        if self.storage.exists(target):
            raise FileExistsError(target)
        self.storage.make_folder(target.rpartition("/")[0])
        if not self.storage._fs.rename(self._own(source), self.storage._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def publish(self, path: str) -> None:
        """Move the whole directory to ``path``, unless it is already there."""
        if self.storage.qualify(path) != self.root:
            self.move(self.root, path)

    def remove(self, path: str) -> None:
        self.storage._fs.delete(self._own(path), True)

    def _own(self, path: str) -> JavaObject:
        if not self.holds(path):
            raise PermissionError(f"{path} was not created by this run")
        return self.storage._path(path)
