"""Hadoop file system operations that Spark's reader and writer do not provide."""

from collections import defaultdict
from collections.abc import Iterable
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._resolve("").getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str = "") -> bool:
        """Return whether this directory, or the entry ``name`` under it, exists."""
        return self._files.exists(self._resolve(name))

    def url(self, name: str) -> str:
        """Return the fully qualified URL of an entry, independent of the working directory."""
        return self._files.makeQualified(self._resolve(name)).toString()

    def names(self, name: str = "") -> list[str]:
        """List sorted entry names in this directory or subdirectory ``name``; empty if missing."""
        if not self.exists(name):
            return []
        entries = self._files.listStatus(self._resolve(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, name: str) -> int:
        """Return the size of the file ``name`` in bytes."""
        return self._files.getFileStatus(self._resolve(name)).getLen()

    def make(self, name: str = "") -> None:
        """Create this directory, or the subdirectory ``name``, if it does not exist."""
        self._files.mkdirs(self._resolve(name))

    def make_temporary(self, name: str) -> None:
        """Create the subdirectory ``name`` and, if it is new, delete it on application exit."""
        if not self.exists(name):
            self.make(name)
            self._files.deleteOnExit(self._resolve(name))

    def discard(self, name: str) -> None:
        """Recursively delete the subdirectory ``name``, which the caller must have just written."""
        self._files.delete(self._resolve(name), True)

    def touch(self, name: str) -> None:
        """Create an empty file; fail if it exists."""
        self._files.create(self._resolve(name), False).close()

    def _resolve(self, name: str) -> JavaObject:
        return self._path_class(f"{self.path}/{name}")


def size_of_files(spark: SparkSession, urls: Iterable[str]) -> int:
    """Return the total size in bytes of the files at ``urls`` (see ``DataFrame.inputFiles``)."""
    files_by_dir = defaultdict(list)
    for url in urls:
        path, _, name = unquote(url).rpartition("/")
        files_by_dir[path].append(name)
    return sum(
        sum(map(Folder(spark, path).size, files_by_dir[path])) for path in files_by_dir
    )
