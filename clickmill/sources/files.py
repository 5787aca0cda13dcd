"""File utilities built on the Hadoop FileSystem API, so they work on local disks, HDFS and object stores."""

import json
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from datetime import UTC, datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

_MAX_CONCURRENT_REQUESTS = 16


class HadoopFileSystem:
    """Wrapper for the file system containing `root`, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden. A file path lists only that file."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def qualified(self, path: str) -> str:
        """Return the path with its scheme and authority, so it resolves identically on every machine."""
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the qualified path as a percent-encoded URI, for non-Hadoop libraries."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def read_bytes(self, path: str) -> bytes:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(content)

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_bytes(path))

    def commit_json(self, path: str, content: Any) -> None:
        """Atomically write a new JSON file, failing if it already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        temp_path = f"{path.rpartition('/')[0]}/.draft-{generate_unique_timestamp()}"
        self.create_text(temp_path, json.dumps(content, indent=2))
        self.move(temp_path, path)

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Create a directory whose name is unique across runs and sorts by creation time."""
        path = f"{parent.rstrip('/')}/{prefix}-{generate_unique_timestamp()}"
        self.make_folder(path)
        return OwnFolder(path, self._system, self._path(path))


class OwnFolder:
    """A directory created by this run. The library never deletes anything else."""

    def __init__(self, path: str, fs, hadoop_path):
        self.path = path
        self._system = fs
        self._hadoop_path = hadoop_path

    def remove(self) -> None:
        self._system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._hadoop_path)


def run_concurrently(operation: Callable[[str], None], names: Collection[str]) -> None:
    """Apply a file operation to independent names concurrently, since object store requests have high latency.

    If an operation fails, wait for in-flight operations to finish and then raise its error.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        list(pool.map(operation, names) if len(names) > 1 else map(operation, names))


def generate_unique_timestamp() -> str:
    """Return a UTC timestamp with a random suffix, for unique file names that sort chronologically."""
    return f"{datetime.now(UTC):%Y%m%d_%H%M%S_%f}_{uuid4().hex[:8]}"
