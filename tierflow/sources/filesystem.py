"""Lightweight metadata operations on any file system that Spark can access."""

import json
import re
import uuid
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

# URI schemes where uploads are atomic but renames are not.
_OBJECT_STORES = ("s3", "s3a", "gs")


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to one that Arrow can open inside a task."""
    return re.sub(r"\As3a:", "s3:", hadoop_uri)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``. Handles metadata, never row data."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, in the form Spark accepts."""
        return self._fs.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the absolute, percent-encoded URI of a path."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def children(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._fs.listStatus(self._path(directory))
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def replace_text(self, path: str, text: str) -> None:
        """Write a small file atomically, so readers never see partial content."""
        target = self._fs.makeQualified(self._path(path))
        scheme = self._fs.getUri().getScheme()
        if scheme == "file":
            local_path = Path(target.toUri().getPath())
            local_path.parent.mkdir(parents=True, exist_ok=True)
            temp_path = local_path.with_name(f".{uuid.uuid4().hex}.draft")
            temp_path.write_text(text, encoding="utf-8")
            temp_path.replace(local_path)
        elif scheme in _OBJECT_STORES:
            self._put(target, text)
        else:
            self._put_and_rename(target, text)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory to a path that does not exist yet."""
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._path(source), destination
        ):
            raise OSError(f"could not move {source} to {target}")

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Return a handle to a unique directory path under ``parent``, without creating it."""
        path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        return OwnFolder(path, self._fs, self._path(path))

    def _put(self, target, text: str) -> None:
        stream = self._fs.create(target, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _put_and_rename(self, target, text: str) -> None:
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        temp_path = self._path(target.getParent(), f".{uuid.uuid4().hex}.draft")
        self._put(temp_path, text)
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(temp_path, target, options)


@dataclass(frozen=True)
class StateFile:
    """A small JSON file that persists job state across restarts."""

    files: FileSystem
    path: str

    def read(self) -> Any:
        """Return the last value written, or None if the file does not exist."""
        return (
            json.loads(self.files.read_text(self.path))
            if self.files.exists(self.path)
            else None
        )

    def write(self, value: Any) -> None:
        self.files.replace_text(self.path, json.dumps(value))


class OwnFolder:
    """A directory owned by the current run. The library never deletes any other directory.

    When used as a context manager, the directory is deleted on exit.
    """

    def __init__(self, path: str, hadoop_fs, hadoop_path):
        self.path = path
        self.name = path.rpartition("/")[2]
        self._fs = hadoop_fs
        self._hadoop_path = hadoop_path

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *error) -> None:
        self.discard()

    def discard(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def discard_at_exit(self) -> None:
        """Create the directory and register it for deletion on application exit."""
        self._fs.mkdirs(self._hadoop_path)
        self._fs.deleteOnExit(self._hadoop_path)
