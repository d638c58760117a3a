"""Folder and marker-file operations on any file system accessible to the Spark session."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileStamp(NamedTuple):
    """File size and modification time, used to detect changes."""

    length: int
    modified_ms: int


def escape_glob(path: str) -> str:
    """Escape `path` for Spark's readers, which treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def stamp(self, path: str) -> FileStamp | None:
        """Return the file's size and modification time, or None for a folder or missing path."""
        try:
            status = self._fs.getFileStatus(self._path(path))
        except Py4JJavaError:
            if self.exists(path):
                raise
            return None
        return (
            FileStamp(status.getLen(), status.getModificationTime())
            if status.isFile()
            else None
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in `folder`, or an empty list if it doesn't exist."""
        if not self.is_folder(folder):
            return []
        paths = self._paths_of(self._fs.listStatus(self._path(folder)))
        return sorted(path.rpartition("/")[2] for path in paths)

    def paths_in(self, pattern: str) -> list[str]:
        """Return the paths of the entries in all folders that match a glob `pattern`."""
        folders = self._util.stat2Paths(self._fs.globStatus(self._path(pattern)))
        return self._paths_of(self._fs.listStatus(folders)) if folders else []

    def files_at(self, parent: str, name: str) -> Iterator[str]:
        """Yield `name` if it is a file, or else all files under it, relative to `parent`."""
        if not self.is_folder(f"{parent}/{name}"):
            yield name
            return
        for child in self.names(f"{parent}/{name}"):
            yield from self.files_at(parent, f"{name}/{child}")

    def read_text(self, path: str) -> str:
        if not self.is_file(path):
            raise FileNotFoundError(f"No such file: {path}")
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, path: str, text: str) -> None:
        self.publish_bytes(path, text.encode())

    def publish_bytes(self, path: str, content: bytes) -> None:
        """Create a new file atomically by renaming a temporary file that readers ignore."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(content)
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            error_class = FileExistsError if self.exists(target) else OSError
            raise error_class(f"Can't move {source} to {target}")

    def new_folder(self, parent: str, label: str) -> "OwnFolder":
        """Reserve a unique folder name under `parent`."""
        return OwnFolder(self, parent, label)

    def _paths_of(self, statuses: object) -> list[str]:
        """Convert file statuses to path strings.

        Paths are concatenated in the JVM, since one Py4J call per file would take many seconds for
        a year of files.
        """
        paths = self._util.stat2Paths(statuses)
        if not paths:
            return []
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )


class OwnFolder:
    """A uniquely named folder owned by this run. This module can delete only these folders."""

    def __init__(self, filesystem: FileSystem, parent: str, label: str):
        self._filesystem = filesystem
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        self._filesystem._fs.delete(self._filesystem._path(self.path), True)
