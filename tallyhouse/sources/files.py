"""Helpers for paths, markers and small metadata files on any file system that Spark can read.

PySpark has no public file API, so all Hadoop FileSystem calls are confined to this module. It
never deletes files.
"""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    name: str
    path: str
    is_folder: bool
    size: int


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class FileSystem:
    """Wraps the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._class("org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def entries(self, folder: str) -> list[FileEntry]:
        """List the direct children of ``folder`` by name. A missing folder yields an empty list."""
        if not self.exists(folder):
            return []
        entries = []
        for status in self._fs.listStatus(self._path(folder)):
            name = status.getPath().getName()
            path = f"{folder.rstrip('/')}/{name}"
            entries.append(FileEntry(name, path, status.isDirectory(), status.getLen()))
        return sorted(entries)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Move a file or folder to ``target``, which must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}.")

    def copy(self, source: str, target: str) -> None:
        """Copy a file to a new path, which may be on another file system."""
        conf = self._fs.getConf()
        target_path = self._path(target)
        copy = self._class("org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._fs,
            self._path(source),
            target_path.getFileSystem(conf),
            target_path,
            False,
            conf,
        )

    def create(self, path: str, content: str | bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        if self.exists(path):
            raise FileExistsError(path)
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        self.rename(temp_path, path)

    def first_line(self, path: str, max_bytes: int = 2**31 - 1) -> str:
        """Read a UTF-8 file up to the first line feed, stripping the BOM and line ending."""
        stream = self._fs.open(self._path(path))
        line = self._class("org.apache.hadoop.io.Text")()
        try:
            reader = self._class("org.apache.hadoop.util.LineReader")(stream, b"\n")
            reader.readLine(line, max_bytes, max_bytes)
        finally:
            stream.close()
        return line.toString().removeprefix("\ufeff").removesuffix("\r")

    def _class(self, name: str):
        return getattr(self._jvm, name)
