"""Lightweight metadata operations on the cluster's file system (HDFS, S3, local)."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._as_path(path)
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(root)

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._root.toString()

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._as_path(self._root, name))

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        if not self._fs.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._fs.getContentSummary(self._as_path(self._root, name)).getLength()

    def move(self, name: str, new_name: str) -> None:
        source, target = (
            self._as_path(self._root, entry) for entry in (name, new_name)
        )
        if self.holds(new_name) or not self._fs.rename(source, target):
            raise FileExistsError(
                f"{self.uri}/{new_name} was created by another writer"
            )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._as_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, without overwriting an existing file."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._as_path(self._root, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)


class Journal:
    """A commit log of small JSON records, versioned from 1. Adding a record commits a change."""

    _NAME = "{:010d}.json"

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def last_number(self) -> int:
        """Return the latest version. Versions are contiguous, so no directory listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._folder.holds(self._NAME.format(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return upper_bound // 2 + bisect_left(
            range(upper_bound // 2 + 1, upper_bound), True, key=is_missing
        )

    def read(self, version: int) -> dict[str, Any]:
        """Read the record for a version. Version 0 is the empty initial state."""
        return (
            json.loads(self._folder.read_text(self._NAME.format(version)))
            if version
            else {}
        )

    def last(self) -> dict[str, Any]:
        return self.read(self.last_number())

    def add(self, version: int, record: Mapping[str, Any]) -> None:
        """Write a record, failing if another writer has already committed this version."""
        self._folder.create_text(self._NAME.format(version), json.dumps(record))
