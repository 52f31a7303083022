"""Crash-safe writes to plain Parquet directories that any Parquet reader can open.

New files are written to a staging directory. A journal entry then lists them and the files they
replace, and only then are they moved into place. The next writer completes any interrupted commit.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrameWriter, SparkSession

from spokehouse.storage.files import Folder, Journal

# Callback that cleans up an obsolete path. The library never deletes a caller's data itself.
Discard = Callable[[str], None]

STREAM_SINK_LOG = "_spark_metadata"

_STAGING_DIR = "_staged"


class PlainFolder:
    """A flat Parquet directory that supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._journal = Journal(spark, f"{path}/_changes")
        self.path = self._folder.uri

    def exists(self) -> bool:
        """Return whether the path contains data or has a commit that will add some."""
        return bool(self._folder.names() or self._journal.last_number())

    def files(self) -> dict[str, int]:
        """Return the size of each data file, keyed by file name."""
        return {name: self._folder.size(name) for name in self._folder.names()}

    def history(self) -> list[dict[str, Any]]:
        """Return the metadata (``notes``) of every commit, oldest first."""
        return [entry["notes"] for entry in self.changes()]

    def changes(self, after: int = 0) -> list[dict[str, Any]]:
        """Return the journal entries (``added``, ``replaced``, ``notes``) past commit ``after``."""
        return list(
            map(self._journal.read, range(after + 1, self._journal.last_number() + 1))
        )

    def is_being_rewritten(self) -> bool:
        """Return whether any file replaced by the latest commit still exists."""
        return any(map(self._folder.holds, self._journal.last().get("replaced", ())))

    def noted(self, key: str) -> Any:
        """Return the latest value recorded for a commit metadata key."""
        return self._journal.last().get("latest", {}).get(key)

    def stage(self, writer: DataFrameWriter) -> str:
        """Write files to a staging directory that is invisible to readers, and return its path."""
        if self._folder.holds(STREAM_SINK_LOG):
            raise ValueError(
                f"{self.path} belongs to a stream, whose log alone lists its files"
            )
        staging_path = f"{self.path}/{_STAGING_DIR}/{uuid.uuid4().hex[:16]}"
        writer.parquet(staging_path)
        return staging_path

    def commit(
        self,
        staging_path: str,
        metadata: Mapping[str, Any] | None = None,
        replaced: Mapping[str, Any] | None = None,
        discard: Discard | None = None,
    ) -> None:
        """Commit the staged files, prefixing their names with the partition value, if any.

        ``replaced`` maps the name of each file being replaced to the metadata retained for readers.
        """
        self.finish(discard)
        source_dir = staging_path.removeprefix(f"{self.path}/")
        added = {}
        for name in Folder(self.spark, staging_path).names():
            if partition_value := name.partition("=")[2]:
                files = Folder(self.spark, f"{staging_path}/{name}").names()
                added |= {
                    f"{source_dir}/{name}/{file}": f"{partition_value}-{file}"
                    for file in files
                }
            else:
                added[f"{source_dir}/{name}"] = name
        last_number = self._journal.last_number()
        metadata = dict(metadata or {})
        latest_metadata = self._journal.read(last_number).get("latest", {}) | metadata
        files = {"added": added, "replaced": dict(replaced or {})}
        self._journal.add(
            last_number + 1, files | {"notes": metadata, "latest": latest_metadata}
        )
        self.finish(discard)

    def finish(self, discard: Discard | None = None) -> None:
        """Complete the latest commit. ``discard`` is required if any replaced files remain."""
        entry = self._journal.last()
        for source, name in entry.get("added", {}).items():
            if self._folder.holds(source):
                self._folder.move(source, name)
        for name in filter(self._folder.holds, entry.get("replaced", ())):
            if discard is None:
                raise RuntimeError(
                    f"a rewrite of {self.path} was cut short; run it again first"
                )
            discard(f"{self.path}/{name}")

    def leftovers(self) -> list[str]:
        """List staging directories, which hold only files of failed writes after :meth:`finish`."""
        staging = Folder(self.spark, f"{self.path}/{_STAGING_DIR}")
        return [f"{staging.uri}/{name}" for name in staging.names()]
