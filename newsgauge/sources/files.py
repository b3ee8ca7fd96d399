"""Folder operations on any Hadoop-compatible file system. These handle paths, not table data."""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterable, Iterator
from contextlib import closing
from datetime import datetime, timezone
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession

from newsgauge.session import run_concurrently


def isolated_append_options() -> dict[str, str]:
    """Return write options that isolate an append from any earlier append that was killed.

    By default all jobs stage output in ``_temporary/0`` under their target, so the next append
    would also commit the killed job's completed tasks and duplicate their rows.
    """
    return {"mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30))}


def _is_data_file(name: str) -> bool:
    """Return False for names Spark skips: dot or underscore prefixes, and in-progress copies."""
    return not name.startswith((".", "_")) and not name.endswith("._COPYING_")


# Metadata files and temporary folders created by Spark and Hadoop writers.
_WRITER_FILES = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|\..*\.crc"
)


class Folder:
    """A folder, which need not exist yet. Entries are addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._location.toString()

    def _entry(self, name: str):
        return self._path_class(f"{self.uri}/{name}") if name else self._location

    @property
    def encoded_uri(self) -> str:
        """The folder's percent-encoded URI, matching how Spark reports file paths."""
        return self._location.toUri().toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._entry(name))

    def has_match(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return bool(self._fs.globStatus(self._entry(pattern)))

    def entries(self, name: str = "") -> list[str]:
        """List the visible files and folders directly under this folder or the named subfolder."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(name))
        )
        return sorted(filter(_is_data_file, names))

    def walk(self, name: str = "") -> Iterator[tuple[str, bool]]:
        """Recursively yield each file's relative path and whether Spark would read it.

        Hidden folders are yielded without being traversed. Empty hidden files and writer artifacts
        are skipped.
        """
        for status in (
            self._fs.listStatus(self._entry(name)) if self.exists(name) else ()
        ):
            entry = status.getPath().getName()
            is_folder = status.isDirectory()
            relative_path = f"{name}/{entry}" if name else entry
            if _is_data_file(entry):
                yield from (
                    self.walk(relative_path) if is_folder else [(relative_path, True)]
                )
            elif (is_folder or status.getLen()) and not _WRITER_FILES.fullmatch(entry):
                yield relative_path, False

    def first_files(self, name: str) -> Iterator[str]:
        """Yield one data file from a partition folder, or from each of its nested partitions."""
        for status in self._fs.listStatus(self._entry(name)):
            entry = status.getPath().getName()
            if "=" in entry:
                yield from self.first_files(f"{name}/{entry}")
            elif _is_data_file(entry):
                yield f"{name}/{entry}"
                return

    def require_only_output(self) -> None:
        """Raise unless every visible entry looks like Spark output and is safe to overwrite.

        This prevents a mistyped path from wiping an unrelated folder.
        """
        unexpected = [
            name for name in self.entries() if not re.match(r"part-|\w+=", name)
        ]
        if unexpected:
            raise FileExistsError(
                f"will not replace {self.uri}, because it holds {unexpected[0]}"
            )

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._location)

    def mark(self, name: str) -> None:
        """Create an empty marker file and any missing parent folders."""
        self.write(name, b"")

    def write(self, name: str, content: bytes) -> None:
        """Write a small file, creating any missing parent folders."""
        with closing(self._fs.create(self._entry(name), True)) as stream:
            stream.write(content)

    def archive(self, names: Iterable[str], archive_dir: str) -> None:
        """Move entries into a new timestamped archive folder, preserving their names.

        Using a new folder ensures archived data is never overwritten. The archive must be on the
        same file system.
        """
        archive_id = f"{datetime.now(timezone.utc):%Y%m%d-%H%M%S}-{uuid4().hex[:8]}"
        destination = Folder(self._spark, f"{archive_dir}/{archive_id}")
        run_concurrently(
            self._spark, [partial(self.move, name, destination) for name in names]
        )

    def move(self, name: str, destination: Folder) -> None:
        """Move an entry to another folder, raising if the target already exists."""
        target = destination._entry(name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._entry(name), target):
            raise OSError(f"could not move {self.uri}/{name} to {destination.uri}")


class TemporaryFolder(Folder):
    """A uniquely named folder that is deleted on release or when the application exits.

    It is the only kind of folder that this library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._location)

    def release(self) -> None:
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)
