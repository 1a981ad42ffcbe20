"""Paths on any Hadoop file system, and three strategies for committing output.

* Write once: write to a hidden directory, then rename it into place (``StoragePath.write_once``).
* Versioned: write a new version next to the old one, then update a pointer (``VersionedPath``).
* Directory swap: archive the old directory and rename the new one into place (``FixedPathTable``).

With each strategy, readers never see a partial write, retries are safe, and output from earlier
runs is never deleted. Like streaming checkpoints, this requires atomic renames.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from iocflow.clock import format_path_timestamp, utc_now
from iocflow.functions.json_text import JSON_OPTIONS
from iocflow.schema import Schema, to_ddl


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


def create_small_df(
    spark: SparkSession, schema: Schema, rows: list[dict[str, Any]]
) -> DataFrame:
    """Create a DataFrame from a few report rows without starting Python workers."""
    values = from_json(lit(json.dumps(rows)), f"array<struct<{to_ddl(schema)}>>")
    return spark.range(1, numPartitions=1).select(inline(values))


@dataclass(frozen=True)
class StoragePath:
    """A path accessible to every executor. Use ``path / "name"`` to build a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, posixpath.join(self.path, name))

    @property
    def name(self) -> str:
        """The final path component."""
        return self._location.getName()

    def resolve(self, relative_path: str) -> StoragePath:
        """Resolve a relative path, which may contain ``..``, against this one."""
        resolved = self._hadoop("Path")(
            self._system.makeQualified(self._location), relative_path
        )
        return StoragePath(self.spark, resolved.toString())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._location)

    def extent(self) -> tuple[int, int]:
        """Return the number of files at or under the path and their total size in bytes."""
        if not self.exists():
            return 0, 0
        summary = self._system.getContentSummary(self._location)
        return summary.getFileCount(), summary.getLength()

    def children(self) -> list[StoragePath]:
        """List non-hidden entries sorted by name. A missing directory is treated as empty."""
        entries = self._system.listStatus(self._location) if self.exists() else []
        names = sorted(entry.getPath().getName() for entry in entries)
        return [self / name for name in names if not name.startswith(("_", "."))]

    def create(self) -> StoragePath:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._location)
        return self

    def create_temporary(self, prefix: str) -> StoragePath:
        """Create a unique subdirectory that is deleted when the application exits."""
        temp_dir = (self / f"{prefix}-{uuid.uuid4().hex}").create()
        self._system.deleteOnExit(temp_dir._location)
        return temp_dir

    def read_parquet(self, schema: Schema) -> DataFrame:
        """Read the path as Parquet, or return an empty DataFrame if it does not exist."""
        if not self.exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(self.path)

    def read_json(self, schema: Schema, **options: str) -> DataFrame:
        """Read the path as JSON Lines, or return an empty DataFrame if it does not exist."""
        if not self.exists():
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).options(
            **JSON_OPTIONS, **options
        )
        return reader.json(self.path)

    def read_note(self, name: str) -> Any:
        """Parse a small JSON file in this directory, or return None if it does not exist."""
        json_file = self / name
        if not json_file.exists():
            return None
        stream = self._context.open(json_file._location)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_note(self, name: str, content: Any) -> None:
        """Atomically create or overwrite a small JSON file in this directory."""
        self.write_file(name, json.dumps(content, indent=2).encode() + b"\n")

    def write_file(self, name: str, content: bytes) -> None:
        """Atomically create or overwrite a small file in this directory."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(temp_file._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        rename_enum = self._hadoop("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._context.rename(temp_file._location, (self / name)._location, options)

    @contextmanager
    def staging(self) -> Iterator[StoragePath]:
        """Yield a unique child path that is hidden from readers and deleted on exit."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._system.delete(staging_dir._location, True)

    def adopt(self, source: StoragePath) -> None:
        """Rename ``source`` to this path, unless it already exists from an earlier attempt."""
        if self.exists():
            return
        self._system.mkdirs(self._location.getParent())
        if (
            not self._system.rename(source._location, self._location)
            and not self.exists()
        ):
            raise OSError(f"could not rename {source.path} to {self.path}")

    def write_once(self, write_fn: Callable[[str], None]) -> None:
        """Atomically write the directory using ``write_fn(path)``. No-op if it already exists."""
        if self.exists():
            return
        with self.resolve("..").staging() as staging_dir:
            write_fn(staging_dir.path)
            self.adopt(staging_dir)

    def _hadoop(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    @cached_property
    def _location(self) -> Any:
        return self._hadoop("Path")(self.path)

    @cached_property
    def _system(self) -> Any:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def _context(self) -> Any:
        return self._hadoop("FileContext").getFileContext(
            self._system.getUri(), self._system.getConf()
        )


@dataclass(frozen=True)
class VersionedPath:
    """A directory of full versions, with a pointer file that identifies the current one."""

    folder: StoragePath

    _POINTER = "_current.json"

    def current(self) -> StoragePath | None:
        """Return the current version's directory, or None if there is no version yet."""
        pointer = self.folder.read_note(self._POINTER)
        return self.folder.resolve(pointer["path"]) if pointer else None

    def read_parquet(self, schema: Schema) -> DataFrame:
        """Read the current version as Parquet, or return an empty DataFrame if there is none."""
        version = self.current()
        return (
            version.read_parquet(schema)
            if version
            else create_empty_df(self.folder.spark, schema)
        )

    def point_to(self, version: StoragePath) -> None:
        """Set an existing directory as the current version."""
        base_path = self.folder.resolve(".").path
        version_path = version.resolve(".").path
        self.folder.write_note(
            self._POINTER, {"path": posixpath.relpath(version_path, base_path)}
        )

    def superseded(self) -> list[StoragePath]:
        """List the versions older than the current one, which jobs no longer read."""
        current = self.current()
        return [
            child
            for child in self.folder.children()
            if current and child.name < current.name
        ]

    @contextmanager
    def replacing(self) -> Iterator[StoragePath]:
        """Yield a path for a new version and make it current if the block succeeds."""
        version = self.folder / format_path_timestamp(utc_now())
        yield version
        self.point_to(version)


@dataclass(frozen=True)
class FixedPathTable:
    """A plain Parquet directory at a fixed path, readable by any client and replaced in full.

    Staged output is first moved to a successor path, then swapped with the table in two renames.
    An interruption between them leaves the table missing until the next reader or writer
    completes the swap.
    """

    folder: StoragePath

    def settled(self) -> StoragePath:
        """Return the table directory, first recovering from a half-completed swap if needed."""
        if not self.folder.exists() and self._successor.exists():
            self.folder.adopt(self._successor)
        return self.folder

    def read_parquet(self, schema: Schema) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been written yet."""
        return self.settled().read_parquet(schema)

    def superseded(self) -> list[StoragePath]:
        """List the archived versions, oldest first. Jobs no longer read them."""
        return self._attic.children()

    def swap_in(self, staging_dir: StoragePath) -> None:
        """Replace the table with a fully written directory on the same file system."""
        self._promote_successor()
        self._successor.adopt(staging_dir)
        self._promote_successor()

    @contextmanager
    def replacing(self) -> Iterator[StoragePath]:
        """Yield a staging path that replaces the table if the block succeeds."""
        with self.folder.resolve("..").staging() as staging_dir:
            yield staging_dir
            self.swap_in(staging_dir)

    def _promote_successor(self) -> None:
        if self._successor.exists():
            if self.folder.exists():
                (self._attic / format_path_timestamp(utc_now())).adopt(self.folder)
            self.folder.adopt(self._successor)

    @cached_property
    def _successor(self) -> StoragePath:
        return self.folder.resolve("..") / "_successors" / self.folder.name

    @cached_property
    def _attic(self) -> StoragePath:
        return self.folder.resolve("..") / "_superseded" / self.folder.name
