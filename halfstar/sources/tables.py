"""Parquet tables with atomic commits.

`mode("overwrite")` deletes the old table before the new one exists, so a failed rerun loses the
data. Here each write goes to a new Parquet folder and is visible only once its commit file exists:

    <table>/00000002-5f3a9c1e/part-*.parquet
    <table>/_commits/00000002

A commit lists the folders that make up the table. Tiered compaction keeps the folder count
logarithmic in the number of appends. Writes never delete data, since a reader may still be using
an older snapshot. A table supports a single writer and any number of concurrent readers.
"""

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.sources.files import Location
from halfstar.sources.local import local_table

CommitMetadata = Mapping[str, Any]

# Number of folders in a tier that triggers compaction into one folder of the next tier.
MERGED_FOLDERS = 8

# Folders written by this process and not yet deleted, keyed by table path.
_own_folders: defaultdict[str, set[str]] = defaultdict(set)


class _Version(NamedTuple):
    """A table snapshot: commit number, folder-to-tier mapping, schema and commit metadata."""

    number: int
    folders: dict[str, int]
    schema: StructType | None
    notes: CommitMetadata


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table. With `empty_schema`, it reads as empty until the first commit."""

    spark: SparkSession
    path: str
    empty_schema: StructType | str | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return bool(self._current().folders)

    def notes(self) -> CommitMetadata:
        """Return the metadata of the latest commit."""
        return self._current().notes

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(self._current())

    def read_with_notes(self) -> tuple[DataFrame, CommitMetadata]:
        """Return the rows and commit metadata from the same snapshot."""
        version = self._current()
        return self._scan(version), version.notes

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        notes: CommitMetadata | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Atomically overwrite the table with `rows` and return the new snapshot.

        `check` validates the written rows before the commit and can raise to abort it.
        """
        number = self._last_commit() + 1
        folder = self._write(number, rows, partition_by)
        version = _Version(number, {folder: 0}, rows.schema, notes or {})
        written_df = self._scan(version)
        if check:
            check(written_df)
        self._commit(version)
        return written_df

    def append(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append `rows` to an unpartitioned table."""
        current = self._current()
        folders = {**current.folders, self._write(current.number + 1, rows): 0}
        version = _Version(current.number + 1, folders, rows.schema, notes or {})
        self._commit(version)
        for tier in range(max(folders.values()) + 1):
            version = self._merged(version, tier)

    def live_folders(self) -> list[str]:
        """Return the Parquet folder paths of the current snapshot, for external readers."""
        return self._paths(self._current().folders)

    def retired_folders(self) -> list[str]:
        """Return the folder paths of superseded or aborted writes, excluding any in progress."""
        return self._paths(self._retired(Location(self.spark, self.path).names()))

    def remove_retired(self) -> list[str]:
        """Delete retired folders written by this process. Call only when no reader needs them.

        Returns the deleted paths. Folders from other runs are kept and remain in `retired_folders`.
        """
        retired = self._retired(sorted(_own_folders[self.path]))
        for path in self._paths(retired):
            Location(self.spark, path).remove()
        _own_folders[self.path].difference_update(retired)
        return self._paths(retired)

    def _retired(self, folders: Iterable[str]) -> list[str]:
        current = self._current()
        unreferenced = [name for name in folders if name not in current.folders]
        return [
            name for name in unreferenced if int(name.split("-")[0]) <= current.number
        ]

    def _merged(self, version: _Version, target_tier: int) -> _Version:
        """Compact `target_tier` if it is full, in a new commit that leaves the data unchanged."""
        to_compact = {
            name: tier for name, tier in version.folders.items() if tier == target_tier
        }
        if len(to_compact) < MERGED_FOLDERS:
            return version
        folders = {
            name: tier for name, tier in version.folders.items() if tier != target_tier
        }
        rows = self._scan(version._replace(folders=to_compact))
        folders[self._write(version.number + 1, rows)] = target_tier + 1
        compacted = version._replace(number=version.number + 1, folders=folders)
        self._commit(compacted)
        return compacted

    def _paths(self, folders: Iterable[str]) -> list[str]:
        return [f"{self.path}/{folder}" for folder in folders]

    def _commit_file(self, number: int) -> Location:
        return Location(self.spark, f"{self.path}/_commits/{number:08d}")

    def _last_commit(self) -> int:
        """Find the latest commit number by binary search. Numbers are contiguous from 1."""

        def is_missing(number: int) -> bool:
            return not self._commit_file(number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _current(self) -> _Version:
        number = self._last_commit()
        if not number:
            return _Version(0, {}, None, {})
        data = json.loads(self._commit_file(number).read_text())
        return _Version(
            number, data["folders"], StructType.fromJson(data["schema"]), data["notes"]
        )

    def _scan(self, version: _Version) -> DataFrame:
        if version.folders:
            reader = self.spark.read.schema(version.schema)
            return reader.parquet(*self._paths(version.folders)).selectExpr(
                *version.schema.names
            )
        if self.empty_schema is None:
            raise FileNotFoundError(f"no completed table at {self.path}")
        return local_table(self.spark, [], self.empty_schema)

    def _write(
        self, number: int, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        folder = f"{number:08d}-{uuid.uuid4().hex[:8]}"
        rows.write.partitionBy(*partition_by).parquet(f"{self.path}/{folder}")
        _own_folders[self.path].add(folder)
        return folder

    def _commit(self, version: _Version) -> None:
        record = {
            "folders": version.folders,
            "schema": version.schema.jsonValue(),
            "notes": dict(version.notes),
        }
        self._commit_file(version.number).create_text(json.dumps(record))
