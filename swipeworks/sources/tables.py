"""Versioned tables with atomic commits, so a failed job cannot corrupt them.

Spark's overwrite mode deletes the old files before the new ones are committed. Here every write is
staged in a new folder, then committed by a small manifest that lists the active folders:

    <table>/data/write=<id>/source_year=2016/part-*.parquet
    <table>/versions/3.json

A job that fails before committing leaves the table unchanged. Committed files are never moved, so
concurrent readers are safe too, and a process only ever deletes folders that it created.
`Table.unused_folders` lists other candidates for a retention job. Only one writer per table is
supported at a time.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from swipeworks.operators.ranking import latest_by_key
from swipeworks.operators.skew import Lookup, aggregate_by_key
from swipeworks.sources import files
from swipeworks.sources.json_lines import JSON_OPTIONS

_DEFAULT_PARTITION = 0
_REPLACED, _APPENDED = "base", "added"
_COMPACTION_RATIO = 0.2

# A snapshot of the write IDs that make up each partition.
VersionStamp = dict[str, list[str]]


@dataclass
class _Version:
    number: int = 0
    writes: dict[int, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    is_live: bool = False
    drops: int = 0


@dataclass
class StagedWrite:
    """A new data folder that is invisible to readers until it is committed."""

    path: str
    is_submitted: bool = False

    @property
    def write(self) -> str:
        """The write ID that identifies this folder in the table's manifests."""
        return self.path.rpartition("write=")[2]


@dataclass
class Table:
    """A table of Parquet or JSON files with atomic commits.

    A *partition* is a value of the first `partition_by` column, a non-null integer such as a year.
    `sort_by` orders the rows within each file, so filters on those columns can skip most data.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    compact_after: int = 16
    _last_seen: _Version = field(default_factory=_Version, init=False, repr=False)
    _own: list[files.ManagedFolder] = field(
        default_factory=list, init=False, repr=False
    )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read a snapshot of all partitions or the given ones. Later writes are not visible."""
        return self._scan(self.folders(partitions))

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[int] | None = None,
        notes: dict | None = None,
    ) -> None:
        """Overwrite the table or the given partitions, truncating those with no rows in `df`."""
        with self.draft(df) as staged:
            self.publish(staged, partitions, notes)

    @contextmanager
    def draft(
        self, df: DataFrame | None = None, write_type: str = _REPLACED
    ) -> Iterator[StagedWrite]:
        """Stage a new folder, writing `df` to it if given. An error before `publish` deletes it."""
        prefix = f"write={write_type}-{self._current().number + 1:010}"
        folder = files.ManagedFolder(self.spark, f"{self.path}/data", prefix)
        staged = StagedWrite(folder.path)
        try:
            if df is not None:
                self._save(df, folder.path)
            yield staged
        except Exception:
            if not staged.is_submitted:
                folder.remove()
            raise
        finally:
            self._own.append(folder)

    def publish(
        self,
        staged: StagedWrite,
        partitions: Iterable[int] | None = None,
        notes: dict | None = None,
    ) -> None:
        """Commit a staged write, overwriting the whole table or the given partitions."""
        current = self._current()
        writes = self._contents(staged)
        notes = notes or {}
        if partitions is not None:
            truncated = {partition: [] for partition in partitions}
            if unexpected_partitions := sorted(writes.keys() - truncated.keys()):
                raise ValueError(
                    f"rows belong to partitions that are not being replaced: {unexpected_partitions}"
                )
            writes = current.writes | truncated | writes
            notes = current.notes | notes
        staged.is_submitted = True
        self._publish(current, writes, notes)

    def append(self, df: DataFrame, notes: dict | None = None) -> list[int]:
        """Append rows and return the affected partitions.

        A partition's appends are compacted into one write after every `compact_after` of them, so
        a long-running stream doesn't leave a folder per batch.
        """
        current = self._current()
        new_writes = self._write(df, _APPENDED)
        updated = {
            part: current.writes.get(part, []) + ids for part, ids in new_writes.items()
        }
        self._publish(current, current.writes | updated, current.notes | (notes or {}))
        appended = self._appended_writes()
        self._tidy(
            [
                part
                for part in new_writes
                if len(appended[part]) % self.compact_after == 0
            ]
        )
        return sorted(new_writes)

    def drop(self) -> None:
        """Logically delete all rows and commit metadata. A no-op if the table doesn't exist."""
        if self.exists() or files.exists(self.spark, self.checkpoint_folder()):
            self._publish(self._current(), {}, {}, is_live=False)

    def exists(self) -> bool:
        """Return whether the table has been written and not dropped since."""
        return self._current().is_live

    def require(self) -> Self:
        """Return the table, or raise if it doesn't exist. `read` alone would return no rows."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return self

    def partitions(self) -> list[int]:
        """List the partitions that have been written, including truncated ones."""
        return sorted(self._current().writes)

    def notes(self) -> dict:
        """Return the commit metadata: progress markers that jobs committed with their data."""
        return dict(self._current().notes)

    def checkpoint_folder(self) -> str:
        """Return the checkpoint root for streams writing to this table. A drop resets them."""
        drop_count = self._current().drops
        return f"{self.path}/checkpoints" + (
            f"-after-drop-{drop_count}" if drop_count else ""
        )

    def stamp(self) -> VersionStamp:
        """Return the current version stamp, for a derived table to save in its commit metadata."""
        return {
            str(part): writes
            for part, writes in self._current().writes.items()
            if writes
        }

    def partitions_changed_since(self, stamp: VersionStamp) -> list[int]:
        """List the partitions written to or truncated since `stamp`."""
        current = self.stamp()
        return sorted(
            int(part)
            for part in current | stamp
            if current.get(part) != stamp.get(part)
        )

    def rows_changed_since(self, stamp: VersionStamp) -> DataFrame | None:
        """Read the folders added or removed since `stamp`, or return None if any was deleted."""
        previous = {
            self._folder(write_id, int(part))
            for part in stamp
            for write_id in stamp[part]
        }
        changed = sorted(previous ^ set(self.folders()))
        return (
            self._scan(changed)
            if all(files.exists(self.spark, f) for f in changed)
            else None
        )

    def folders(self, partitions: Iterable[int] | None = None) -> list[str]:
        """List the active data folders of all partitions or the given ones."""
        writes = self._current().writes
        selected = sorted(
            writes if partitions is None else writes.keys() & set(partitions)
        )
        return [
            self._folder(write_id, part)
            for part in selected
            for write_id in writes[part]
        ]

    def unused_folders(self) -> list[str]:
        """List the folders of superseded and uncommitted writes, including any in progress."""
        data_dir = f"{self.path}/data"
        existing = {
            f"{data_dir}/{name}" for name in files.list_dir(self.spark, data_dir)
        }
        if self.partition_by:
            existing = {
                f"{write_dir}/{name}"
                for write_dir in existing
                for name in files.list_dir(self.spark, write_dir)
                if name != "_SUCCESS"
            }
        return sorted(existing - set(self.folders()))

    def unfinished_folders(self) -> list[str]:
        """List the folders staged since the last commit, such as those left by a failed job."""
        next_version_tag = f"-{self._current().number + 1:010}-"
        names = files.list_dir(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}" for name in names if next_version_tag in name
        ]

    def free_own_unused(self) -> None:
        """Delete folders written by this instance that the current version doesn't reference.

        Readers still using them through an older snapshot will fail.
        """
        active_ids = {
            write_id for ids in self._current().writes.values() for write_id in ids
        }
        for folder in [
            folder
            for folder in self._own
            if StagedWrite(folder.path).write not in active_ids
        ]:
            folder.remove()
            self._own.remove(folder)

    def _pending_folders(self, partition: int) -> list[str]:
        return [
            self._folder(w, partition)
            for w in self._appended_writes().get(partition, [])
        ]

    def _is_due(self, partition: int) -> bool:
        sizes = {
            path: files.size_in_bytes(self.spark, path)
            for path in self.folders([partition])
        }
        pending_bytes = sum(sizes[path] for path in self._pending_folders(partition))
        return pending_bytes >= _COMPACTION_RATIO * sum(sizes.values())

    def _appended_writes(self) -> dict[int, list[str]]:
        appended = {
            partition: [
                write_id for write_id in write_ids if write_id.startswith(_APPENDED)
            ]
            for partition, write_ids in self._current().writes.items()
        }
        return {
            partition: write_ids
            for partition, write_ids in appended.items()
            if write_ids
        }

    def _tidy(self, partitions: list[int]) -> None:
        for part in partitions:
            current, appended = self._current(), self._appended_writes()[part]
            df = self._scan([self._folder(write_id, part) for write_id in appended])
            compacted = self._write(df.hint("rebalance"), _REPLACED).get(part, [])
            retained = [
                write_id
                for write_id in current.writes[part]
                if write_id not in appended
            ]
            self._publish(
                current, current.writes | {part: retained + compacted}, current.notes
            )

    def _scan(self, folders: list[str], *extra_columns: str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/data"
        )
        return reader.load(folders, self.file_format).selectExpr(
            *self.schema.names, *extra_columns
        )

    def _write(self, df: DataFrame, write_type: str) -> dict[int, list[str]]:
        with self.draft(df, write_type) as staged:
            return self._contents(staged)

    def _contents(self, staged: StagedWrite) -> dict[int, list[str]]:
        return {
            partition: [staged.write] for partition in self._partitions_of(staged.write)
        }

    def _save(self, df: DataFrame, folder: str) -> None:
        df = df.selectExpr(*self.schema.names).to(self.schema)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        options = JSON_OPTIONS if self.file_format == "json" else {}
        writer = df.write.partitionBy(*self.partition_by).options(**options)
        writer.save(folder, self.file_format, mode="append")

    def _publish(
        self, previous: _Version, writes: dict, notes: dict, is_live: bool = True
    ) -> None:
        drop_count = previous.drops + (not is_live)
        manifest = json.dumps(
            {"writes": writes, "notes": notes, "is_live": is_live, "drops": drop_count}
        )
        files.create_text(self.spark, self._version_file(previous.number + 1), manifest)

    def _current(self) -> _Version:
        version = self._last_seen.number
        if not version:
            names = files.list_dir(self.spark, f"{self.path}/versions")
            stems = (name.removesuffix(".json") for name in names)
            version = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        while files.exists(self.spark, self._version_file(version + 1)):
            version += 1
        if version != self._last_seen.number:
            manifest = json.loads(
                files.read_text(self.spark, self._version_file(version))
            )
            writes = {
                int(partition): ids for partition, ids in manifest["writes"].items()
            }
            self._last_seen = _Version(version, **manifest | {"writes": writes})
        return self._last_seen

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version}.json"

    def _folder(self, write_id: str, partition: int) -> str:
        folder = f"{self.path}/data/write={write_id}"
        return (
            f"{folder}/{self.partition_by[0]}={partition}"
            if self.partition_by
            else folder
        )

    def _partitions_of(self, write_id: str) -> list[int]:
        if not self.partition_by:
            return [_DEFAULT_PARTITION]
        values = self._folder_values(
            f"{self.path}/data/write={write_id}", self.partition_by[0]
        )
        return [int(value) for value in values]

    def _folder_values(self, folder: str, column: str) -> list[str]:
        names = files.list_dir(self.spark, folder)
        return [
            name.partition("=")[2] for name in names if name.startswith(f"{column}=")
        ]


@dataclass(kw_only=True)
class KeyedTable(Table):
    """A merge-on-read table that exposes only the row with the highest `version` for each `key`.

    An upsert writes only the incoming rows, so its cost doesn't grow with the table. Readers see
    the update immediately, and compaction removes the superseded rows from the partition's files.
    A row that fails the `live_when` condition is a tombstone for its key. The key must determine
    the partition.
    """

    key: Sequence[str]
    version: Sequence[str]
    live_when: str = "true"

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current row for each key. Partitions without pending upserts are plain scans."""
        selected = set(self.partitions() if partitions is None else partitions)
        pending = selected & self._appended_writes().keys()
        compacted_df = self.read_versions(selected - pending)
        return (
            compacted_df.unionByName(self.newest(self.read_versions(pending)))
            if pending
            else compacted_df
        )

    def read_versions(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read all row versions, including superseded ones, for filtering before `newest`."""
        return super().read(partitions)

    def newest(self, df: DataFrame) -> DataFrame:
        """Deduplicate `df` to the latest version of each key and drop tombstones."""
        return latest_by_key(df, self.key, self.version).filter(self.live_when)

    def upsert(self, df: DataFrame, notes: dict | None = None) -> list[int]:
        """Idempotently insert or replace whole rows, and return the affected partitions.

        After every `compact_after` upserts, a partition is compacted if they make up at least 20%
        of its size. This keeps rewrite cost proportional to the incoming data, not the table size.
        """
        return self.append(df, notes)

    def compact(self, partitions: Iterable[int] | None = None) -> None:
        """Rewrite partitions with pending upserts, so that their files hold one row per key."""
        selected = self.partitions() if partitions is None else partitions
        if pending := self._appended_writes().keys() & set(selected):
            self.replace(
                aggregate_by_key(self.read_versions(pending), self.key, self.newest),
                pending,
            )

    def _tidy(self, partitions: list[int]) -> None:
        if to_compact := [part for part in partitions if self._is_due(part)]:
            self.compact(to_compact)


@dataclass(kw_only=True)
class DocumentTable(Table):
    """An unpartitioned table in which all rows sharing a `key` are replaced together.

    An upsert writes only the incoming documents. A row whose `required` column is null is a
    tombstone for its key.
    """

    key: str
    required: str

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current documents. Only keys with pending upserts are joined to resolve them."""
        if not (pending := self._pending_folders(_DEFAULT_PARTITION)):
            return super().read(partitions)
        latest_df = (
            self._scan(pending, "write")
            .groupBy(self.key)
            .agg(F.max("write").alias("latest"))
        )
        versions_df = Lookup(latest_df, [self.key]).join(
            self._scan(self.folders(), "write"), "left"
        )
        current_df = versions_df.filter("write = coalesce(latest, write)")
        return current_df.filter(col(self.required).isNotNull()).select(
            *self.schema.names
        )

    def upserted_since(self, stamp: VersionStamp) -> DataFrame | None:
        """Return the last upsert's documents if it is the only change since `stamp`, else None."""
        *earlier_ids, last_id = self.stamp().get(str(_DEFAULT_PARTITION), [""])
        if earlier_ids != stamp.get(
            str(_DEFAULT_PARTITION), []
        ) or not last_id.startswith(_APPENDED):
            return None
        upserted_df = self._scan([self._folder(last_id, _DEFAULT_PARTITION)])
        return upserted_df.filter(col(self.required).isNotNull())

    def upsert(
        self,
        df: DataFrame,
        affected_keys: DataFrame | None = None,
        notes: dict | None = None,
    ) -> None:
        """Insert or replace whole documents, deleting any `affected_keys` with no rows in `df`."""
        if affected_keys is not None:
            df = df.unionByName(
                affected_keys.select(self.key), allowMissingColumns=True
            )
        self.append(df, notes)

    def compact(self) -> None:
        """Rewrite the table without superseded documents if it has pending upserts."""
        if self._pending_folders(_DEFAULT_PARTITION):
            self.replace(self.read(), notes=self.notes())

    def _tidy(self, partitions: list[int]) -> None:
        if any(map(self._is_due, partitions)):
            self.compact()
