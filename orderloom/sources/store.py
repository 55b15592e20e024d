"""A table store with atomic multi-table commits.

Spark's overwrite mode deletes the old files before it writes the new ones, one table at a time,
so an interrupted job leaves inconsistent output. This store writes each commit to a new folder,
then creates a small manifest listing the folders that make up each table:

    <store>/000002-5f3a9c1e/orders-77d0b2a4/part-*.parquet
    <store>/_commits/000000002.json

Readers use the latest manifest and never see a partial commit. Nothing is deleted;
`TableStore.unused_folders` lists what a retention job can remove. Concurrent writers are not
supported.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, fields, replace
from operator import methodcaller
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom import files
from orderloom.model import TABLES, OrderTables
from orderloom.scaling.skew import build_key_filter
from orderloom.scaling.windows import get_top_n_per_group
from orderloom.sources.formats import read_folders, write_folder

# Compact change sets into one whenever this many accumulate in the same tier.
FOLD_EVERY = 8
_COMMIT_FOLDER = re.compile(r"(\d{6,})-[0-9a-f]{8}")


@dataclass(frozen=True)
class _ManifestEntry:
    """Table metadata. Rows in `changes` override base rows in `folders` with the same `key`."""

    schema: dict
    folders: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    merges: int = 0


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter `df` with a null-safe semi or anti join on all columns of `keys`."""
    renamed = keys.toDF(*(f"_{name}" for name in keys.columns))
    return df.join(
        renamed, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys.columns], how
    )


class Snapshot:
    """A consistent set of tables. DataFrames read from it are not affected by later commits."""

    def __init__(
        self, spark: SparkSession, folder: str, entries: Mapping[str, _ManifestEntry]
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._entries = dict(entries)

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    @property
    def names(self) -> list[str]:
        return sorted(self._entries)

    def has_changes(self, name: str) -> bool:
        """Whether a table has merged changes, which only `read` knows how to apply."""
        return bool(self._entry(name).changes)

    def paths(self, name: str) -> list[str]:
        """Return a table's data folders, for tools that read the files directly."""
        if self.has_changes(name):
            raise ValueError(f"table {name} has merged changes; compact it first")
        return self._resolve(self._entry(name).folders)

    def read(self, name: str) -> DataFrame:
        entry = self._entry(name)
        base = self._base(entry)
        return (
            self._applied(entry, base, self._changes(entry)) if entry.changes else base
        )

    def lookup(self, name: str, criteria: DataFrame | Column) -> DataFrame:
        """Return rows matching `criteria`: a predicate or a single-column DataFrame of values.

        Unlike filtering the result of `read`, this applies change sets only to candidate rows. The
        table is scanned, but only those rows are shuffled.
        """
        entry = self._entry(name)
        if not entry.folders and not entry.changes:
            return self._base(entry)
        by_value = isinstance(criteria, DataFrame)
        row_filter = (
            build_key_filter(criteria) if by_value else methodcaller("where", criteria)
        )
        base = row_filter(self._base(entry))
        if not entry.changes:
            return base
        changes = self._changes(entry)
        if by_value and set(criteria.columns) <= set(entry.key):
            return self._applied(entry, base, row_filter(changes))
        # A matching row may have been superseded, so include every change to its key.
        key_hash = F.xxhash64(*entry.key).alias("_hash")
        key_filter = build_key_filter(
            base.select(key_hash).union(row_filter(changes).select(key_hash))
        )
        return row_filter(
            self._applied(entry, base, key_filter(changes.select("*", key_hash)))
        )

    def base_and_changes(self, name: str) -> tuple[DataFrame, DataFrame]:
        """Return a table's base rows and its latest change per key, with a `removed` flag."""
        entry = self._entry(name)
        latest = self._latest(entry, self._changes(entry))
        return self._base(entry), latest.drop("_set").withColumnRenamed(
            "_removed", "removed"
        )

    def order_tables(self) -> OrderTables:
        """Return the three order tables without their lineage columns."""
        return OrderTables(
            *(self.read(table.name).select(table.columns) for table in TABLES)
        )

    def _entry(self, name: str) -> _ManifestEntry:
        if name not in self._entries:
            raise KeyError(f"no table {name} has been published in {self.folder}")
        return self._entries[name]

    def _resolve(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.folder}/{folder}" for folder in folders]

    def _base(self, entry: _ManifestEntry) -> DataFrame:
        schema = StructType.fromJson(entry.schema)
        return read_folders(self.spark, self._resolve(entry.folders), schema)

    def _changes(self, entry: _ManifestEntry) -> DataFrame:
        schema = (
            StructType.fromJson(entry.schema)
            .add("_removed", "boolean")
            .add("_set", "integer")
        )
        return read_folders(self.spark, self._resolve(entry.changes), schema)

    def _latest(self, entry: _ManifestEntry, changes: DataFrame) -> DataFrame:
        return (
            get_top_n_per_group(changes, entry.key, [F.desc("_set")])
            if entry.changes[1:]
            else changes
        )

    def _applied(
        self, entry: _ManifestEntry, base: DataFrame, changes: DataFrame
    ) -> DataFrame:
        upserts = (
            self._latest(entry, changes).where(~F.col("_removed")).select(base.columns)
        )
        return _filter_by_keys(
            base, changes.select(entry.key), "left_anti"
        ).unionByName(upserts)


class Commit(Snapshot):
    """A set of writes published atomically. Reads from a commit include its own writes."""

    def __init__(self, base: Snapshot, number: int) -> None:
        super().__init__(base.spark, base.folder, base._entries)
        self.name = f"{number:06d}-{uuid4().hex[:8]}"

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with `df`. Sort order is preserved by part file number."""
        self._entries[name] = _ManifestEntry(
            df.schema.jsonValue(), [self._write(name, df)]
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to a table and return the written rows."""
        return self._add(name, df.schema, [self._write(name, df)])

    def route(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> list[DataFrame]:
        """Append each row to the table named by `target_table`, in a single pass.

        `columns_by_table` maps each possible target to its output columns. Return one DataFrame
        of written rows per table.
        """
        folder = self._new_folder("routed")
        routed = df.withColumn("table", target_table)
        routed.write.partitionBy("table").parquet(f"{self.folder}/{folder}")
        listing = files.list_directory(self.spark, f"{self.folder}/{folder}")
        written_dfs = []
        for name, columns in columns_by_table.items():
            partition_dirs = [
                f"{folder}/{child}" for child in listing if child == f"table={name}"
            ]
            written_dfs.append(
                self._add(name, df.select(*columns).schema, partition_dirs)
            )
        return written_dfs

    def merge(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        removed: Column | None = None,
    ) -> DataFrame:
        """Upsert `df` by `key`, deleting the keys of rows where `removed` is true.

        `df` must have one row per key. Only these rows are written, regardless of table size.
        Return the upserted rows, read back from storage.
        """
        self.declare(name, df.schema)
        entry = self._entry(name)
        removed = F.lit(False) if removed is None else removed
        change_set = df.withColumns({"_removed": removed, "_set": F.lit(entry.merges)})
        new_folders = [self._write(name, change_set)]
        updated_entry = replace(
            entry, key=list(key), changes=entry.changes + new_folders
        )
        self._entries[name] = self._folded(
            name, replace(updated_entry, merges=entry.merges + 1)
        )
        new_changes = self._changes(replace(entry, changes=new_folders))
        return new_changes.where(~F.col("_removed")).select(df.columns)

    def compact(self, name: str) -> None:
        """Rewrite a table as plain files, with its merged changes applied."""
        self.replace(name, self.read(name))

    def declare(self, name: str, schema: StructType) -> None:
        """Create a table if needed and add any missing columns, which are null in existing rows."""
        entry = self._entries.get(name, _ManifestEntry(schema.jsonValue()))
        existing = StructType.fromJson(entry.schema)
        added = [column for column in schema if column.name not in existing.names]
        self._entries[name] = replace(
            entry, schema=StructType(existing.fields + added).jsonValue()
        )

    def drop(self, name: str) -> None:
        """Drop a table from this commit if it exists, without deleting its files."""
        self._entries.pop(name, None)

    def restore(self, name: str, snapshot: Snapshot) -> None:
        """Roll back a table to its state in `snapshot`, discarding this commit's writes to it."""
        self.drop(name)
        if name in snapshot:
            self._entries[name] = snapshot._entry(name)

    def _add(self, name: str, schema: StructType, folders: list[str]) -> DataFrame:
        self.declare(name, schema)
        entry = self._entry(name)
        self._entries[name] = replace(entry, folders=entry.folders + folders)
        return read_folders(self.spark, self._resolve(folders), schema)

    def _folded(self, name: str, entry: _ManifestEntry) -> _ManifestEntry:
        """Apply tiered compaction to limit both the change set count and write amplification."""
        count, merges = 1, entry.merges
        while merges % FOLD_EVERY == 0:
            count = count + FOLD_EVERY - 1
            merges = merges // FOLD_EVERY
        if count == 1:
            return entry
        recent_changes = self._changes(replace(entry, changes=entry.changes[-count:]))
        compacted_folder = self._write(name, self._latest(entry, recent_changes))
        return replace(entry, changes=[*entry.changes[:-count], compacted_folder])

    def _new_folder(self, prefix: str) -> str:
        return f"{self.name}/{prefix}-{uuid4().hex[:8]}"

    def _write(self, name: str, df: DataFrame) -> str:
        folder = self._new_folder(name)
        write_folder(df, f"{self.folder}/{folder}")
        return folder


class TableStore(Snapshot):
    """The tables in `folder` as of its latest commit. A new folder is an empty store."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        manifest = {"number": 0, "batch_id": -1, "tables": {}}
        if commits := files.list_directory(spark, f"{folder}/_commits"):
            manifest = json.loads(
                files.read_text(spark, f"{folder}/_commits/{commits[-1]}")
            )
        entries = {
            name: _ManifestEntry(*(entry[f.name] for f in fields(_ManifestEntry)))
            for name, entry in manifest["tables"].items()
        }
        super().__init__(spark, folder, entries)
        self.commit_count: int = manifest["number"]
        self.last_batch_id: int = manifest["batch_id"]

    @contextmanager
    def commit(self, batch_id: int | None = None) -> Iterator[Commit]:
        """Publish the block's writes atomically on exit, or publish nothing if it raises.

        Streaming queries pass `batch_id` so that they can detect replayed batches later.
        """
        number = self.commit_count + 1
        commit = Commit(self, number)
        yield commit
        batch_id = self.last_batch_id if batch_id is None else batch_id
        tables = {name: asdict(entry) for name, entry in commit._entries.items()}
        files.write_text_atomically(
            self.spark,
            json.dumps({"number": number, "batch_id": batch_id, "tables": tables}),
            draft_path=f"{self.folder}/{commit.name}/manifest.json",
            path=f"{self.folder}/_commits/{number:09d}.json",
        )
        self._entries, self.commit_count, self.last_batch_id = (
            commit._entries,
            number,
            batch_id,
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table in its own commit and return the written rows."""
        with self.commit() as commit:
            commit.replace(name, df)
        return self.read(name)

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or aborted commits that no current table references."""
        referenced = {
            folder.split("/")[0]
            for entry in self._entries.values()
            for folder in entry.folders + entry.changes
        }
        matches = map(
            _COMMIT_FOLDER.fullmatch, files.list_directory(self.spark, self.folder)
        )
        finished = {
            match[0]
            for match in matches
            if match and int(match[1]) <= self.commit_count
        }
        return self._resolve(sorted(finished - referenced))
