"""Versioned table storage with atomic commits for job outputs.

A store is a directory of standard Spark output directories plus versioned manifests::

    <root>/data/<table>-<version>-<id>/...    immutable data files
    <root>/_manifests/<version>.json          maps each table to its data directories

A transaction writes new directories and then commits by publishing the next manifest, so its
tables and progress markers update atomically, and a crash at any point leaves the previous version
readable. The directories listed in a manifest contain exactly the table's rows, so any reader can
load them directly. A store supports only one writer at a time.

This module never deletes committed directories, since a reader may still be using them.
:meth:`Store.reclaimable` lists the ones that the platform's cleanup process can remove. All
manifests must be retained.
"""

import json
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runledger.functions.sql import top_row_per_key, union_by_name
from runledger.sources.files import Folder
from runledger.sources.formats import file_reader, file_writer
from runledger.sources.partitions import Partitioning

UNPARTITIONED = ""


class Table(NamedTuple):
    name: str
    partitioning: Partitioning | None = None
    file_format: str = "parquet"


class Snapshot:
    """A view of a store's tables and progress markers at a specific version."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest: dict):
        self.spark = spark
        self.version: int = manifest["version"]
        self.marks: dict = manifest["marks"]
        self._tables: dict = manifest["tables"]
        self._manifest = manifest
        self._folder = folder

    def tables(self) -> list[Table]:
        return [Table(name) for name in self._tables]

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def attachment(self, label: str) -> str | None:
        """Return the path of an attached directory, such as a saved model, or None if absent."""
        rel_path = self._manifest["attachments"].get(label)
        return rel_path and self._folder.path_of(rel_path)

    def partitions(self, table: Table) -> set[str]:
        return set(self._tables[table.name]["folders"]) if self.has(table) else set()

    def partition_of_row(self, table: Table, df: DataFrame) -> str:
        """Return a SQL expression that computes the partition value for each row of ``df``."""
        (name, expression, choose_size), sizes = (
            table.partitioning,
            self._manifest["sizes"],
        )
        sizes[name] = sizes.get(name) or choose_size(df)
        return f"string({expression.format(size=sizes[name] or 1)})"

    def partitions_of(self, table: Table, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        if not table.partitioning:
            return {UNPARTITIONED}
        partitions_df = df.selectExpr(self.partition_of_row(table, df)).distinct()
        return {partition for (partition,) in partitions_df.collect()}

    def paths(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the table's data directories, optionally limited to ``partitions``."""
        if not self.has(table):
            raise LookupError(
                f"{self._folder.path} has no published table {table.name!r}"
            )
        return [
            self._folder.path_of(rel_path)
            for partition, rel_paths in self._tables[table.name]["folders"].items()
            if partitions is None or partition in partitions
            for rel_path in rel_paths
        ]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        return self._scan(table, self.paths(table, partitions))

    def with_stored(
        self, df: DataFrame, table: Table, partitions: Collection[str]
    ) -> DataFrame:
        """Union ``df`` with the rows stored in ``partitions``, if the table exists."""
        return (
            union_by_name(df, self.read(table, partitions)) if self.has(table) else df
        )

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        entry = self._tables[table.name]
        schema = StructType.fromJson(entry["schema"])
        return file_reader(self.spark, entry["format"], schema).load(paths)


class Transaction(Snapshot):
    """The next, uncommitted version of a store, with read-your-writes semantics.

    Write methods return a DataFrame backed by the newly written files. Different tables may be
    written from different threads.
    """

    def __init__(self, spark: SparkSession, folder: Folder, manifest: dict):
        super().__init__(spark, folder, manifest | {"version": manifest["version"] + 1})
        self._written: list[str] = []

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        new_entry = {
            "format": table.file_format,
            "schema": df.schema.jsonValue(),
            "folders": {},
        }
        entry = self._tables.setdefault(table.name, new_entry)
        table_schema = StructType.fromJson(entry["schema"]).simpleString()
        if (input_schema := df.schema.simpleString()) != table_schema:
            raise ValueError(
                f"Table {table.name!r} has columns {table_schema}, not {input_schema}"
            )
        new_dirs = self._write(table, df)
        for partition, rel_path in new_dirs.items():
            entry["folders"].setdefault(partition, []).append(rel_path)
        return self._scan(
            table, [self._folder.path_of(rel_path) for rel_path in new_dirs.values()]
        )

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Overwrite the whole table, or only ``partitions``, with ``df``."""
        self.drop(table, partitions)
        return self.append(table, df)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        key_cols: Sequence[str],
        precedence: Sequence[str] = (),
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Merge ``df`` into ``partitions``, rewriting them with one row per key.

        ``partitions`` defaults to those present in ``df``. The row with the highest ``precedence``
        is kept, and ties go to the incoming row.
        """
        partitions = self.partitions_of(table, df) if partitions is None else partitions
        combined_df = self.with_stored(
            df.selectExpr("*", "true AS _is_new"), table, partitions
        )
        deduped_df = top_row_per_key(
            combined_df, key_cols, [*precedence, "_is_new"]
        ).drop("_is_new")
        return self.replace(table, deduped_df, partitions)

    def drop(self, table: Table, partitions: Collection[str] | None = None) -> None:
        """Remove the whole table, or only ``partitions``, from the next manifest."""
        if partitions is None:
            self._tables.pop(table.name, None)
        for partition in self.partitions(table).intersection(partitions or ()):
            del self._tables[table.name]["folders"][partition]

    def attach(self, label: str) -> str:
        """Return a new output path for an attachment that is committed with the tables."""
        self._manifest["attachments"][label] = self._new_folder(label)
        return self.attachment(label)

    def detach(self, label: str) -> None:
        self._manifest["attachments"].pop(label, None)

    def _new_folder(self, label: str) -> str:
        rel_path = self._folder.new_name(f"data/{label}-{self.version:06d}-")
        self._written.append(rel_path)
        return rel_path

    def _write(self, table: Table, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a new directory and return each partition's relative path."""
        rel_path = self._new_folder(table.name)
        partition_cols = []
        if table.partitioning:
            partition_cols = [table.partitioning.name]
            df = df.selectExpr(
                "*", f"{self.partition_of_row(table, df)} AS {partition_cols[0]}"
            )
            df = df.hint("rebalance", *partition_cols)
        # Skip the _SUCCESS file: only the manifest may mark a directory as complete.
        writer = file_writer(df, table.file_format)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        writer.save(self._folder.path_of(rel_path), partitionBy=partition_cols)
        if not partition_cols:
            return {UNPARTITIONED: rel_path}
        subdirs = self._folder.subfolders(rel_path)
        return {subdir.partition("=")[2]: f"{rel_path}/{subdir}" for subdir in subdirs}

    def _publish(self) -> None:
        self._folder.publish(
            _manifest_name(self.version), json.dumps(self._manifest).encode()
        )

    def _abandon(self) -> None:
        for rel_path in self._written:
            self._folder.discard(rel_path)


class Store:
    """A transactional table store rooted at a job's target directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self._folder, self._latest_manifest())

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes when the block exits, or roll them back if it raises."""
        transaction = Transaction(self.spark, self._folder, self._latest_manifest())
        try:
            yield transaction
        except Exception:
            transaction._abandon()
            raise
        transaction._publish()

    def reclaimable(self) -> list[str]:
        """List directories unreferenced by the latest version. Call only with no active writer."""
        latest = self.snapshot()
        referenced = {path for table in latest.tables() for path in latest.paths(table)}
        referenced |= set(map(latest.attachment, latest._manifest["attachments"]))
        referenced_parents = {path.rpartition("/")[0] for path in referenced}
        candidates = []
        for rel_path in (
            f"data/{subdir}" for subdir in self._folder.subfolders("data")
        ):
            if self._folder.path_of(rel_path) in referenced_parents:
                candidates += [
                    f"{rel_path}/{subdir}"
                    for subdir in self._folder.subfolders(rel_path)
                ]
            else:
                candidates.append(rel_path)
        return [
            path
            for path in map(self._folder.path_of, candidates)
            if path not in referenced
        ]

    def _latest_manifest(self) -> dict:
        """Load the latest manifest.

        Versions are consecutive, so exponential search finds it without a directory listing.
        """
        version, step = 0, 1
        while step:
            if self._folder.exists(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version == 0:
            return {
                "version": 0,
                "sizes": {},
                "marks": {},
                "tables": {},
                "attachments": {},
            }
        return json.loads(self._folder.read_text(_manifest_name(version)))


def _manifest_name(version: int) -> str:
    return f"_manifests/{version:012d}.json"
