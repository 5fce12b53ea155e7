"""Versioned Parquet table store with atomic multi-table commits.

Each write goes to a new folder, and a commit is a small JSON manifest listing the folders of each
table. If a job fails partway, the previous version stays readable, and its progress metadata (such
as the last completed batch) is always consistent with the data. Files are never overwritten or
deleted; :meth:`Store.superseded_folders` lists what a retention job may remove. A store supports
a single writer and any number of concurrent readers.

Tables used for per-batch lookups are sorted by one column, so a range predicate on that column
skips all but a few row groups and pages in each folder.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pointsmith.operators.joins import join_lookup
from pointsmith.sources.buckets import BucketSpec
from pointsmith.sources.folder import Folder
from pointsmith.sources.scratch import materialize, scratch_path

# Above this folder count, a table's newest small folders are compacted to keep reads cheap.
MAX_FOLDERS = 32

# Parquet page row limit for sorted tables, which sets the granularity of data skipping.
_ROWS_PER_PAGE = 2_000

_LAYER_COLUMN = "_layer"
_TOMBSTONE_COLUMN = "_removed"


class _TableManifest(NamedTuple):
    """A table's metadata. Rows in ``upserts`` replace earlier rows with the same ``key``."""

    schema: dict[str, Any]
    folders: Sequence[str] = ()
    key: Sequence[str] = ()
    upserts: Sequence[str] = ()
    spread_by: str | None = None
    # Bucket column and bucket count of the first folder, if it is bucketed.
    buckets: tuple[str, int] | None = None
    order_by: str | None = None


class Store:
    """A folder of tables, as of its latest commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        latest = self.folder.last_name("_commits/*.json")
        record = (
            json.loads(self.folder.read_text(f"_commits/{latest}")) if latest else {}
        )
        self.version: int = record.get("version", 0)
        self.notes: dict[str, Any] = record.get("notes", {})
        self._tables = {
            name: _TableManifest(**item)
            for name, item in record.get("tables", {}).items()
        }

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def has(self, table: str) -> bool:
        return table in self._tables

    def read(self, table: str, where: str = "true") -> DataFrame:
        """Read a snapshot of the table. Later commits do not affect the returned DataFrame.

        The ``where`` predicate is applied to each folder before upserts are resolved. If a row
        matches it, any row that replaces it must also match. Predicates on the key are always safe.
        """
        if not self.has(table):
            raise LookupError(
                f"No table {table!r} has been published in {self.folder.path}"
            )
        return _read_table(self, table, self._tables[table], where)

    def read_or_empty(self, table: str, template_df: DataFrame) -> DataFrame:
        """Read the table; if absent, return an empty DataFrame with ``template_df``'s columns."""
        if self.has(table):
            return self.read(table)
        nulls = (
            lit(None).cast(field.dataType).alias(field.name)
            for field in template_df.schema
        )
        return self.spark.range(1).select(*nulls).filter(lit(False))

    def partitions(self, table: str) -> list[str]:
        """Return the partition values committed with :meth:`Commit.replace_partitions`."""
        folders = self._tables[table].folders if self.has(table) else ()
        return sorted(folder.rpartition("=")[2] for folder in folders)

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders left by earlier versions and aborted writes."""
        referenced = {note for note in self.notes.values() if isinstance(note, str)} | {
            f"{table}/{folder.partition('/')[0]}"
            for table, manifest in self._tables.items()
            for folder in (*manifest.folders, *manifest.upserts)
        }
        return [
            self.folder.child(f"{parent}/{name}")
            for parent in self.folder.names("*")
            for name in self.folder.names(f"{parent}/write=*")
            if f"{parent}/{name}" not in referenced
            and name < _write_prefix(self.version + 1)
        ]

    @contextmanager
    def commit(self, **notes: Any) -> Iterator[Commit]:
        """Atomically commit the ``with`` block's writes and ``notes``, unless the block raises."""
        commit = Commit(self, dict(self._tables), {**self.notes, **notes})
        yield commit
        record = {
            "version": self.version + 1,
            "notes": commit.notes,
            "tables": {
                name: manifest._asdict() for name, manifest in commit.tables.items()
            },
        }
        self.folder.create(
            f"_commits/{self.version + 1:010d}.json", json.dumps(record).encode()
        )
        self.version, self.notes, self._tables = (
            self.version + 1,
            commit.notes,
            commit.tables,
        )


class Commit:
    """Staged writes that become visible to readers when the commit completes."""

    def __init__(
        self, store: Store, tables: dict[str, _TableManifest], notes: dict[str, Any]
    ) -> None:
        self.store = store
        self.tables = tables
        self.notes = notes

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite the table with ``df``."""
        folder = self._write(table, df, partition_by)
        self.tables[table] = _TableManifest(df.schema.jsonValue(), [folder])

    def replace_ordered(self, table: str, df: DataFrame, order_by: str) -> None:
        """Overwrite the table with ``df`` sorted by ``order_by``. Later writes keep that order."""
        folder = self._write(table, df.orderBy(order_by), order_by=order_by)
        self.tables[table] = _TableManifest(
            df.schema.jsonValue(), [folder], order_by=order_by
        )

    def replace_bucketed(self, table: str, df: DataFrame, buckets: BucketSpec) -> None:
        """Overwrite the table with ``df`` in a bucketed layout. Later writes keep that layout."""
        folder = self._new_folder_name()
        buckets.write(df, self.store.folder.child(f"{table}/{folder}"))
        self.tables[table] = _TableManifest(
            df.schema.jsonValue(), [folder], buckets=buckets
        )

    def replace_partitions(
        self, table: str, df: DataFrame, column: str, values: Iterable[object]
    ) -> None:
        """Overwrite only the partitions in ``values``, including those with no rows in ``df``."""
        new_folder = self._write(table, df, column)
        existing_folders = self._contents(table, df).folders
        folders = {folder.partition("/")[2]: folder for folder in existing_folders}
        for partition in (f"{column}={value}" for value in values):
            folders[partition] = f"{new_folder}/{partition}"
            self.store.folder.make_folder(f"{table}/{new_folder}/{partition}")
        self.tables[table] = _TableManifest(
            df.schema.jsonValue(), list(folders.values())
        )

    def append(
        self, table: str, df: DataFrame, order_by: str | None = None
    ) -> DataFrame:
        """Append ``df`` and return the written rows. ``order_by`` applies only to a new table."""
        manifest = self._contents(table, df, order_by)
        if manifest.upserts:
            return self.upsert(table, df, manifest.key, spread_by=manifest.spread_by)
        folder = self._write(table, df, order_by=manifest.order_by)
        self._extend(table, manifest._replace(folders=[*manifest.folders, folder]))
        return _scan_folders(self.store, table, df.schema, [folder])

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        remove: str | None = None,
        spread_by: str | None = None,
    ) -> DataFrame:
        """Replace all stored rows for each key in ``df``. Only ``df`` is written and returned.

        ``remove`` names an extra boolean column that marks tombstones: rows that delete their key.
        If a single-column key is heavily skewed, ``spread_by`` names a column that distinguishes
        the rows of a hot key. Null keys are supported, except with ``spread_by`` or in a bucketed
        table. A new table is sorted by the first key column.
        """
        if table not in self.tables:
            active_df = df.filter(~col(remove)).drop(remove) if remove else df
            return self.append(table, active_df, order_by=key[0])
        manifest = self.tables[table]
        changes_df = df.withColumnRenamed(remove, _TOMBSTONE_COLUMN) if remove else df
        layer_df = changes_df.withColumn(_LAYER_COLUMN, lit(len(manifest.upserts)))
        folder = self._write(table, layer_df, order_by=manifest.order_by)
        upserts = [*manifest.upserts, folder]
        self._extend(
            table,
            manifest._replace(key=list(key), upserts=upserts, spread_by=spread_by),
        )
        return _scan_folders(
            self.store, table, StructType.fromJson(manifest.schema), [folder]
        )

    def forget(self, table: str) -> None:
        """Drop the table from the manifest if it exists, without deleting its files."""
        self.tables.pop(table, None)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result so that multiple writes can reuse it."""
        return materialize(df, "batch", self.store.spark)

    def read(self, table: str, where: str = "true") -> DataFrame:
        """Read the table including staged writes, for validation and derived tables."""
        return _read_table(self.store, table, self.tables[table], where)

    def attachment_path(self, name: str) -> str:
        """Return a new path for a non-table artifact (e.g. a model), saved in ``notes[name]``."""
        self.notes[name] = f"{name}/{self._new_folder_name()}"
        return self.store.folder.child(self.notes[name])

    def _contents(
        self, table: str, df: DataFrame, order_by: str | None = None
    ) -> _TableManifest:
        return self.tables.get(table) or _TableManifest(
            df.schema.jsonValue(), order_by=order_by
        )

    def _new_folder_name(self) -> str:
        return f"{_write_prefix(self.store.version + 1)}-{uuid4().hex[:12]}"

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        order_by: str | None = None,
    ) -> str:
        folder, writer = self._new_folder_name(), df.write
        if order_by:
            writer = df.sortWithinPartitions(order_by).write
            writer = writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        writer.parquet(
            self.store.folder.child(f"{table}/{folder}"), partitionBy=partition_by
        )
        return folder

    def _extend(self, table: str, manifest: _TableManifest) -> None:
        self.tables[table] = manifest
        # If the table has upserts, its base folders count as a single, oldest part.
        parts = [[folder] for folder in manifest.upserts or manifest.folders]
        if manifest.upserts:
            parts.insert(0, manifest.folders)
        if len(parts) > MAX_FOLDERS:
            get_size = self.store.folder.size
            sizes = [
                sum(get_size(f"{table}/{folder}") for folder in part) for part in parts
            ]
            self._merge_newest(table, manifest, _count_parts_to_keep(sizes))

    def _merge_newest(
        self, table: str, manifest: _TableManifest, keep_count: int
    ) -> None:
        def write_compacted(df: DataFrame) -> str:
            order_by = manifest.order_by
            balanced_df = df.orderBy(order_by) if order_by else df.hint("rebalance")
            return self._write(table, balanced_df, order_by=order_by)

        if not keep_count and manifest.buckets:
            self.replace_bucketed(
                table, self.read(table), BucketSpec(*manifest.buckets)
            )
        elif not keep_count:
            self.tables[table] = manifest._replace(
                folders=[write_compacted(self.read(table))], upserts=()
            )
        elif manifest.upserts:
            retained = manifest.upserts[: keep_count - 1]
            to_compact = manifest.upserts[keep_count - 1 :]
            merged_df = _get_latest_per_key(
                _read_upsert_layers(self.store, table, manifest, to_compact),
                manifest.key,
            )
            folder = write_compacted(
                merged_df.withColumn(_LAYER_COLUMN, lit(len(retained)))
            )
            self.tables[table] = manifest._replace(upserts=[*retained, folder])
        else:
            schema = StructType.fromJson(manifest.schema)
            folder = write_compacted(
                _scan_folders(self.store, table, schema, manifest.folders[keep_count:])
            )
            self.tables[table] = manifest._replace(
                folders=[*manifest.folders[:keep_count], folder]
            )


def open_store(spark: SparkSession, output_dir: str | None, name: str) -> Store:
    """Open the store ``name`` under ``output_dir``, or a new scratch store if that is None."""
    return Store(
        spark,
        scratch_path(spark, name) if output_dir is None else f"{output_dir}/{name}",
    )


def publish(
    df: DataFrame, output_dir: str | None, table: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as the only table in the store named ``table`` and return the stored table."""
    store = open_store(df.sparkSession, output_dir, table)
    with store.commit() as commit:
        for existing_table in store.table_names:
            commit.forget(existing_table)
        commit.replace(table, df, partition_by)
    return store.read(table)


def _write_prefix(version: int) -> str:
    return f"write={version:010d}"


def _scan_folders(
    store: Store, table: str, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    root = store.folder.child(table)
    reader = store.spark.read.schema(schema).option("basePath", root)
    return reader.parquet(*(f"{root}/{folder}" for folder in folders)).select(
        *schema.names
    )


def _count_parts_to_keep(sizes: Sequence[int]) -> int:
    """Count the oldest parts that compaction skips: those larger than all newer parts combined.

    This limits write amplification, as a row is rewritten only when its folder doubles in size.
    """
    compactable_indices = (
        i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
    )
    return min(next(compactable_indices, len(sizes)), len(sizes) - 2)


def _read_table(
    store: Store, table: str, manifest: _TableManifest, where: str
) -> DataFrame:
    schema = StructType.fromJson(manifest.schema)
    if not manifest.buckets:
        parts = [_scan_folders(store, table, schema, manifest.folders)]
        return reduce(
            DataFrame.unionByName, _apply_upserts(store, table, manifest, parts, where)
        )

    buckets, (base_folder, *appended_folders) = (
        BucketSpec(*manifest.buckets),
        manifest.folders,
    )
    parts = [
        buckets.read(store.spark, schema, store.folder.child(f"{table}/{base_folder}"))
    ]
    if appended_folders:
        parts.append(_scan_folders(store, table, schema, appended_folders))
    # Shuffle only the small incremental parts, to match the partitioning of the bucketed base.
    bucketed_df, *incremental_parts = _apply_upserts(
        store, table, manifest, parts, where
    )
    aligned_parts = (
        part.repartition(buckets.number, buckets.key) for part in incremental_parts
    )
    return reduce(DataFrame.unionByName, aligned_parts, bucketed_df)


def _apply_upserts(
    store: Store,
    table: str,
    manifest: _TableManifest,
    parts: list[DataFrame],
    where: str,
) -> list[DataFrame]:
    """Remove upserted keys from ``parts`` and add a part with their latest rows, unless deleted."""
    parts = [part.filter(where) for part in parts]
    if not manifest.upserts:
        return parts
    upserts_df = _read_upsert_layers(store, table, manifest, manifest.upserts).filter(
        where
    )

    def exclude_upserted_keys(part: DataFrame) -> DataFrame:
        if manifest.spread_by:
            (key,) = manifest.key
            return join_lookup(
                part,
                upserts_df.select(key),
                key,
                "left_anti",
                spread_by=manifest.spread_by,
            )
        if manifest.buckets:
            # A null-safe join condition would stop the planner from using the bucketing.
            return part.join(upserts_df, list(manifest.key), "left_anti")
        join_condition = [
            part[column].eqNullSafe(upserts_df[column]) for column in manifest.key
        ]
        return part.join(upserts_df, join_condition, "left_anti")

    latest_df = (
        _get_latest_per_key(upserts_df, manifest.key)
        if len(manifest.upserts) > 1
        else upserts_df
    )
    active_df = latest_df.filter(~col(_TOMBSTONE_COLUMN).eqNullSafe(True))
    return [
        part.select(*parts[0].columns)
        for part in (*map(exclude_upserted_keys, parts), active_df)
    ]


def _read_upsert_layers(
    store: Store, table: str, manifest: _TableManifest, upserts: Sequence[str]
) -> DataFrame:
    schema = (
        StructType.fromJson(manifest.schema)
        .add(_LAYER_COLUMN, "integer")
        .add(_TOMBSTONE_COLUMN, "boolean")
    )
    return _scan_folders(store, table, schema, upserts)


def _get_latest_per_key(upserts_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key's rows from the latest layer that contains it, including tombstones."""
    is_latest = col(_LAYER_COLUMN) == F.max(_LAYER_COLUMN).over(
        Window.partitionBy(*key)
    )
    return (
        upserts_df.withColumn("_is_last", is_latest).filter("_is_last").drop("_is_last")
    )
