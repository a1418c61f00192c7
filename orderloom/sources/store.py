"""A Parquet table store with atomic multi-table commits.

Every write goes to a new folder, and a commit is a small manifest file listing each table's
folders. Readers use the latest manifest, so they never see the output of a job that was
rejected, was interrupted or is still running. Files are never overwritten or deleted.

    <root>/data/<table>-<id>/part-*.parquet
    <root>/commits/<version>.json
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.operators.joins import (
    build_key_filter,
    get_latest_per_key,
    union_all,
    anti_join,
)
from orderloom.session import run_concurrently
from orderloom.sources.folder import Folder
from orderloom.sources.scratch import scratch_folder
from orderloom.sources.tables import Ledger

# Merge the newest patches after this many upserts to limit read amplification.
MAX_PATCHES = 16
# Merge appended folders after this many appends so streams do not accumulate small files.
MAX_APPENDS = 32


class MissingTable(LookupError):
    """Raised when the store has no committed table with the given name."""


class CommitConflict(RuntimeError):
    """Raised when another writer committed first. No writes are visible; retry the transaction."""


@dataclass
class _TableFiles:
    """A table's manifest entry: its data folders and the patch folders merged on read by `key`.

    `laid_out_by` is the partition column, and `sources` lists the table's upstream tables.
    """

    schema: dict
    folders: list[str] = field(default_factory=list)
    appended: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    laid_out_by: str | None = None
    sources: list[str] = field(default_factory=list)


class Snapshot:
    """A view of the tables as of one commit. `notes` holds the job metadata committed with them."""

    def __init__(self, store: Store):
        self.spark = store.spark
        self._folder = store.folder
        commit = json.loads(self._folder.read_last("commits/*.json") or "{}")
        self.version: int = commit.get("version", 0)
        self.notes: dict[str, Any] = commit.get("notes", {})
        self._tables = {
            name: _TableFiles(**files)
            for name, files in commit.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def read(self, name: str, key_filter: Callable = lambda df: df) -> DataFrame:
        """Read a table, applying the optional `key_filter` before merging its patches."""
        if name not in self:
            raise MissingTable(
                f"{self._folder.path} has no table {name!r}; it has {self.names}"
            )
        files = self._tables[name]
        schema = StructType.fromJson(files.schema)
        base_df = key_filter(self._scan(files.folders + files.appended, schema))
        if not files.patches:
            return base_df
        patches_df = key_filter(self._scan_patches(files))
        unchanged_df = anti_join(base_df, patches_df, files.key)
        if len(files.patches) > 1:
            patches_df = get_latest_per_key(patches_df, files.key, ["_patch"])
        return unchanged_df.unionByName(
            patches_df.filter("NOT _deleted").select(base_df.columns)
        )

    def read_matching(
        self, name: str, batch_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Read the rows whose `key` appears in `batch_df` from a table upserted by that key.

        The filter is applied during the scan, so the shuffle scales with the batch, not the table.
        If the table does not exist yet, return an empty DataFrame with the schema of `batch_df`.
        """
        if name not in self:
            return self._scan([], batch_df.schema)
        return self.read(name, build_key_filter(batch_df, key))

    def read_or_empty(self, name: str, like: DataFrame) -> DataFrame:
        """Read a table or, if it is missing, return an empty one with the schema of `like`."""
        return self.read(name) if name in self else self._scan([], like.schema)

    def sizes(self, names: Iterable[str]) -> dict[str, int]:
        """Return the row count of each named table, computed in a single job."""
        counts = dict.fromkeys(names, 0)
        if counts:
            labels = union_all(
                self.read(name).selectExpr(f"'{name}' AS name") for name in counts
            )
            counts.update(labels.groupBy("name").count().collect())
        return counts

    def ledger(self) -> Ledger:
        """Return the four entity tables as of this commit."""
        return Ledger(lambda table: self.read(table.name))

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = [f"{self._folder.path}/{folder}" for folder in folders]
        if not paths:
            return (
                self.spark.range(1)
                .select(_align_to_schema(schema, available=[]))
                .filter("false")
            )
        return self.spark.read.schema(schema).parquet(*paths)

    def _scan_patches(self, files: _TableFiles, start: int = 0) -> DataFrame:
        schema = StructType.fromJson(files.schema).add("_patch", "integer")
        return self._scan(files.patches[start:], schema.add("_deleted", "boolean"))


class Transaction(Snapshot):
    """A snapshot plus staged writes that are visible only to this transaction until `commit`.

    When used as a context manager, it commits on exit unless the block raises.
    """

    def __init__(self, store: Store):
        super().__init__(store)
        self._outdated: set[str] = set()

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.commit()

    def replace(self, name: str, df: DataFrame, sources: Sequence[str] = ()) -> None:
        """Overwrite the table with `df`.

        A commit that changes any of its `sources` drops the table as stale, unless the table is
        written again after that change.
        """
        folders = [self._write(name, df)]
        self._tables[name] = _TableFiles(
            df.schema.jsonValue(), folders, sources=list(sources)
        )
        self._changed(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.replace, *table) for table in tables.items()]
        )

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_col: str,
        should_replace: Callable[[str], bool],
    ) -> None:
        """Overwrite selected partitions of a table partitioned by `partition_col` with `df`.

        Existing partitions are dropped if `should_replace` is true for their string value.
        Rebalancing gives a small partition one file and spreads a large one over many tasks.
        """
        existing = self._tables[name].folders if name in self else []
        retained = [
            part
            for part in existing
            if not should_replace(part.rpartition("/part=")[2])
        ]
        folders = retained + self._write_by_value(name, df, partition_col)
        self._tables[name] = _TableFiles(
            df.schema.jsonValue(), folders, laid_out_by=partition_col
        )
        self._changed(name)

    def add_column(self, name: str, column: str, dtype: str) -> None:
        """Add a column if it is missing. Only metadata changes; existing rows read it as null."""
        schema = self.read(name).schema
        if column not in schema.names:
            self._tables[name].schema = (
                StructType(schema.fields[:]).add(column, dtype).jsonValue()
            )

    def drop(self, *names: str) -> None:
        """Drop tables from the next commit. Earlier commits keep their files."""
        for name in names:
            self._tables.pop(name, None)
            self._changed(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to a table, creating it if needed. Return the appended rows as stored."""
        if name in self and self._tables[name].patches:
            # An existing patch would shadow an appended row with the same key.
            return self.upsert(name, df, self._tables[name].key)
        self._appendable(name, df.schema)
        return self._add_folder(name, df)

    def append_after(self, name: str, df: DataFrame, key: str, last_key: int) -> None:
        """Append rows whose `key` exceeds `last_key`, the high-water mark of the stored keys.

        If no patch contains a higher key either, the rows are stored as a plain append, so readers
        do not need a shuffle to find the latest version of each.
        """
        files = self._tables.get(name)
        is_patched = files and files.patches and files.key == [key]
        if (
            is_patched
            and self._scan_patches(files).filter(F.col(key) > last_key).isEmpty()
        ):
            self._merge_appends(name)
            self._add_folder(name, df)
            self._changed(name)
        else:
            self.append(name, df)

    def append_split(
        self,
        df: DataFrame,
        routing_expr: str,
        table_columns: Mapping[str, Sequence[str]],
    ) -> dict[str, DataFrame]:
        """Append to several tables in one pass. Return the rows appended to each, as stored.

        The SQL expression `routing_expr` gives each row's target table, and `table_columns` maps
        each table to the columns of `df` it stores.
        """
        routed_df = df.selectExpr("*", f"{routing_expr} AS _table")
        folder = self._write("-".join(table_columns), routed_df, ["_table"])
        appended = {}
        for name, columns in table_columns.items():
            schema = StructType([df.schema[column] for column in columns])
            partitions = [
                part for part in [f"{folder}/_table={name}"] if self._folder.has(part)
            ]
            self._appendable(name, schema).appended.extend(partitions)
            appended[name] = self._scan(partitions, schema)
        return appended

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str], delete_when: str = "false"
    ) -> DataFrame:
        """Upsert rows by `key`, deleting those that match the SQL predicate `delete_when`.

        Keys in `df` must be unique and are compared null-safely. Only `df` is written, so the
        cost scales with the size of the change, not the table. Return `df` as stored.
        """
        files = self._tables.setdefault(name, _TableFiles(df.schema.jsonValue()))
        if files.patches and files.key != list(key):
            self.compact(name)
        elif len(files.patches) >= MAX_PATCHES:
            self._merge_patches(name)
        schema = StructType.fromJson(files.schema)
        patch_df = df.select(
            *_align_to_schema(schema, df.columns),
            F.expr(f"{len(files.patches)} AS _patch"),
            F.expr(f"coalesce({delete_when}, false) AS _deleted"),
        )
        files.patches.append(self._write(name, patch_df))
        files.key = list(key)
        self._changed(name)
        return self._scan(files.patches[-1:], schema)

    def delete_range(self, name: str, key: str, first_key: int, last_key: int) -> None:
        """Delete the rows whose `key` is between `first_key` and `last_key`, inclusive.

        Trailing appends that fall entirely within the range are dropped from the manifest; earlier
        commits keep their files. Any remaining rows in the range get key-only tombstones.
        """
        files = self._tables[name]
        in_range = F.col(key).between(first_key, last_key)
        schema = StructType.fromJson(files.schema)
        outside = ~in_range | F.col(key).isNull()
        while (
            files.appended
            and self._scan(files.appended[-1:], schema).filter(outside).isEmpty()
        ):
            files.appended.pop()
        keys_to_delete = self.read(name).filter(in_range).select(key)
        if not keys_to_delete.isEmpty():
            self.upsert(name, keys_to_delete, [key], delete_when="true")
        self._changed(name)

    def compact(self, name: str) -> None:
        """Compact an incrementally written table into evenly sized files.

        Partitioned tables keep their partitioning. Keyed tables are sorted by key, which enables
        data skipping for reads that filter on it.
        """
        df, files = self.read(name), self._tables[name]
        if files.laid_out_by:
            files.folders = self._write_by_value(name, df, files.laid_out_by)
        else:
            balanced_df = df.orderBy(*files.key) if files.key else df.hint("rebalance")
            files.folders = [self._write(name, balanced_df)]
        files.appended, files.patches = [], []

    def commit(self) -> None:
        """Atomically make this transaction's writes and `notes` visible to new readers."""
        self.drop(*self._outdated)
        version = self.version + 1
        tables = {name: asdict(files) for name, files in self._tables.items()}
        manifest = json.dumps(
            {"version": version, "notes": self.notes, "tables": tables}
        )
        try:
            self._folder.create(f"commits/{version:012}.json", manifest)
        except FileExistsError as exc:
            raise CommitConflict(
                f"Version {version} was committed by another writer"
            ) from exc
        self.version = version

    def _changed(self, name: str) -> None:
        self._outdated.discard(name)
        tables = list(self._tables.items())
        self._outdated.update(
            dependent for dependent, files in tables if name in files.sources
        )

    def _merge_patches(self, name: str) -> None:
        """Merge folders, starting at the oldest that is no larger than all newer ones combined.

        This limits write amplification: a row is rewritten about once each time the table doubles
        in size, rather than every few batches.
        """
        files = self._tables[name]
        get_size = self._folder.size
        sizes = [
            sum(map(get_size, files.folders + files.appended)),
            *map(get_size, files.patches),
        ]
        max_start = len(sizes) - 2
        start = (
            next(
                (i for i in range(max_start) if sizes[i] <= sum(sizes[i + 1 :])),
                max_start,
            )
            - 1
        )
        if start < 0:
            return self.compact(name)
        merged_df = get_latest_per_key(
            self._scan_patches(files, start), files.key, ["_patch"]
        )
        merged_df = merged_df.withColumn("_patch", F.lit(start)).orderBy(*files.key)
        files.patches[start:] = [self._write(name, merged_df)]

    def _appendable(self, name: str, schema: StructType) -> _TableFiles:
        """Create or compact the table as needed for an append, and return its manifest entry."""
        if name in self and self._tables[name].patches:
            # An existing patch would shadow an appended row with the same key.
            self.compact(name)
        files = self._tables.setdefault(name, _TableFiles(schema.jsonValue()))
        self._merge_appends(name)
        self._changed(name)
        return files

    def _merge_appends(self, name: str) -> None:
        files = self._tables[name]
        if len(files.appended) >= MAX_APPENDS:
            appended_df = self._scan(files.appended, StructType.fromJson(files.schema))
            files.folders.append(self._write(name, appended_df))
            files.appended = []

    def _add_folder(self, name: str, df: DataFrame) -> DataFrame:
        files = self._tables[name]
        schema = StructType.fromJson(files.schema)
        folder = self._write(name, df.select(_align_to_schema(schema, df.columns)))
        files.appended.append(folder)
        return self._scan([folder], schema)

    def _write_by_value(
        self, name: str, df: DataFrame, partition_col: str
    ) -> list[str]:
        balanced_df = df.withColumn("part", F.col(partition_col)).hint(
            "rebalance", "part"
        )
        folder = self._write(name, balanced_df, ["part"])
        return [f"{folder}/{part}" for part in self._folder.names(f"{folder}/part=*")]

    def _write(
        self, prefix: str, df: DataFrame, partition_by: list[str] | None = None
    ) -> str:
        folder = f"data/{prefix}-{uuid4().hex}"
        df.write.parquet(f"{self._folder.path}/{folder}", partitionBy=partition_by)
        return folder


class Store:
    """A table store rooted at a folder, which does not need to exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty store in shared scratch storage, for runs that specify no target."""
        return cls(spark, scratch_folder(spark, label))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit, isolated from later commits."""
        return Snapshot(self)

    def read(self, name: str) -> DataFrame:
        """Read a table at the latest commit. Use `snapshot` for consistent multi-table reads."""
        return self.snapshot().read(name)

    def begin(self) -> Transaction:
        """Begin a transaction from the latest commit. To abort it, leave it uncommitted."""
        return Transaction(self)

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables in a single commit."""
        with self.begin() as transaction:
            transaction.replace_all(tables)


def _align_to_schema(schema: StructType, available: Sequence[str]) -> list[Column]:
    """Return expressions that cast columns to `schema`, using null for those not in `available`."""
    return [
        F.expr(
            f"CAST({f'`{column.name}`' if column.name in available else 'NULL'} "
            f"AS {column.dataType.simpleString()}) AS `{column.name}`"
        )
        for column in schema
    ]
