"""The sink for all jobs: named Parquet tables published together in an atomic commit.

Overwriting a Parquet directory in place exposes a missing or partially written table to readers,
and loses the table if the job fails. Instead, each write goes to a new directory, and a small
manifest lists the directories that make up each table. A read is a single scan of them::

    <root>/_manifests/0000000007.json                the highest version is the current snapshot
    <root>/_tables/marts/patient_risk_scores/<id>/   data files from one write

Rows are updated by rewriting their partitions (copy-on-write). Files are never modified or deleted,
and a write is invisible until a manifest references it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.sources.filesystem import (
    list_names,
    write_text_atomically,
    read_text,
    archive_path,
)
from claimloom.sources.parquet import write_zstd_parquet
from claimloom.sources.schemas import LINEAGE_COLUMNS
from claimloom.sources.scratch import new_output_folder
from claimloom.sources.tables import create_local_dataframe, read_table, table_path

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Each rewrite that skips shuffling retained rows adds a file to the partition. Compact after this many.
MAX_REWRITES_IN_PLACE = 8

# A selection of partitions, each identified by its partition column values.
Partitions = Iterable[Sequence[Any]]


@dataclass
class TableMetadata:
    """A table's entry in the manifest.

    Attributes:
        schema: the table schema, in Spark's JSON representation.
        partition_by: the partition columns.
        folders: the data directories of each partition. Unpartitioned tables use the single key ''.
        notes: table properties recorded by jobs, such as the inputs it was built from.
    """

    schema: dict[str, Any]
    partition_by: list[str] = field(default_factory=list)
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class TableStore:
    """The tables in an output directory, as of the latest commit when the store was opened.

    Changes are visible to this instance immediately, and are published atomically by :meth:`commit`.
    Only one writer is supported at a time; a concurrent writer fails on commit.

    Attributes:
        root: the output directory. Defaults to a new one under the shared checkpoint directory.
        progress: the last micro-batch applied by each stream, committed with the tables.
        settings: the settings used to compute the marts, committed with the tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root) if root else new_output_folder(spark)
        manifest = {"version": 0, "tables": {}, "progress": {}, "settings": {}}
        if manifest_files := self._list("_manifests"):
            latest_path = f"{self.root}/_manifests/{manifest_files[-1]}"
            manifest = json.loads(read_text(spark.sparkContext, latest_path))
        self.progress: dict[str, int] = manifest["progress"]
        self.settings: dict[str, Any] = manifest["settings"]
        self._version: int = manifest["version"]
        self._tables = {
            name: TableMetadata(**table) for name, table in manifest["tables"].items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        """Return all table names, sorted, in the form ``<namespace>/<table>``."""
        return sorted(self._tables)

    def notes(self, name: str) -> dict[str, Any]:
        """Return a table's mutable properties (empty if it is missing). :meth:`replace` clears them."""
        return self._tables[name].notes if name in self else {}

    def folders(self, name: str, partitions: Partitions | None = None) -> list[str]:
        """Return the current data directories of a table or of the given partitions."""
        table = self._table(name)
        selected = (
            table.folders if partitions is None else _partition_names(table, partitions)
        )
        data_dirs = (
            data_dir
            for part in sorted(selected)
            for data_dir in table.folders.get(part, ())
        )
        return [f"{self.root}/{data_dir}" for data_dir in data_dirs]

    def is_blank(self, name: str) -> bool:
        """Return whether the table is missing or has no data files."""
        return name not in self or not self._tables[name].folders

    def create(
        self, name: str, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table if it does not already exist."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        self._tables.setdefault(
            name, TableMetadata(schema.jsonValue(), list(partition_by))
        )

    def read(self, name: str, partitions: Partitions | None = None) -> DataFrame:
        """Read a snapshot of a table or of the given partitions. Later writes don't affect it."""
        return self._scan(self._table(name), self.folders(name, partitions))

    def raw(self, table: str, all_columns: bool = False) -> DataFrame:
        """Read a raw table from the store, falling back to the input table in the root directory.

        The declared columns are always present. ``all_columns`` adds any extra columns in its files.
        """
        if f"raw/{table}" not in self:
            return read_table(self.spark, self.root, table, all_columns)
        return self.read(f"raw/{table}").drop(*LINEAGE_COLUMNS)

    def raw_paths(self, table: str) -> list[str]:
        """Return the paths that :meth:`raw` reads from."""
        raw_name = f"raw/{table}"
        return (
            self.folders(raw_name)
            if raw_name in self
            else [table_path(self.root, table)]
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        is_gathered: bool = False,
    ) -> DataFrame:
        """Create or replace a table with ``rows``, and return the stored table.

        Set ``is_gathered`` to skip the shuffle if each partition is already clustered in a few tasks.
        """
        clustered_df = rows if is_gathered else _rebalance(rows, partition_by)
        written_dirs = self._write(name, clustered_df, partition_by)
        self._tables[name] = TableMetadata(
            rows.schema.jsonValue(), list(partition_by), written_dirs
        )
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows``, projected to the table's columns, and return the newly stored rows."""
        table = self._table(name)
        clustered_df = _rebalance(
            rows.select(_parse_schema(table).names), table.partition_by
        )
        written_dirs = self._write(name, clustered_df, table.partition_by)
        for partition, data_dirs in written_dirs.items():
            table.folders.setdefault(partition, []).extend(data_dirs)
        return self._scan(
            table, [f"{self.root}/{data_dir}" for (data_dir,) in written_dirs.values()]
        )

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partitions: Partitions,
        retained_df: DataFrame | None = None,
    ) -> None:
        """Overwrite the given partitions with ``rows``, leaving other partitions unchanged.

        Partition values must be simple strings, numbers or dates. ``retained_df`` holds existing
        rows to carry over, read directly from these partitions' files. They are written without a
        shuffle unless compaction is due.

        Raises:
            ValueError: if a row falls outside the given partitions.
        """
        table = self._table(name)
        target_parts = _partition_names(table, partitions)
        rewrites = table.notes.get("rewrites", {})
        columns = _parse_schema(table).names
        is_below_limit = all(
            rewrites.get(part, 0) < MAX_REWRITES_IN_PLACE for part in target_parts
        )
        skip_compaction = retained_df is not None and is_below_limit
        rows = rows.select(columns)
        if skip_compaction:
            rows = retained_df.select(columns).union(
                _rebalance(rows, table.partition_by)
            )
        else:
            rows = (
                rows if retained_df is None else rows.union(retained_df.select(columns))
            )
            rows = _rebalance(rows, table.partition_by)
        written_dirs = self._write(name, rows, table.partition_by)
        if unexpected_parts := written_dirs.keys() - target_parts:
            raise ValueError(
                f"rows for {name} lie in other partitions: {sorted(unexpected_parts)}"
            )
        unchanged_dirs = {
            part: dirs
            for part, dirs in table.folders.items()
            if part not in target_parts
        }
        table.folders = unchanged_dirs | written_dirs
        new_counts = {
            part: rewrites.get(part, 0) + 1 if skip_compaction else 0
            for part in target_parts
        }
        table.notes["rewrites"] = rewrites | new_counts

    def route(
        self,
        rows: DataFrame,
        destination: Column,
        tables: Mapping[str, Sequence[str]],
        *,
        append: bool = False,
    ) -> DataFrame:
        """Route rows to several unpartitioned tables in one pass, and return the newly stored rows.

        Args:
            rows: the input rows, containing the columns of every target table.
            destination: an expression giving each row's target table name.
            tables: a mapping from target table name to its columns.
            append: whether to append to the tables instead of overwriting them.
        """
        routed_df = rows.withColumn(
            "route", F.array_position(F.lit(list(tables)), destination)
        )
        data_dir = f"_routed/{uuid.uuid4().hex}"
        routed_df.write.partitionBy("route").parquet(f"{self.root}/{data_dir}")
        written_parts = self._list(data_dir)
        for route_id, (name, columns) in enumerate(tables.items(), start=1):
            if not append:
                self._tables.pop(name, None)
            self.create(name, StructType([rows.schema[column] for column in columns]))
            if f"route={route_id}" in written_parts:
                self._tables[name].folders.setdefault("", []).append(
                    f"{data_dir}/route={route_id}"
                )
        return (
            self.spark.read.schema(rows.schema)
            .parquet(f"{self.root}/{data_dir}")
            .drop("route")
        )

    def retire_unused(self, name: str) -> None:
        """Archive a table's incomplete and superseded data directories to ``_retired``."""
        active_dirs = self.folders(name) if name in self else []
        for write_id in self._list(f"_tables/{name}"):
            path = f"{self.root}/_tables/{name}/{write_id}"
            if not any(data_dir.startswith(path) for data_dir in active_dirs):
                archive_path(self.spark.sparkContext, path, self.root)

    def commit(self) -> None:
        """Atomically publish all changes made since the last commit."""
        manifest = {
            "version": self._version + 1,
            "tables": {name: asdict(table) for name, table in self._tables.items()},
            "progress": self.progress,
            "settings": self.settings,
        }
        path = f"{self.root}/_manifests/{manifest['version']:010d}.json"
        write_text_atomically(self.spark.sparkContext, path, json.dumps(manifest))
        self._version += 1

    def _table(self, name: str) -> TableMetadata:
        if name not in self:
            raise KeyError(f"{self.root} holds no table {name}")
        return self._tables[name]

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> dict[str, list[str]]:
        """Write rows to a new directory, and return the relative path of each partition written."""
        data_dir = f"_tables/{name}/{uuid.uuid4().hex}"
        if not partition_by:
            write_zstd_parquet(rows, f"{self.root}/{data_dir}")
            return {"": [data_dir]}
        # Partition by copies of the columns, so that the data files retain the originals.
        column_copies = {f"by_{column}": F.col(column) for column in partition_by}
        write_zstd_parquet(
            rows.withColumns(column_copies),
            f"{self.root}/{data_dir}",
            list(column_copies),
        )
        parts = self._list(data_dir)
        for _ in partition_by[1:]:
            parts = [
                f"{part}/{subdir}"
                for part in parts
                for subdir in self._list(f"{data_dir}/{part}")
            ]
        return {part: [f"{data_dir}/{part}"] for part in parts}

    def _scan(self, table: TableMetadata, paths: Collection[str]) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.spark, [], _parse_schema(table))
        return self.spark.read.schema(_parse_schema(table)).parquet(*paths)

    def _list(self, directory: str) -> list[str]:
        return list_names(self.spark.sparkContext, f"{self.root}/{directory}")


def _rebalance(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    # Rebalancing keeps the file count per partition low, and splits skewed partitions across tasks.
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def _parse_schema(table: TableMetadata) -> StructType:
    return StructType.fromJson(table.schema)


def _partition_names(table: TableMetadata, partitions: Partitions) -> set[str]:
    return {
        "/".join(
            f"by_{column}={_NULL_PARTITION if value is None else value}"
            for column, value in zip(table.partition_by, values, strict=True)
        )
        for values in partitions
    }
