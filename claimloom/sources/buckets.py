"""Tables hash-partitioned by key, so that updates rewrite only the affected buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.operators.joins import null_safe_anti_join, union_all
from claimloom.operators.sieve import split_by_possible_match
from claimloom.session import get_shuffle_partitions
from claimloom.sources.store import TableStore
from claimloom.sources.tables import create_local_dataframe

BUCKET_COLUMN = "key_bucket"


class BucketedTable:
    """A hash-partitioned table in which rows with the same key share a partition.

    The bucket count is fixed to the session's shuffle partition count when the table is first
    bucketed. DataFrames that supply keys are evaluated more than once, so materialize them first.

    Args:
        store: the backing table store.
        name: the table's name in the store.
        key: the bucketing expression over the table's columns.
    """

    def __init__(self, store: TableStore, name: str, key: Column) -> None:
        self.store = store
        self.name = name
        self.key = key

    def create(self, schema: StructType | str) -> BucketedTable:
        """Create an empty table if it does not exist."""
        if self.name not in self.store:
            empty_df = self._with_bucket(
                create_local_dataframe(self.store.spark, [], schema)
            )
            self.store.create(self.name, empty_df.schema, [BUCKET_COLUMN])
            self.store.notes(self.name)["buckets"] = self._count()
        return self

    def gather(self, rows: DataFrame, key: Column) -> DataFrame:
        """Add a bucket column derived from ``key`` and repartition to one partition per bucket."""
        bucket = self._bucket(key).cast("int")
        return rows.withColumn(BUCKET_COLUMN, bucket).repartitionById(
            self._count(), F.col(BUCKET_COLUMN)
        )

    def replace(self, rows: DataFrame, *, is_gathered: bool = False) -> DataFrame:
        """Overwrite the table and return the stored rows.

        Set ``is_gathered`` if ``rows`` still has the partitioning produced by :meth:`gather`.
        """
        metadata = self.store.notes(self.name) | {"buckets": self._count()}
        rows = self._with_bucket(rows)
        self.store.replace(
            self.name, rows, partition_by=[BUCKET_COLUMN], is_gathered=is_gathered
        )
        self.store.notes(self.name).update(metadata)
        return self.read()

    def append(self, rows: DataFrame) -> DataFrame:
        """Append rows without reading or rewriting existing data, and return them as stored."""
        return self.store.append(self.name, self._with_bucket(rows)).drop(BUCKET_COLUMN)

    def buckets_of(self, *dfs: DataFrame) -> list[Row]:
        """Return the distinct buckets for the keys in ``dfs``, bucketing the table first if needed."""
        if "buckets" not in self.store.notes(self.name):
            self.replace(self.read())
        bucket_ids = union_all(
            self._with_bucket(df).select(BUCKET_COLUMN) for df in dfs
        )
        return bucket_ids.distinct().collect()

    def read(self, buckets: Sequence[Row] | None = None) -> DataFrame:
        """Read the whole table, or only the given buckets."""
        return self.store.read(self.name, buckets).drop(BUCKET_COLUMN)

    def near(self, keys: DataFrame) -> DataFrame:
        """Read all rows in the buckets that ``keys`` hash to."""
        return self.read(self.buckets_of(keys))

    def rewrite(
        self,
        buckets: Sequence[Row],
        rows: DataFrame,
        retained_rows: DataFrame | None = None,
    ) -> None:
        """Overwrite the given buckets with ``rows`` plus any ``retained_rows`` from :meth:`read`."""
        if buckets:
            retained_rows = (
                None if retained_rows is None else self._with_bucket(retained_rows)
            )
            self.store.replace_partitions(
                self.name, self._with_bucket(rows), buckets, retained_rows
            )

    def upsert(
        self, rows: DataFrame, id_columns: Sequence[str], stale: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by ``id_columns`` and delete existing rows whose ids are in ``stale``.

        The id columns must be unique under null-safe equality and must determine the bucketing key.
        """
        if self.store.is_blank(self.name):
            self.replace(rows)
            return
        ids_to_delete = union_all(
            df.select(*id_columns) for df in (rows, stale) if df is not None
        )
        buckets = self.buckets_of(ids_to_delete)
        candidate_rows, retained_rows = split_by_possible_match(
            self.read(buckets), ids_to_delete, id_columns
        )
        self.rewrite(
            buckets,
            null_safe_anti_join(candidate_rows, ids_to_delete, id_columns).unionByName(
                rows
            ),
            retained_rows,
        )

    def _count(self) -> int:
        return self.store.notes(self.name).get("buckets") or get_shuffle_partitions(
            self.store.spark
        )

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(BUCKET_COLUMN, self._bucket(self.key))

    def _bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self._count()))
