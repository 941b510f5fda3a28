"""Merge changes into a table by rewriting only the affected parts (partitions or files)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    input_file_name,
    lit,
    spark_partition_id,
    substring_index,
)

from tallyhouse.operators.keyed import latest_per_key
from tallyhouse.session import checkpoint
from tallyhouse.sources.tables import IdempotencyToken, Table

_MAX_KEY_RANGES = 32
# Broadcasting this many ids takes about 100 MB per executor.
_MAX_BROADCAST_IDS = 2_000_000


def collect_distinct_parts(df: DataFrame, column: str) -> set[str]:
    """Collect the distinct partition values or file names in a column. The table's part count bounds the result."""
    return {
        row[0] for row in df.select(col(column).cast("string")).distinct().collect()
    }


def with_file_name(df: DataFrame) -> DataFrame:
    """Add a `file` column with each row's source file name, which identifies its part in an unpartitioned table."""
    return df.withColumn("file", substring_index(input_file_name(), "/", -1))


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a filter of a few ranges covering the `key` values in `df`, so Parquet can skip row groups outside them."""
    by_partition = (
        df.select(key)
        .dropna()
        .repartitionByRange(_MAX_KEY_RANGES, key)
        .groupBy(spark_partition_id())
    )
    bounds = by_partition.agg(F.min(key), F.max(key)).collect()
    return reduce(
        or_, (col(key).between(low, high) for _, low, high in bounds), lit(False)
    )


def select_join_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the key columns for a semi or anti join against a table. `df` should be cheap to count.

    Spark considers only the size of the smaller join side, but shuffling full table rows costs far more than
    broadcasting ids. A single bigint key is therefore broadcast up to a row limit; otherwise Spark decides.
    """
    keys_df = df.select(*keys)
    is_single_bigint = [data_type for _, data_type in keys_df.dtypes] == ["bigint"]
    return (
        broadcast(keys_df)
        if is_single_bigint and keys_df.count() <= _MAX_BROADCAST_IDS
        else keys_df
    )


def append_new_rows(table: Table, df: DataFrame) -> None:
    """Append only rows that are not already in the table, so that replays are idempotent."""
    if table.exists():
        df = checkpoint(df.subtract(table.read()))
        if df.isEmpty():
            return
    table.append(df)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per value of `keys`. A failed merge leaves it unchanged.

    If partitioned, all rows for a key must fall in the same partition. Otherwise each file holds a key
    range, regardless of key distribution. Changes mostly affect recent keys, so few files are rewritten.
    """

    table: Table
    keys: Sequence[str]
    partition_by: str | None = None

    def rows_for(self, changes: DataFrame) -> DataFrame:
        """Return the existing rows whose keys appear in `changes`, which must have one row per key."""
        existing = (
            self._stored_near(changes) if self.table.exists() else changes.limit(0)
        )
        return existing.join(
            select_join_keys(changes, self.keys), list(self.keys), "left_semi"
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        stamp: IdempotencyToken | None = None,
    ) -> None:
        """Replace the parts affected by `changes` with `merge_fn(existing rows of those parts, changes)`."""
        if self.table.exists():
            changes = checkpoint(changes)
            if changes.isEmpty():
                return
            affected_parts = self._parts_touched(changes)
            existing = self.table.read(affected_parts)
        else:
            affected_parts, existing = set(), changes.limit(0)
        merged = merge_fn(existing, changes)
        if not self.partition_by:
            merged = merged.repartitionByRange(*self.keys)
        self.table.replace_parts(merged, affected_parts, self.partition_by, stamp)

    def upsert(self, changes: DataFrame, version_cols: Sequence[str]) -> None:
        """Upsert the latest row per key by `version_cols`. Ties keep the existing row and trigger no rewrite."""
        if not self.table.exists():
            self.merge(
                changes,
                lambda _, incoming: latest_per_key(incoming, self.keys, version_cols),
            )
            return
        incoming = checkpoint(latest_per_key(changes, self.keys, version_cols))
        combined = (
            self.rows_for(incoming)
            .withColumn("_stored", lit(True))
            .unionByName(incoming, allowMissingColumns=True)
        )
        latest = latest_per_key(combined, self.keys, [*version_cols, "_stored"])
        self.overwrite(latest.filter("_stored IS NULL").select(*changes.columns))

    def overwrite(self, changes: DataFrame) -> None:
        """Insert `changes`, replacing any existing rows with the same keys. `changes` must have one row per key."""
        keys = list(self.keys)
        self.merge(
            changes,
            lambda existing, incoming: incoming.unionByName(
                existing.join(select_join_keys(incoming, keys), keys, "left_anti")
            ),
        )

    def _stored_near(self, changes: DataFrame) -> DataFrame:
        if self.partition_by:
            return self.table.read(collect_distinct_parts(changes, self.partition_by))
        return self.table.read().filter(build_key_range_filter(changes, self.keys[0]))

    def _parts_touched(self, changes: DataFrame) -> set[str]:
        if self.partition_by:
            return collect_distinct_parts(changes, self.partition_by)
        existing_keys = with_file_name(self._stored_near(changes).select(*self.keys))
        changed_keys = changes.select(*self.keys).distinct()
        return collect_distinct_parts(
            existing_keys.join(changed_keys, list(self.keys), "left_semi"), "file"
        )
