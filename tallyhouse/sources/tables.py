"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old rows before it writes the new ones, so a failed run loses the
table. Here every write goes to a new directory. Only after it succeeds is a small, numbered JSON
manifest committed, listing the directories that make up the new table version::

    staging_zone/FactVentas/tallyhouse_write=5f0c.../sale_date=2021-11-15/part-....parquet
    staging_zone/FactVentas/versions/0000000002.json

Files are never deleted, so concurrent readers are unaffected. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Container, Iterable
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.sources.filesystem import Folder

# Spark discovers each write directory as a partition, so this column name is reserved.
_WRITE_COLUMN = "tallyhouse_write"
# Superseded writes stay on disk, so use a high-compression codec unless the session configures one.
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_CODEC = "zstd"


class IdempotencyToken(NamedTuple):
    """Identifies a job's latest write to a table, so that retrying the write is a no-op."""

    job: str
    step: str


@dataclass(frozen=True)
class _Write:
    """The directory of a single write, and its partitions or files that the table still references."""

    folder: str
    entries: list[str]
    is_whole: bool = True

    def parts(self) -> list[str]:
        return [entry.rpartition("=")[2] for entry in self.entries]

    def only(self, parts: Container[str]) -> _Write:
        entries = [
            entry for entry, part in zip(self.entries, self.parts()) if part in parts
        ]
        return _Write(self.folder, entries, self.is_whole and entries == self.entries)

    def paths(self) -> list[str]:
        return (
            [self.folder]
            if self.is_whole
            else [f"{self.folder}/{entry}" for entry in self.entries]
        )


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    writes: list[_Write] = field(default_factory=list)
    stamps: dict[str, str] = field(default_factory=dict)

    def without(self, parts: set[str]) -> list[_Write]:
        return [write.only(set(write.parts()) - parts) for write in self.writes]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database in the session catalog if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {_quote_sql_string(location)}"
    )


@dataclass(frozen=True)
class Table:
    """A versioned table, optionally partitioned by a non-null date, number or simple string.

    A table can be read and overwritten in *parts*: partitions, identified by their value as a string,
    or, for an unpartitioned table, data files, identified by file name.
    """

    spark: SparkSession
    root: str
    zone: str
    name: str
    database: str

    @property
    def path(self) -> str:
        return f"{self.root}/{self.zone}/{self.name}"

    @property
    def view(self) -> str:
        return f"`{self.database}`.`{self.name}`"

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._versions().names())

    def has(self, stamp: IdempotencyToken | None) -> bool:
        """Return whether the write with this idempotency token is already committed."""
        return stamp is not None and self._current().stamps.get(stamp.job) == stamp.step

    def read(self, parts: Container[str] | None = None) -> DataFrame:
        """Read the current version, or only the given parts. Other parts are pruned before file listing."""
        version = self._current()
        writes = (
            version.writes
            if parts is None
            else [write.only(parts) for write in version.writes]
        )
        return self._read(writes, self._schema(version))

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        stamp: IdempotencyToken | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the table. `rebalance` is unnecessary if `df` is already distributed by the partition column."""
        self._commit(self._current(), [], df, partition_by, stamp, rebalance)

    def append(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        stamp: IdempotencyToken | None = None,
    ) -> None:
        """Append `df`, which must match the table's schema."""
        self.replace_parts(df, (), partition_by, stamp)

    def replace_parts(
        self,
        df: DataFrame,
        parts: Iterable[str],
        partition_by: str | None = None,
        stamp: IdempotencyToken | None = None,
    ) -> None:
        """Overwrite the given parts with `df`. Other parts are not rewritten."""
        base_version = self._current_like(df, partition_by)
        self._commit(
            base_version, base_version.without(set(parts)), df, partition_by, stamp
        )

    def replace_chosen_parts(
        self,
        df: DataFrame,
        select_parts: Callable[[DataFrame], set[str]],
        partition_by: str,
        rebalance: bool = True,
    ) -> None:
        """Stage `df`, pass the staged data to `select_parts`, and overwrite only the partitions it returns."""
        base_version = self._current_like(df, partition_by)
        staged = self._write(df, partition_by, rebalance)
        if parts := select_parts(self._read([staged], df.schema.toNullable())):
            self._add_version(
                base_version,
                [*base_version.without(parts), staged.only(parts)],
                df.schema,
                partition_by,
                None,
            )

    def compact(self, order_by: str | None = None) -> None:
        """Rewrite the table to compact the small files left by incremental writes.

        For an unpartitioned table that is merged by key, pass the merge key as `order_by`.
        """
        df = self.read()
        partition_by = self._current().partition_by
        if not partition_by:
            df = df.repartitionByRange(order_by) if order_by else df.hint("rebalance")
        self.replace(df, partition_by)

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and uncommitted writes, for a retention policy to expire."""
        referenced = {"versions", *(write.folder for write in self._current().writes)}
        return [
            f"{self.path}/{name}"
            for name in Folder(self.spark, self.path).names()
            if name not in referenced
        ]

    def publish(self) -> None:
        """Register the table as the SQL view `database.name`. Later writes refresh the view."""
        version = self._current()
        schema = self._schema(version)
        # Cast explicitly because Spark infers partition column types from directory names.
        columns = ", ".join(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
        part_column = (
            f"`{version.partition_by}`"
            if version.partition_by
            else "_metadata.file_name"
        )
        selects = [
            f"SELECT {columns} FROM parquet.`{self.path}/{write.folder}`"
            + (
                ""
                if write.is_whole
                else f" WHERE {part_column} IN ({', '.join(map(_quote_sql_string, write.parts()))})"
            )
            for write in version.writes
        ]
        query = (
            " UNION ALL ".join(selects)
            or f"SELECT inline(CAST(array() AS array<{schema.simpleString()}>))"
        )
        create_database(self.spark, self.database, f"{self.root}/{self.zone}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.view} COMMENT {_quote_sql_string(self.path)} AS {query}"
        )

    def _is_published(self) -> bool:
        catalog = self.spark.catalog
        return (
            catalog.tableExists(self.view)
            and catalog.getTable(self.view).description == self.path
        )

    def _versions(self) -> Folder:
        return Folder(self.spark, f"{self.path}/versions")

    def _current(self) -> _Version:
        versions = self._versions()
        manifest_names = versions.names()
        if not manifest_names:
            return _Version()
        manifest = json.loads(versions.read(manifest_names[-1]))
        return _Version(
            **manifest | {"writes": [_Write(**write) for write in manifest["writes"]]}
        )

    def _schema(self, version: _Version) -> StructType:
        if version.schema is None:
            raise FileNotFoundError(
                f"table {self.zone}.{self.name} does not exist in {self.root}"
            )
        return StructType.fromJson(version.schema)

    def _current_like(self, df: DataFrame, partition_by: str | None) -> _Version:
        """Return the current version, validating its schema against `df` and its partitioning against `partition_by`."""
        version = self._current()
        if version.schema:
            expected = self._schema(version).simpleString(), version.partition_by
            actual = df.schema.simpleString(), partition_by
            if expected != actual:
                raise ValueError(
                    f"{self.zone}.{self.name} holds {expected}, not {actual}"
                )
        return version

    def _read(self, writes: list[_Write], schema: StructType) -> DataFrame:
        paths = [f"{self.path}/{path}" for write in writes for path in write.paths()]
        if not paths:
            return (
                self.spark.range(0)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
            )
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _commit(
        self,
        base_version: _Version,
        retained_writes: list[_Write],
        df: DataFrame,
        partition_by: str | None,
        stamp: IdempotencyToken | None,
        rebalance: bool = True,
    ) -> None:
        if stamp and base_version.stamps.get(stamp.job) == stamp.step:
            return
        self._add_version(
            base_version,
            [*retained_writes, self._write(df, partition_by, rebalance)],
            df.schema,
            partition_by,
            stamp,
        )

    def _write(
        self, df: DataFrame, partition_by: str | None, rebalance: bool
    ) -> _Write:
        if _WRITE_COLUMN in map(str.lower, df.columns):
            raise ValueError(f"the column name {_WRITE_COLUMN} is reserved")
        folder = f"{_WRITE_COLUMN}={uuid.uuid4().hex}"
        if partition_by and rebalance:
            # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
            df = df.hint("rebalance", partition_by)
        codec = self.spark.conf.get(_CODEC_SETTING, None) or _CODEC
        df.write.parquet(
            f"{self.path}/{folder}", partitionBy=partition_by, compression=codec
        )
        return _Write(folder, Folder(self.spark, f"{self.path}/{folder}").names())

    def _add_version(
        self,
        base_version: _Version,
        writes: list[_Write],
        schema: StructType,
        partition_by: str | None,
        stamp: IdempotencyToken | None,
    ) -> None:
        new_version = _Version(
            number=base_version.number + 1,
            schema=schema.toNullable().jsonValue(),
            partition_by=partition_by,
            writes=[write for write in writes if write.entries],
            stamps=base_version.stamps | ({stamp.job: stamp.step} if stamp else {}),
        )
        self._versions().create(
            f"{new_version.number:010}.json", json.dumps(asdict(new_version))
        )
        if base_version.number and self._is_published():
            self.publish()
