"""Full loads that atomically replace each source table with its export."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    format_string,
    lit,
    lower,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.errors import BadInputError
from tallyhouse.functions import csv_text
from tallyhouse.operators.joins import union_all
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.csv_files import (
    INVALID_FILTER,
    cast_fields,
    get_invalid_records,
    validate_records,
    split_valid_records,
    read_records,
)
from tallyhouse.sources.literal import create_literal_table
from tallyhouse.sources.schemas import SOURCE_SCHEMAS, get_header_name, read_schema
from tallyhouse.sources.tables import IdempotencyToken, Table
from tallyhouse.sources.zones import Warehouse

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "csv_records"


@dataclass(frozen=True)
class Export:
    """The records of an export, each with its `source_table` and `file_path`, and their schemas."""

    records: DataFrame
    schemas: Mapping[str, StructType]


@dataclass
class LoadResult:
    """The result of loading one source table's files."""

    source_table: str
    n_files: int = 0
    n_records: int = 0
    n_bad: int = 0
    first_bad: str | None = None
    replaced: bool = False
    n_loaded: int = 0

    def __str__(self) -> str:
        outcome = (
            f"replaced by {self.n_loaded} rows" if self.replaced else "not replaced"
        )
        counts = f"{self.n_files} files, {self.n_records} records, {self.n_bad} bad"
        return f"{self.source_table}: {outcome} ({counts})" + (
            f", such as {self.first_bad}" if self.n_bad else ""
        )


def read_manifest(spark: SparkSession, path: str | Path) -> Export:
    """Read the export described by a JSON manifest::

        [{"table": "Address", "files": ["exports/Address"], "schema": "schemas/Address.json"}]

    Relative paths are resolved against the manifest's directory. `schema` is optional for known source tables.
    """
    manifest_dir = Path(path).resolve().parent
    record_dfs, schemas = [], {}
    for entry in json.loads(Path(path).read_text(encoding="utf-8")):
        table = entry["table"]
        schemas[table] = (
            read_schema(manifest_dir / entry["schema"], table)
            if "schema" in entry
            else SOURCE_SCHEMAS[table]
        )
        files = [
            name if ":/" in name else str(manifest_dir / name)
            for name in entry["files"]
        ]
        record_dfs.append(
            read_records(spark, files).withColumn("source_table", lit(table))
        )
    return Export(union_all(record_dfs), schemas)


def quarantine_bad_records(export: Export, warehouse: Warehouse) -> Table:
    """Validate an export without loading it, and quarantine invalid records with their raw text."""
    table = warehouse.quarantine(QUARANTINE_TABLE)
    table.replace(get_invalid_records(validate_records(export.records, export.schemas)))
    return table


def detect_header_drift(export: Export) -> DataFrame:
    """Compare each source's distinct file headers with its declared field names, ignoring case.

    Columns are loaded by position, so files with reordered columns can load without validation errors.
    `verdict` is `matches`, `reordered` or `differs`; `missing` and `unknown` list the differing names.
    """
    declared_headers = (
        {
            "source_table": table,
            "declared": [get_header_name(table, name) for name in schema.names],
        }
        for table, schema in export.schemas.items()
    )
    declared_df = create_literal_table(
        export.records.sparkSession,
        declared_headers,
        "source_table string, declared array<string>",
    )
    actual_names = transform(
        csv_text.fields(col("record")), lambda name: coalesce(lower(name), lit(""))
    )
    header = col("header")
    drift_status = (
        when(header == col("declared"), "matches")
        .when(sort_array(header) == sort_array("declared"), "reordered")
        .otherwise("differs")
    )
    differences = {
        "missing": array_except("declared", header),
        "unknown": array_except(header, "declared"),
    }
    return (
        export.records.filter("record_no = 0 AND record IS NOT NULL")
        .groupBy("source_table", actual_names.alias("header"))
        .agg(count("*").alias("n_files"), F.min("file_path").alias("example"))
        .join(declared_df, "source_table")
        .withColumns(
            {
                "verdict": drift_status,
                **{name: sort_array(diff) for name, diff in differences.items()},
            }
        )
        .drop("declared")
    )


def _stage_records(export: Export) -> DataFrame:
    """Split and validate all files in one pass, partitioned so that each table reads only its own records."""
    return materialize(validate_records(export.records, export.schemas), "source_table")


def _summarize_loads(validated_df: DataFrame) -> dict[str, LoadResult]:
    is_header = col("record_no") == 0
    error_message = format_string(
        "%s record %s: %s", "file_path", "record_no", concat_ws(" ", "reason", "field")
    )
    counts = validated_df.groupBy("source_table").agg(
        count_if(is_header).alias("n_files"),
        count_if(~is_header).alias("n_records"),
        count("reason").alias("n_bad"),
        F.min(when(expr(INVALID_FILTER), error_message)).alias("first_bad"),
    )
    return {row.source_table: LoadResult(**row.asDict()) for row in counts.collect()}


def _get_table_rows(name: str, split_df: DataFrame, export: Export) -> DataFrame:
    return cast_fields(
        split_df.filter(col("source_table") == name), export.schemas[name]
    )


def load_raw_zone(export: Export, warehouse: Warehouse) -> list[LoadResult]:
    """Overwrite each table that has files and no invalid records, and publish it for SQL access. Skip the rest."""
    validated_df = _stage_records(export)
    results_by_table = _summarize_loads(validated_df)
    split_df = split_valid_records(validated_df)

    def load_table(name: str) -> LoadResult:
        result = results_by_table.get(name, LoadResult(name))
        if result.n_files and not result.n_bad:
            table = warehouse.raw(name)
            table.replace(_get_table_rows(name, split_df, export))
            table.publish()
            result.replaced, result.n_loaded = True, table.read().count()
        else:
            log.warning("%s", result)
        return result

    return run_concurrently(
        warehouse.spark, (partial(load_table, name) for name in export.schemas)
    )


def load_valid_records(
    export: Export,
    warehouse: Warehouse,
    stamp: IdempotencyToken | None = None,
    on_table_loaded: Callable[[Table], None] | None = None,
) -> None:
    """Overwrite each table with its valid records, and the quarantine table with the invalid ones.

    Tables already written with the idempotency token `stamp` are skipped; if all are, no files are read.
    A file that cannot be decoded has no valid records and aborts the load before any table is overwritten.
    """
    quarantine = warehouse.quarantine(QUARANTINE_TABLE)
    pending_tables = [
        table
        for table in (quarantine, *map(warehouse.raw, export.schemas))
        if not table.has(stamp)
    ]
    if not pending_tables:
        return
    validated_df = _stage_records(export)
    if (
        undecodable_path := validated_df.filter(f"record_no = 0 AND {INVALID_FILTER}")
        .agg(F.min("file_path"))
        .first()[0]
    ):
        raise BadInputError(f"{undecodable_path} is not UTF-8 text")
    split_df = split_valid_records(validated_df)

    def load_table(table: Table) -> None:
        df = (
            get_invalid_records(validated_df)
            if table == quarantine
            else _get_table_rows(table.name, split_df, export)
        )
        table.replace(df, stamp=stamp)
        table.publish()
        if on_table_loaded:
            on_table_loaded(table)

    run_concurrently(
        warehouse.spark, (partial(load_table, table) for table in pending_tables)
    )
