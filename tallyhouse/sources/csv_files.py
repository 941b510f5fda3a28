"""Read CSV files as numbered records, validate them against declared schemas, and cast them to typed rows.

Record 0 of a file is its header. It is retained, even for an empty file, so that files can be counted
without a second scan. It never counts as valid, and counts as invalid only if it is not UTF-8.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    col,
    decode,
    encode,
    from_json,
    get,
    is_valid_utf8,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions import csv_text
from tallyhouse.functions.typed_text import SAFE_CAST_PATTERNS, build_cast_sql, parse
from tallyhouse.operators.evaluation import compute_once
from tallyhouse.sources.csv_blocks import COMPRESSED, records_from_lines

# Filter predicates for the output of `validate_records`.
VALID_FILTER = "record_no > 0 AND reason IS NULL"
INVALID_FILTER = "reason IS NOT NULL"

_SMALL_FILE_BYTES = 1 << 20


def split_records(files: DataFrame) -> DataFrame:
    """Explode the whole-file `content` column into one row per record, with `record_no` and `record`."""
    return (
        files.select(
            "*",
            posexplode_outer(csv_text.records(col("content"))).alias(
                "record_no", "record"
            ),
        )
        .withColumn("record_no", zeroifnull("record_no").cast("bigint"))
        .drop("content")
    )


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the given files, folders or globs as rows of `file_path`, `record_no` and `record`.

    Files are decompressed based on their extension, and byte order marks are stripped. An uncompressed
    file can be split across tasks even if its quoted fields contain line breaks. That requires sorting
    its lines, so a small file is instead split into records by the task that reads it.
    """
    is_uncompressed = ~lower("_metadata.file_name").rlike(COMPRESSED)
    is_small = is_uncompressed & (
        col("_metadata.file_size") <= min(_SMALL_FILE_BYTES, _bytes_per_task(spark))
    )
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    records = _split_binary_files(
        files.filter(is_small).select("_metadata.file_path", "content")
    )
    if files.filter(~is_small).isEmpty():
        return records
    lines = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    return records.unionByName(records_from_lines(lines.filter(~is_small)))


def _bytes_per_task(spark: SparkSession) -> int:
    number, unit = re.search(
        r"(\d+)([kmgtp]?)", spark.conf.get("spark.sql.files.maxPartitionBytes").lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _split_binary_files(files: DataFrame) -> DataFrame:
    """Split binary `content` into records, decoding it as ISO-8859-1 to preserve invalid UTF-8 bytes."""
    text = regexp_replace(decode("content", "ISO-8859-1"), r"\A\xEF\xBB\xBF", "")
    records = split_records(files.withColumn("content", text).filter("content <> ''"))
    return records.withColumn("record", encode("record", "ISO-8859-1").cast("string"))


def _declared_fields(schemas: Mapping[str, StructType]) -> Column:
    """Look up the fields (`name`, `type`, `required`) of each row's `source_table`; null if it has no schema."""
    fields_by_table = {
        table: [
            {
                "name": f.name,
                "type": f.dataType.simpleString(),
                "required": not f.nullable,
            }
            for f in schema
        ]
        for table, schema in schemas.items()
    }
    json_schema = (
        "map<string, array<struct<name: string, type: string, required: boolean>>>"
    )
    return try_element_at(
        from_json(lit(json.dumps(fields_by_table)), json_schema), "source_table"
    )


def validate_records(
    records: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Validate each record against the schema of its `source_table`, dropping sources not in `schemas`.

    An invalid record gets the first `reason` that applies: `encoding`, `open_quote`, `field_count`, or else
    `required` or `type`, with the name of the first failing `field`. As a fast path, one regex per source
    accepts nearly all records, and only the rest are validated field by field.
    """
    source = col("source_table")
    record = col("record")
    is_known_valid = when(col("record_no") == 0, True)
    for name, schema in schemas.items():
        is_known_valid = is_known_valid.when(
            source == name, record.rlike(rf"\A{','.join(map(_sure_pattern, schema))}\z")
        )
    error = when(~is_valid_utf8(record), _error_struct("encoding")).when(
        ~is_known_valid, _first_error(record, schemas)
    )
    validated_df = compute_once(records.filter(source.isin(*schemas)), fault=error)
    return validated_df.select(*records.columns, "fault.reason", "fault.field")


def _sure_pattern(field: StructField) -> str:
    """Build a conservative regex that matches only valid values of the field."""
    data_type = field.dataType.simpleString()
    if data_type == "string":
        return (
            csv_text.CLOSED_FIELD_PATTERN
            if field.nullable
            else f"(?=[^,]){csv_text.CLOSED_FIELD_PATTERN}"
        )
    type_pattern = SAFE_CAST_PATTERNS[data_type]
    value_pattern = f'(?:{type_pattern}|"(?!"){type_pattern}")'
    return f"{value_pattern}?" if field.nullable else f"(?=[^,]){value_pattern}"


def _error_struct(reason: str, field: Column | None = None) -> Column:
    return struct(lit(reason).alias("reason"), lit(field).cast("string").alias("field"))


def _first_error(record: Column, schemas: Mapping[str, StructType]) -> Column:
    """Return the `reason` and `field` of a record's first validation error, or null if there is none."""
    types = sorted(
        {
            field.dataType.simpleString()
            for schema in schemas.values()
            for field in schema
        }
        - {"string"}
    )

    def get_field_error(text: Column, field: Column) -> Column:
        data_type = field["type"]
        is_string = data_type == "string"
        matches_type = when(is_string, True)
        for type_name in types:
            matches_type = matches_type.when(
                data_type == type_name, parse(text, type_name).isNotNull()
            )
        is_missing = text.isNull() | ((text == "") & ~is_string)
        required_error = when(
            field["required"], _error_struct("required", field["name"])
        )
        return when(is_missing, required_error).when(
            ~matches_type, _error_struct("type", field["name"])
        )

    raw_values = csv_text.fields(record)
    schema_fields = _declared_fields(schemas)
    return (
        when(csv_text.has_unclosed_quote(record), _error_struct("open_quote"))
        .when(size(raw_values) != size(schema_fields), _error_struct("field_count"))
        .otherwise(
            get(array_compact(zip_with(raw_values, schema_fields, get_field_error)), 0)
        )
    )


def split_valid_records(validated_df: DataFrame) -> DataFrame:
    """Filter to valid records and split their fields into the `texts` array."""
    return validated_df.filter(VALID_FILTER).withColumn(
        "texts", csv_text.fields(col("record"))
    )


def cast_fields(
    split_df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast one source's `split_valid_records` output to typed columns, placed after the columns in `keep`."""

    def build_field_sql(position: int, field: StructField) -> str:
        text_sql = f"get(texts, {position})"
        data_type = field.dataType.simpleString()
        value_sql = (
            text_sql
            if data_type == "string"
            else build_cast_sql(f"nullif({text_sql}, '')", data_type)
        )
        return f"{value_sql} AS `{field.name}`"

    return split_df.selectExpr(
        *keep,
        *(build_field_sql(position, field) for position, field in enumerate(schema)),
    )


def parse_valid_records(
    validated_df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse one source's valid records, returning the columns in `keep` followed by the typed fields."""
    return cast_fields(split_valid_records(validated_df), schema, keep)


def read_typed(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read valid records from CSV files, folders or globs as `file_path`, `record_no` and typed fields."""
    records = read_records(spark, paths).withColumn("source_table", lit("any"))
    return parse_valid_records(
        validate_records(records, {"any": schema}),
        schema,
        keep=("file_path", "record_no"),
    )


def get_invalid_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their origin, raw text and rejection reason."""
    return validated_df.filter(INVALID_FILTER)
