"""Schema definitions: JSON lists of fields, each with a name, a type and optionally a mode."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, raise_error
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Maps the type names used in schema files to Spark types.
TYPES = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "NUMERIC": DecimalType(38, 9),
    "DECIMAL": DecimalType(38, 9),
    "FLOAT": DoubleType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "DATETIME": TimestampNTZType(),
    "BYTES": BinaryType(),
}

# Maps source fields whose names are SQL reserved words to their raw zone column names.
_RENAMED_FIELDS = {("SalesTerritory", "group"): "territorygroup"}


def build_schema(
    fields: Iterable[Mapping[str, str]], table: str | None = None
) -> StructType:
    """Build a schema from a field list. Names are lowercased; REQUIRED fields are not nullable."""
    schema = StructType()
    for field in fields:
        name = field["name"].lower()
        type_name = field["type"].upper()
        mode = field.get("mode", "NULLABLE").upper()
        if type_name not in TYPES or mode not in ("NULLABLE", "REQUIRED"):
            raise ValueError(
                f"field {name} has an unsupported type or mode: {type_name} {mode}"
            )
        schema.add(
            _RENAMED_FIELDS.get((table, name), name),
            TYPES[type_name],
            nullable=mode == "NULLABLE",
        )
    return schema


def get_header_name(table: str, name: str) -> str:
    """Return the lowercase name of a field in the source's CSV header."""
    return next(
        (
            original
            for (source, original), renamed in _RENAMED_FIELDS.items()
            if (source, renamed) == (table, name)
        ),
        name,
    )


def read_schema(path: str | Path, table: str | None = None) -> StructType:
    """Read a schema from a JSON file containing a single field list."""
    return build_schema(json.loads(Path(path).read_text(encoding="utf-8")), table)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns, in schema order. A null in a required field fails the job."""

    def conform_column(field: StructField) -> Column:
        column = col(field.name).cast(field.dataType.simpleString())
        if not field.nullable:
            column = coalesce(
                column, raise_error(f"required field {field.name} is null")
            )
        return column.alias(field.name)

    return df.select(*map(conform_column, schema))


def _load_source_schemas() -> dict[str, StructType]:
    text = (
        resources.files(__package__)
        .joinpath("source_schemas.json")
        .read_text(encoding="utf-8")
    )
    return {
        table: build_schema(fields, table)
        for table, fields in json.loads(text)["tables"].items()
    }


# Schemas of the 20 tables exported by the sales system.
SOURCE_SCHEMAS = _load_source_schemas()
