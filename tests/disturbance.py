"""Fuzzed copies of the input tables for tests. The corruption is synthetic and far more frequent than in real data."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.inputs import INPUT_SCHEMAS

# Tables that may contain duplicates, and their key columns. Rows that share a key remain exact duplicates.
_DUPLICABLE_KEY_COLUMNS = {
    "raw_order_header": ("salesorderid", "revisionnumber"),
    "raw_order_detail": ("salesorderdetailid",),
    "raw_contact": (),
    "stations": (),
}
_CSV_NOISE_TOKENS = '"', ",", "\n", "\r\n", '""', " ", "\\", ',"'
_EDGE_CASE_MEASUREMENTS = "", "S/D", "T", "-0.0", "-3", "1000.123456789", "007"


def write_fuzzed_copy(source_dir: Path, target_dir: Path, seed: int = 5) -> str:
    """Copy the tables, injecting nulls, values from other rows, edge-case amounts, corrupted text and duplicates."""
    rng = random.Random(seed)
    for name in INPUT_SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows_by_source, nullable_columns = defaultdict(list), _get_nullable_columns(
            name
        )
        for row in table.to_pylist():
            rows_by_source[row.get("source_table")].append(row)
        rows = [
            _fuzz_row(
                row, group, nullable_columns, name in _DUPLICABLE_KEY_COLUMNS, rng
            )
            for group in rows_by_source.values()
            for row in group
        ]
        if name in _DUPLICABLE_KEY_COLUMNS:
            first_row_by_key, key_columns = (
                {},
                _DUPLICABLE_KEY_COLUMNS[name] or table.column_names,
            )
            rows += rng.choices(rows, k=len(rows) // 8)
            rows = [
                first_row_by_key.setdefault(
                    tuple(row[column] for column in key_columns), row
                )
                for row in rows
            ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def _get_nullable_columns(table: str) -> set[str]:
    schema = INPUT_SCHEMAS[table]
    if isinstance(schema, str):
        return {"html"}
    if "source_table" in schema.names:
        return set(schema.names) - {"source_table", "modifieddate", "businessentityid"}
    return {field.name for field in schema if field.nullable}


def _fuzz_row(
    row: dict,
    source_rows: list[dict],
    nullable_columns: set[str],
    allow_duplicate_keys: bool,
    rng: random.Random,
) -> dict:
    row = dict(row)
    for column, value in list(row.items())[0 if allow_duplicate_keys else 1 :]:
        random_value = rng.random()
        if random_value < 0.06 and column in nullable_columns:
            row[column] = None
        elif random_value < 0.12:
            row[column] = rng.choice(source_rows)[column]
        elif random_value < 0.2 and isinstance(value, Decimal):
            row[column] = rng.choice(
                [-value, Decimal(0), value + Decimal("0.000000007")]
            )
        elif random_value < 0.15 and column == "url":
            row[column] = re.sub(
                rng.choice(["(?<=estaciones=)[^&]*", "CBOFiltro=", "(?<=estado=)."]),
                "",
                value,
            )
        elif random_value < 0.5 and column == "content":
            position = rng.randrange(len(value) + 1)
            row[column] = (
                value[:position] + rng.choice(_CSV_NOISE_TOKENS) + value[position:]
            )
        elif random_value < 0.6 and column == "html" and value:
            row[column] = re.sub(
                r"(?<=<td>)\d+\.[05](?=</td>)",
                lambda _: rng.choice(_EDGE_CASE_MEASUREMENTS),
                value,
            )
    return row
