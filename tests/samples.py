"""Builders for small test inputs. All names, contacts and pages in the tests are synthetic."""

from __future__ import annotations

import itertools
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.csv_files import split_records
from tallyhouse.sources.inputs import INPUT_SCHEMAS, SOURCE_TO_TABLE
from tallyhouse.sources.schemas import SOURCE_SCHEMAS

_DEFAULTS_BY_TYPE = {
    "string": "x",
    "bigint": 1,
    "decimal(38,9)": Decimal(1),
    "boolean": True,
    "date": date(2020, 1, 1),
    "timestamp_ntz": datetime(2021, 1, 1),
}
_FILE_COUNTER = itertools.count()


def make_source_row(source: str, **values) -> dict:
    """Build a source table row, using defaults for any omitted required fields."""
    defaults = {
        f.name: None if f.nullable else _DEFAULTS_BY_TYPE[f.dataType.simpleString()]
        for f in SOURCE_SCHEMAS[source]
    }
    return defaults | {"modifieddate": "2021-01-01 00:00:00"} | values


def _to_arrow_table(rows: list[dict], schema: StructType | str) -> pa.Table:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(rows, to_arrow_schema(schema.toNullable()))


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries."""
    column_names = StructType.fromDDL(schema).names
    table = _to_arrow_table(
        [
            row if isinstance(row, dict) else dict(zip(column_names, row))
            for row in rows
        ],
        schema,
    )
    return spark.createDataFrame(table, schema)


def sources(spark: SparkSession, **tables: list[dict]):
    """Return a loader that builds source tables from partial rows. Omitted tables are empty."""

    def load_source(name: str) -> DataFrame:
        schema = SOURCE_SCHEMAS[name].toNullable()
        return spark.createDataFrame(
            _to_arrow_table(
                [make_source_row(name, **row) for row in tables.get(name, [])], schema
            ),
            schema,
        )

    return load_source


def write_input_folder(folder: Path, **tables: list[dict]) -> str:
    """Write source or input table rows to a Parquet input folder and return its path. Omitted tables are empty."""
    rows_by_table = {table: list(tables.get(table, [])) for table in INPUT_SCHEMAS}
    for source, table in SOURCE_TO_TABLE.items():
        rows_by_table[table] += [
            make_source_row(source, source_table=source, **row)
            for row in tables.get(source, [])
        ]
    folder.mkdir(parents=True, exist_ok=True)
    for table, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(rows_by_table[table], schema), folder / f"{table}.parquet"
        )
    return str(folder)


def append_input_file(folder: Path, table: str, rows: list[dict]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, INPUT_SCHEMAS[table]),
        table_dir / f"part-{next(_FILE_COUNTER)}.parquet",
    )


def make_csv_text(source: str, *records: dict | str) -> str:
    """Build CSV text with a header from partial rows. String records are included verbatim."""

    def format_record(record: dict | str) -> str:
        if isinstance(record, str):
            return record
        return ",".join(
            "" if value is None else str(value)
            for value in make_source_row(source, **record).values()
        )

    return (
        "\n".join(
            [",".join(SOURCE_SCHEMAS[source].names), *map(format_record, records)]
        )
        + "\n"
    )


def csv_records(
    spark: SparkSession, source: str, *files: list[dict | str]
) -> DataFrame:
    """Return the CSV records of the given files for one source table. File IDs start at 1."""
    rows = [
        (file_id, source, f"{source}/{file_id}.csv", make_csv_text(source, *records))
        for file_id, records in enumerate(files, start=1)
    ]
    return split_records(
        make_df(
            spark,
            rows,
            "file_id bigint, source_table string, file_path string, content string",
        )
    )


def url(station: str = "007", month: str = "202001", kind: str = "daily") -> str:
    state, category = ("REAL", "CP") if kind == "daily" else ("AUTOMATICA", "EMA")
    query = f"estaciones={station}&CBOFiltro={month}&t_e=M&estado={state}&cod_old=&cate_esta={category}&alt=10"
    return f"https://meteo.example/datos?{query}"


def make_html_table(*rows: str) -> str:
    """Build an HTML table from pipe-delimited rows."""
    return (
        "<table>"
        + "".join(
            "<tr><td>" + row.replace("|", "</td><td>") + "</td></tr>" for row in rows
        )
        + "</table>"
    )


def page(
    page_id: int,
    *rows: str,
    kind: str = "daily",
    about: tuple[str, ...] = (),
    **url_params,
) -> dict:
    """Build a station page with the given data rows. Higher page IDs get later fetch timestamps."""
    headers = ["header"] * (2 if kind == "daily" else 1)
    return {
        "page_id": page_id,
        "url": url(kind=kind, **url_params),
        "fetched_at": datetime(2022, 1, 1) + timedelta(hours=page_id),
        "html": make_html_table("title", *about) + make_html_table(*headers, *rows),
    }


def pages(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), INPUT_SCHEMAS["station_pages"])
