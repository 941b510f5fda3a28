"""Read an input folder of Parquet tables containing exports and fetched pages.

Large source tables have their own file, such as `raw_order_header.parquet`. Small ones are unioned
into `raw_contact` and `raw_lookup`, with `source_table` as the discriminator column. A warehouse
folder can also serve as an input folder, in which case the same tables are read from its raw zone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.operators.joins import union_all
from tallyhouse.session import apply_defaults
from tallyhouse.sources.csv_files import (
    validate_records,
    split_records,
    parse_valid_records,
)
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.schemas import SOURCE_SCHEMAS
from tallyhouse.sources.zones import Warehouse

# Reads a source table by name: `Inputs.source` or `Warehouse.source`.
SourceReader = Callable[[str], DataFrame]

_SINGLE_SOURCE_TABLES = {
    "raw_order_header": "SalesOrderHeader",
    "raw_order_detail": "SalesOrderDetail",
    "raw_customer": "Customer",
    "raw_person": "Person",
    "raw_store": "Store",
    "raw_address": "Address",
    "raw_product": "Product",
}
_MULTI_SOURCE_TABLES = {
    "raw_contact": ("BusinessEntityAddress", "EmailAddress", "PersonPhone"),
    "raw_lookup": (
        "AddressType",
        "PhoneNumberType",
        "CountryRegion",
        "StateProvince",
        "SalesTerritory",
        "SalesPerson",
        "ProductCategory",
        "ProductSubcategory",
        "ProductModel",
    ),
}
SOURCE_TO_TABLE = {source: table for table, source in _SINGLE_SOURCE_TABLES.items()} | {
    source: table
    for table, sources in _MULTI_SOURCE_TABLES.items()
    for source in sources
}

# Tables that are expensive to parse, each with a unique key to repartition by.
_PARSE_PARTITION_KEYS = {
    "station_pages": "page_id",
    "csv_files": "file_id",
    "raw_person": "businessentityid",
    "raw_store": "businessentityid",
}
# Set this to the number of cores if those tables have too few row groups to keep all cores busy.
PARSE_TASKS_KEY = "spark.tallyhouse.parseTasks"
# Cap the Arrow batch size: Spark would send a Python worker 10,000 large texts at once, and it holds several copies.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def _build_union_schema(sources: tuple[str, ...]) -> StructType:
    fields = {
        field.name: field for source in sources for field in SOURCE_SCHEMAS[source]
    }
    return StructType([StructField("source_table", StringType()), *fields.values()])


INPUT_SCHEMAS: dict[str, StructType | str] = {
    **{
        table: SOURCE_SCHEMAS[source] for table, source in _SINGLE_SOURCE_TABLES.items()
    },
    **{
        table: _build_union_schema(sources)
        for table, sources in _MULTI_SOURCE_TABLES.items()
    },
    "csv_files": (
        "file_id bigint, feed string, source_table string, file_path string, "
        "arrived_at timestamp_ntz, content string"
    ),
    "stations": "station_id string, alt string, category string",
    "station_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
}


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables of one input folder, using their declared schemas."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_defaults(self.spark)
        if self.spark.conf.get(_BATCH_SETTING, None) is None:
            self.spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)

    @cached_property
    def warehouse(self) -> Warehouse | None:
        """The warehouse in this folder, or None if the folder has no raw zone."""
        warehouse = Warehouse(self.spark, self.folder)
        return (
            warehouse
            if warehouse.raw_zone in Folder(self.spark, self.folder).names()
            else None
        )

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        if self.warehouse is None:
            return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
                f"{self.folder}/{name}.parquet"
            )
        if name not in _MULTI_SOURCE_TABLES:
            return self.warehouse.source(_SINGLE_SOURCE_TABLES.get(name, name))
        dfs = (
            self.source(source).select(lit(source).alias("source_table"), "*")
            for source in _MULTI_SOURCE_TABLES[name]
        )
        return union_all(dfs, fill_missing=True)

    def source(self, name: str) -> DataFrame:
        """Read a source table from the warehouse or from the input table that contains it."""
        if self.warehouse:
            return self.warehouse.source(name)
        table = SOURCE_TO_TABLE[name]
        if table in _SINGLE_SOURCE_TABLES:
            return self._spread(table, self.table(table))
        return (
            self.table(table)
            .filter(col("source_table") == name)
            .selectExpr(*SOURCE_SCHEMAS[name].names)
        )

    def pages(self) -> DataFrame:
        """Read the fetched weather pages."""
        return self._spread("station_pages", self.table("station_pages"))

    def csv_records(self, feed: str | None = None) -> DataFrame:
        """Return the numbered records of the delivered CSV files, optionally filtered to one feed."""
        files = self._spread("csv_files", self.table("csv_files")).drop("arrived_at")
        return split_records(files.filter(files.feed == feed) if feed else files)

    def csv_rows(self, source: str, feed: str | None = None) -> DataFrame:
        """Return the `file_id`, `record_no` and typed fields of one source's valid records."""
        schema = SOURCE_SCHEMAS[source]
        return parse_valid_records(
            validate_records(self.csv_records(feed), {source: schema}),
            schema,
            ("file_id", "record_no"),
        )

    def stream(self, name: str, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Read an input table as a streaming file source."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        # Use a glob so that the path can be either a single file or a folder.
        return self._spread(name, reader.parquet(f"{self.folder}/{{{name}.parquet}}"))

    def _spread(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition an expensive-to-parse table if `PARSE_TASKS_KEY` is set; otherwise keep its partitioning."""
        n_tasks = self.spark.conf.get(PARSE_TASKS_KEY, None)
        return (
            df.repartition(int(n_tasks), _PARSE_PARTITION_KEYS[name])
            if n_tasks and name in _PARSE_PARTITION_KEYS
            else df
        )
