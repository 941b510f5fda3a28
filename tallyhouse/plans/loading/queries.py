"""CSV ingestion jobs that run on the `csv_files` table of an input directory."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.audits import profile_columns
from tallyhouse.plans.loading import changes, inference, raw_zone
from tallyhouse.plans.weather import backfill
from tallyhouse.session import materialize, new_scratch_path
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.literal import create_literal_table
from tallyhouse.sources.schemas import SOURCE_SCHEMAS
from tallyhouse.sources.zones import Warehouse


def _merge_delta_feed(
    spark: SparkSession, input_dir: str, target: changes.UpsertTarget
) -> DataFrame:
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse.scratch(spark)
    changes.upsert_rows(target, inputs.source(target.source), warehouse)
    return changes.merge_changes(target, inputs.csv_records("delta"), warehouse)


def csv_typed_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the valid order header records from all feeds as typed rows."""
    return Inputs(spark, input_dir).csv_rows("SalesOrderHeader")


def csv_quoted_newlines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the valid person records from all feeds, including their quoted multiline XML fields."""
    return Inputs(spark, input_dir).csv_rows("Person")


def schema_contract(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every record that violates its table's declared schema, with the reason and the field."""
    export = raw_zone.Export(Inputs(spark, input_dir).csv_records(), SOURCE_SCHEMAS)
    quarantine = raw_zone.quarantine_bad_records(export, Warehouse.scratch(spark))
    return quarantine.read().select(
        "file_id", "record_no", "source_table", "reason", "field"
    )


def csv_header_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each source's distinct file headers to detect renamed or reordered columns before a load."""
    return raw_zone.detect_header_drift(
        raw_zone.Export(Inputs(spark, input_dir).csv_records(), SOURCE_SCHEMAS)
    )


def raw_zone_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the full export into the raw zone and report which tables were replaced or rejected."""
    export = raw_zone.Export(
        Inputs(spark, input_dir).csv_records("full"), SOURCE_SCHEMAS
    )
    results = raw_zone.load_raw_zone(export, Warehouse.scratch(spark))
    schema = "source_table string, n_files bigint, n_records bigint, n_bad bigint, replaced boolean, n_loaded bigint"
    return create_literal_table(spark, map(asdict, results), schema)


def csv_schema_inference(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each CSV source's schema from all its records, write it to a file and return the inferred fields."""
    fields = materialize(inference.infer_fields(Inputs(spark, input_dir).csv_records()))
    inference.write_schemas(fields, new_scratch_path(spark, "schemas"))
    return fields


def order_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge the delta feed and return the current orders, each marked as inserted, updated or kept."""
    return _merge_delta_feed(spark, input_dir, changes.ORDERS).drop("changed_columns")


def person_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge the delta feed and return the person records with their changed columns."""
    return _merge_delta_feed(spark, input_dir, changes.PERSONS)


def product_price_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each product's list price and cost history as validity ranges."""
    inputs = Inputs(spark, input_dir)
    products = inputs.source("Product")
    records = inputs.csv_records("delta")
    return changes.update_price_history(
        products, records, Warehouse.scratch(spark)
    ).read()
