"""Warehouse jobs that read source tables from an input folder and write to a scratch warehouse."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    get_json_object,
    lit,
    regexp_extract,
)

from tallyhouse.functions import xml_text
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.loading.raw_zone import Export
from tallyhouse.plans.warehouse import addresses, build, dimensions, facts, refresh
from tallyhouse.plans.warehouse.surveys import SURVEYS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import SOURCE_TO_TABLE, Inputs
from tallyhouse.sources.literal import create_literal_table
from tallyhouse.sources.schemas import SOURCE_SCHEMAS
from tallyhouse.sources.zones import Warehouse


def _create_builder(spark: SparkSession, folder: str) -> build.StarSchemaBuilder:
    return build.StarSchemaBuilder(
        Warehouse.scratch(spark), Inputs(spark, folder).source
    )


def _build_and_audit(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    """Build the named tables in order, then audit and return the last one."""
    builder = _create_builder(spark, folder)
    builder.rebuild(*names)
    builder.audit(names[-1])
    return builder.read(names[-1])


def dim_person(spark: SparkSession, folder: str) -> DataFrame:
    """Build the person dimension: name, latest address, emails, phones and 13 survey answers."""
    return _build_and_audit(spark, folder, build.PERSONS)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension: every customer linked to a person, with all person columns."""
    return _build_and_audit(spark, folder, build.PERSONS, build.CUSTOMERS)


def dim_salesperson(spark: SparkSession, folder: str) -> DataFrame:
    """Build the salesperson dimension: every salesperson with all person columns."""
    return _build_and_audit(spark, folder, build.PERSONS, build.SALESPERSONS)


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Build the reseller dimension: store name and 10 survey answers."""
    return _build_and_audit(spark, folder, build.STORES)


def dim_territory(spark: SparkSession, folder: str) -> DataFrame:
    """Build the territory dimension."""
    return _build_and_audit(spark, folder, build.TERRITORIES)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension: finished goods with subcategory, category and model."""
    return _build_and_audit(spark, folder, build.PRODUCTS)


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales fact, partitioned by day: orders with line count, total and nested lines."""
    return _build_and_audit(spark, folder, build.FACT)


def wide_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide table, partitioned by day: sales with products, customer, store, territory and salesperson."""
    builder = _create_builder(spark, folder)
    builder.rebuild_all()
    return builder.read(build.WIDE)


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the staging and analytics zones, and audit the key of each table."""
    audits = _create_builder(spark, folder).run()
    return create_literal_table(
        spark,
        map(asdict, audits),
        "table_name string, zone string, n_rows bigint, n_keys bigint",
    )


def csv_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline from the full CSV export to the wide table, and audit each built table."""
    export = Export(Inputs(spark, folder).csv_records("full"), SOURCE_SCHEMAS)
    audits = build.load_and_build(export, Warehouse.scratch(spark), run_id="full")
    schema = "table_name string, n_rows bigint, n_keys bigint, amount decimal(38,9)"
    return create_literal_table(spark, map(asdict, audits), schema)


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema, propagate the delta export to the wide table, and report changes per table."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        (
            partial(warehouse.raw(name).replace, inputs.source(name))
            for name in SOURCE_TO_TABLE
        ),
    )
    build.StarSchemaBuilder(warehouse, warehouse.source).rebuild_all()
    diffs = refresh.apply_changes(inputs.csv_records("delta"), warehouse)
    count_fields = "n_before bigint, n_after bigint, n_added bigint, n_removed bigint"
    return create_literal_table(
        spark,
        map(asdict, diffs),
        f"table_name string, {count_fields}, amount decimal(38,9)",
    )


def sales_range_read(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2021, 11, 15, 12),
    end: datetime = datetime(2022, 1, 15, 12),
) -> DataFrame:
    """Build the sales fact and read a time range, scanning only the matching day partitions."""
    builder = _create_builder(spark, folder)
    builder.rebuild(build.FACT)
    return facts.read_range(builder.table(build.FACT), start, end)


def sales_lines_unnest(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the sales fact to one row per line and product, for tools that cannot read nested data."""
    builder = _create_builder(spark, folder)
    builder.rebuild(build.FACT)
    return facts.flatten_lines(
        builder.read(build.FACT), dimensions.build_product_dimension(builder.source)
    )


def fact_sales_incremental(
    spark: SparkSession, folder: str, since: str = "2022-06-01"
) -> DataFrame:
    """Build the fact from rows modified before `since`, refresh it incrementally, and return daily totals."""
    source = Inputs(spark, folder).source
    table = Warehouse.scratch(spark).staging(build.FACT)
    is_before_cutoff = col("modifieddate") < since
    headers = source("SalesOrderHeader").filter(is_before_cutoff)
    lines = source("SalesOrderDetail").filter(is_before_cutoff)
    table.replace(
        facts.with_day_partition(facts.nest_orders(headers, lines, source("Customer"))),
        facts.DAY_COLUMN,
    )

    refreshed_days = facts.refresh_days(table, source, since)
    return facts.compute_daily_totals(table.read()).withColumn(
        "touched", facts.day_partition_filter(refreshed_days)
    )


def address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the address history of each person or store as validity ranges."""
    table = Warehouse.scratch(spark).staging("AddressHistory")
    table.replace(addresses.build_address_ranges(Inputs(spark, folder).source))
    return table.read()


def order_address_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order with the buyer's address as of the order date."""
    return addresses.get_addresses_as_of_order(Inputs(spark, folder).source)


def xml_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Convert person and store surveys to JSON using the registered `xml_to_json` SQL function."""
    xml_text.register_to_json(spark, "xml_to_json")
    source = Inputs(spark, folder).source
    return union_all(
        source(survey.source)
        .withColumn("json", call_function("xml_to_json", "demographics"))
        .select(
            lit(survey.label).alias("source"),
            "businessentityid",
            regexp_extract("json", '"([^"]*)"', 1).alias("root"),
            "json",
            get_json_object("json", survey.json_path(survey.answers[0])).alias(
                "first_answer"
            ),
        )
        for survey in SURVEYS
    )
