"""Queries that run data quality checks on the tables in an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index

from tallyhouse.operators import audits, sketches
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.quality import sales, weather
from tallyhouse.plans.weather.series import DAILY_SERIES, get_current_series
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.schemas import SOURCE_SCHEMAS
from tallyhouse.sources.zones import Warehouse

# Input table -> {foreign key: parent source table}. Each key references the first column of its parent.
FOREIGN_KEYS = {
    "raw_order_detail": {"salesorderid": "SalesOrderHeader", "productid": "Product"},
    "raw_order_header": {
        "customerid": "Customer",
        "salespersonid": "SalesPerson",
        "territoryid": "SalesTerritory",
    },
    "raw_customer": {"personid": "Person", "storeid": "Store"},
    "raw_contact": {"addressid": "Address", "phonenumbertypeid": "PhoneNumberType"},
    "raw_address": {"stateprovinceid": "StateProvince"},
    "raw_product": {
        "productsubcategoryid": "ProductSubcategory",
        "productmodelid": "ProductModel",
    },
}


def raw_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the raw tables' join keys to detect join fan-out before a build."""
    inputs = Inputs(spark, folder)
    table_keys = {
        "raw_order_header": "salesorderid",
        "raw_order_detail": "salesorderdetailid",
        "raw_customer": "personid",
        "station_pages": "url",
    }
    # The page id already distinguishes pages, so skip reading the html column.
    join_keys = {
        f"{table}.{key}": (inputs.table(table).drop("html"), key)
        for table, key in table_keys.items()
    }
    for source in ("BusinessEntityAddress", "EmailAddress", "PersonPhone"):
        join_keys[f"{source}.businessentityid"] = (
            inputs.source(source),
            "businessentityid",
        )
    return audits.profile_keys(join_keys)


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphaned foreign keys, which would produce nulls or dropped rows in the warehouse."""
    inputs = Inputs(spark, folder)
    orphan_counts = audits.count_orphans(
        {
            f"{table}.{column}": (
                inputs.table(table).select(column),
                inputs.source(parent).select(SOURCE_SCHEMAS[parent].names[0]),
            )
            for table, parents in FOREIGN_KEYS.items()
            for column, parent in parents.items()
        }
    )
    table, column = (substring_index("audit", ".", index) for index in (1, -1))
    return orphan_counts.select(
        table.alias("child_table"), column.alias("child_column"), "*"
    ).drop("audit")


def order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with a missing header, missing lines or mismatched header and line totals."""
    return sales.find_unreconciled_orders(Inputs(spark, folder).source)


def wide_sales_overcount(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much duplicate rows and duplicate dimension keys inflate monthly revenue."""
    return sales.measure_revenue_overcount(Inputs(spark, folder).source)


def survey_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return the surveys and answers that could not be parsed for the dimensions."""
    table = Warehouse.scratch(spark).quarantine("surveys")
    table.replace(sales.find_survey_errors(Inputs(spark, folder).source))
    return table.read()


def xml_path_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the element paths in the XML columns to find fields missing from the dimensions."""
    inputs = Inputs(spark, folder)
    persons = inputs.source("Person").selectExpr(
        "demographics AS person", "additionalcontactinfo AS contact"
    )
    stores = inputs.source("Store").selectExpr("demographics AS store")
    documents = union_all(
        df.unpivot([], df.columns, "source", "document") for df in (persons, stores)
    )
    return sales.profile_xml_paths(documents)


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return null counts and approximate distinct counts for every column of the large raw tables."""
    inputs = Inputs(spark, folder)
    return union_all(
        sketches.profile_columns(inputs.table(table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in ("raw_order_header", "raw_order_detail", "raw_person")
    )


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products, customers and salespersons that account for at least 1% of order rows."""
    inputs = Inputs(spark, folder)
    columns = {
        "productid": "raw_order_detail",
        "customerid": "raw_order_header",
        "salespersonid": "raw_order_header",
    }
    return union_all(
        sketches.find_heavy_hitters(inputs.table(table), column, share=0.01).select(
            lit(column).alias("column_name"), "*"
        )
        for column, table in columns.items()
    )


def page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return invalid weather pages, with the reason and whether a later fetch was valid."""
    table = Warehouse.scratch(spark).quarantine("bad_pages")
    table.replace(weather.bad_pages(Inputs(spark, folder).pages()))
    return table.read()


def daily_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily readings that the source site revised between fetches."""
    return weather.find_revisions(Inputs(spark, folder).pages())


def daily_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily readings that are physically impossible or outliers for their station."""
    return weather.find_outliers(
        get_current_series(DAILY_SERIES, Inputs(spark, folder))
    )


def station_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date ranges in which a station reported no readings."""
    return weather.find_gaps(get_current_series(DAILY_SERIES, Inputs(spark, folder)))
