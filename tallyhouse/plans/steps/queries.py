"""Intermediate results of the warehouse and weather jobs, computed from the tables in an input folder."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, get_json_object, lit

from tallyhouse.functions import xml_text
from tallyhouse.functions.months import month_label, month_starts
from tallyhouse.functions.typed_text import register_sql_parsers
from tallyhouse.operators import joins, keyed
from tallyhouse.operators.audits import count_keys
from tallyhouse.plans.loading import changes, raw_zone
from tallyhouse.plans.warehouse import build, dimensions, facts
from tallyhouse.plans.warehouse.orders import current_orders
from tallyhouse.plans.warehouse.surveys import PERSON_SURVEY, STORE_SURVEY, with_answers
from tallyhouse.plans.weather import pages, series
from tallyhouse.plans.weather.crawl import Crawl
from tallyhouse.session import materialize
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.schemas import SOURCE_SCHEMAS, conform_to_schema
from tallyhouse.sources.zones import Warehouse


def products_reloaded(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw product table after a full load. A bad record or missing export file fails the load."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    warehouse.raw("Product").replace(inputs.source("Product"))
    export = raw_zone.Export(
        inputs.csv_records("full"), {"Product": SOURCE_SCHEMAS["Product"]}
    )
    raw_zone.load_raw_zone(export, warehouse)
    return warehouse.source("Product")


def headers_with_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Append change records to the raw order headers without deduplicating. Bad records are quarantined."""
    table_name = "SalesOrderHeader"
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    table = warehouse.raw(table_name)
    for batch in (
        inputs.source(table_name),
        changes.parse_valid_changes(inputs.csv_records("delta"), table_name, warehouse),
    ):
        table.append(conform_to_schema(batch, SOURCE_SCHEMAS[table_name]))
    return table.read()


def accounts_by_territory(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the raw customer table as a `zone.table` view and count accounts per territory in SQL."""
    table = Warehouse.scratch(spark).raw("Customer")
    table.replace(Inputs(spark, folder).source("Customer"))
    table.publish()
    return spark.sql(f"""
        SELECT territoryid, count(*) AS n_accounts, count(personid) AS n_with_person, count(storeid) AS n_with_store
        FROM {table.view} GROUP BY territoryid""")


def orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the current orders, partitioned by month.

    The table is small, so its partitions are coarser than the fact table's.
    """
    orders = current_orders(
        Inputs(spark, folder).source, "orderdate", "customerid", "totaldue"
    )
    table = Warehouse.scratch(spark).staging("OrdersByMonth")
    table.replace(orders.withColumn("month", month_label("orderdate")), "month")
    return table.read()


def product_change_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each product's last-modified timestamp with the strict SQL parser registered in the raw zone."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create_zones()
    database = warehouse.database(warehouse.raw_zone)
    register_sql_parsers(spark, database)
    products = Inputs(spark, folder).source("Product")
    return products.selectExpr(
        "productid", f"{database}.parse_timestamp_ntz(modifieddate) AS modified_at"
    )


def key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and distinct keys in the eight star schema tables without writing them to a warehouse."""
    source = Inputs(spark, folder).source
    persons = materialize(dimensions.persons(source))
    tables = {
        build.PERSONS: persons,
        build.CUSTOMERS: dimensions.build_customer_dimension(source, persons),
        build.SALESPERSONS: dimensions.build_salesperson_dimension(source, persons),
        build.STORES: dimensions.stores(source),
        build.TERRITORIES: dimensions.build_territory_dimension(source),
        build.PRODUCTS: dimensions.build_product_dimension(source),
        build.FACT: materialize(facts.build_sales_fact(source)),
    }
    embedded_dims = {
        struct: tables[name] for struct, name in build.EMBEDDED_DIMENSIONS.items()
    }
    tables[build.WIDE] = facts.widen(
        tables[build.FACT], tables[build.PRODUCTS], embedded_dims
    )
    return joins.union_all(
        count_keys(df, df.columns[0]).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def person_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 13 typed survey answers in one row per person, with no fan-out by email or phone."""
    persons = with_answers(Inputs(spark, folder).source, PERSON_SURVEY)
    return persons.select("businessentityid", *PERSON_SURVEY.columns)


def store_answer_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each store's raw survey answers by JSON path, including invalid values."""
    stores = (
        Inputs(spark, folder)
        .source("Store")
        .withColumn("json", xml_text.to_json("demographics"))
    )
    answers = (
        get_json_object("json", STORE_SURVEY.json_path(answer)).alias(answer.column)
        for answer in STORE_SURVEY.answers
    )
    return stores.select("businessentityid", *answers)


def address_places(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each address with its province and country."""
    return dimensions.places(Inputs(spark, folder).source)


def person_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's email and phone combinations, which cause the fan-out in the person dimension."""
    source = Inputs(spark, folder).source
    return joins.skew_join(
        source("Person").select("businessentityid"),
        dimensions.build_contacts(source),
        "businessentityid",
    )


def store_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each store with the city and country of its latest address."""
    source = Inputs(spark, folder).source
    store_addresses = joins.left_join_all(
        source("Store"),
        [dimensions.get_latest_address_links(source), dimensions.places(source)],
    )
    return store_addresses.select(
        "businessentityid", "name", "addressid", "ciudad", "pais"
    )


def order_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order variants that the fact table treats as distinct, with how often each was exported."""
    source = Inputs(spark, folder).source
    return facts.count_order_variants(source("SalesOrderHeader"), source("Customer"))


def nested_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Collect the lines of each order ID into a sorted array with their total, even if the header is missing."""
    return facts.nest_lines(Inputs(spark, folder).source("SalesOrderDetail"))


def sales_with_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales fact table with the full product record embedded in each order line."""
    source = Inputs(spark, folder).source
    return facts.with_products(
        facts.build_sales_fact(source), dimensions.build_product_dimension(source)
    )


def sales_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales with customer, store, territory and salesperson names, as a flat subset of the wide table."""
    source = Inputs(spark, folder).source
    persons = dimensions.persons(source)
    name_lookups = [
        dimensions.build_customer_dimension(source, persons).selectExpr(
            "clienteid", "nombrecompleto AS cliente"
        ),
        dimensions.stores(source).select("distribuidorid", "distribuidor"),
        dimensions.build_territory_dimension(source).select(
            "territorioid", "territorio"
        ),
        dimensions.build_salesperson_dimension(source, persons).selectExpr(
            "vendedorid", "nombrecompleto AS vendedor"
        ),
    ]
    sales = joins.left_join_all(facts.build_sales_fact(source), name_lookups)
    return sales.select(
        "ventaid",
        "fechaventa",
        "montototal",
        "cliente",
        "distribuidor",
        "territorio",
        "vendedor",
    )


def latest_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest fetch for each URL, which is the one a backfill would use."""
    fetches = Inputs(spark, folder).table("station_pages").drop("html")
    return keyed.latest_per_key(fetches, ["url"], pages.FETCH_ORDER)


def pages_per_month(
    spark: SparkSession, folder: str, crawl_config: Crawl = Crawl()
) -> DataFrame:
    """Count fetched pages for each month in the crawl range, including months with no pages."""
    months = spark.range(1).select(
        explode(month_starts(crawl_config.first_month, crawl_config.last_month)).alias(
            "start"
        )
    )
    pages_by_month = pages.identify_pages(
        Inputs(spark, folder).table("station_pages")
    ).groupBy("month")
    page_counts = pages_by_month.agg(count("*").alias("n_pages"))
    return (
        months.select(month_label("start").alias("month"))
        .join(page_counts, "month", "left")
        .fillna(0)
    )
