"""Address history and point-in-time lookups. The person dimension keeps only the latest address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from tallyhouse.functions.typed_text import parse
from tallyhouse.operators.ordered import as_of_join, add_window_columns
from tallyhouse.plans.warehouse.dimensions import LINK_ORDER
from tallyhouse.plans.warehouse.orders import current_orders
from tallyhouse.sources.inputs import SourceReader


def build_address_ranges(source: SourceReader) -> DataFrame:
    """Build SCD Type 2 validity ranges from each person's or store's address links. The last version is current."""
    validity_ranges = add_window_columns(
        source("BusinessEntityAddress").select("businessentityid", *LINK_ORDER),
        ["businessentityid"],
        LINK_ORDER,
        sum_before={"n_earlier": lit(1)},
        next_value={"valid_to": col("modifieddate")},
    )
    return validity_ranges.join(
        source("Address").select("addressid", "city", "postalcode"), "addressid", "left"
    ).select(
        "businessentityid",
        (col("n_earlier") + 1).alias("version"),
        "addressid",
        "addresstypeid",
        col("modifieddate").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
        "city",
        "postalcode",
    )


def get_addresses_as_of_order(source: SourceReader) -> DataFrame:
    """Return each order with the customer's address as of the order date, if any."""
    customers = source("Customer").select("customerid", "personid")
    orders = (
        current_orders(source, "orderdate", "customerid")
        .join(customers, "customerid", "left")
        .drop("customerid")
    )
    address_changes = (
        source("BusinessEntityAddress")
        .filter("addressid IS NOT NULL")
        .select(
            col("businessentityid").alias("personid"),
            parse(col("modifieddate"), "timestamp_ntz").alias("address_since"),
            "addressid",
        )
    )
    return (
        as_of_join(orders, address_changes, "personid", "orderdate", "address_since")
        .join(source("Address"), "addressid", "left")
        .select(
            "salesorderid",
            "orderdate",
            "personid",
            "addressid",
            "address_since",
            "city",
            "stateprovinceid",
        )
    )
