"""Change data capture: upsert change records into current-state tables, or store them as history.

Change files can arrive out of order or be replayed, so record version takes precedence over arrival time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    equal_null,
    lit,
    when,
)

from tallyhouse.functions.typed_text import parse
from tallyhouse.operators.keyed import latest_per_key
from tallyhouse.operators.merge import KeyedTable, append_new_rows
from tallyhouse.operators.ordered import build_validity_ranges
from tallyhouse.session import checkpoint, materialize
from tallyhouse.sources.csv_files import (
    get_invalid_records,
    validate_records,
    parse_valid_records,
)
from tallyhouse.sources.schemas import SOURCE_SCHEMAS
from tallyhouse.sources.tables import Table
from tallyhouse.sources.zones import Warehouse


@dataclass(frozen=True)
class UpsertTarget:
    """A raw table where a change from `source` replaces the rows with the same `key` if its `version` is greater."""

    name: str
    source: str
    key: str
    version: str

    def stored_in(self, warehouse: Warehouse) -> KeyedTable:
        return KeyedTable(warehouse.raw(self.name), [self.key])


ORDERS = UpsertTarget(
    "CurrentOrders", "SalesOrderHeader", "salesorderid", "revisionnumber"
)
PERSONS = UpsertTarget("Person", "Person", "businessentityid", "modifieddate")
PRODUCTS = UpsertTarget("Product", "Product", "productid", "modifieddate")
HEADERS = UpsertTarget(
    "SalesOrderHeader", "SalesOrderHeader", "salesorderid", "revisionnumber"
)

# Tie-breaker for records with the same version: the later delivery takes precedence.
_DELIVERY_ORDER = ("file_id", "record_no")


def parse_valid_changes(
    records: DataFrame, source: str, warehouse: Warehouse
) -> DataFrame:
    """Parse a source's valid records, keeping `file_id` and `record_no`, and quarantine the invalid ones."""
    schema = SOURCE_SCHEMAS[source]
    validated_df = checkpoint(validate_records(records, {source: schema}))
    append_new_rows(
        warehouse.quarantine(f"{source}_changes"), get_invalid_records(validated_df)
    )
    return parse_valid_records(validated_df, schema, keep=_DELIVERY_ORDER)


def upsert_rows(target: UpsertTarget, df: DataFrame, warehouse: Warehouse) -> Table:
    """Insert new keys and replace existing rows with strictly newer versions. Nothing is deleted."""
    keyed_table = target.stored_in(warehouse)
    keyed_table.upsert(df, [target.version])
    return keyed_table.table


def get_latest_changes(
    target: UpsertTarget, records: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return the latest valid change record for each key. Invalid records are quarantined."""
    changes = parse_valid_changes(records, target.source, warehouse)
    return materialize(
        latest_per_key(changes, [target.key], [target.version, *_DELIVERY_ORDER]).drop(
            *_DELIVERY_ORDER
        )
    )


def merge_changes(
    target: UpsertTarget, records: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Merge change records into the target table and return its rows with the action applied to each.

    `action` is `inserted`, `updated` or `kept`. `changed_columns` lists the columns whose values
    changed in an updated row, excluding the version column.
    """
    changes = get_latest_changes(target, records, warehouse)
    existing_df = latest_per_key(
        target.stored_in(warehouse).rows_for(changes), [target.key], [target.version]
    )
    actions = _classify_changes(target, changes, existing_df)
    merged_df = upsert_rows(target, changes, warehouse).read()
    return merged_df.join(actions, target.key, "left").withColumns(
        {
            "action": coalesce("action", lit("kept")),
            "changed_columns": coalesce("changed_columns", array()),
        }
    )


def _classify_changes(
    target: UpsertTarget, changes: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Classify each change as an insert or an update of its key's existing row. No-ops get a null `action`."""
    old_version = col(f"old.{target.version}")
    is_update = old_version < col(f"new.{target.version}")
    changed_cols = (
        when(~equal_null(f"old.{name}", f"new.{name}"), name)
        for name in changes.columns
        if name != target.version
    )
    return (
        changes.alias("new")
        .join(existing_df.alias("old"), target.key, "left")
        .select(
            target.key,
            when(old_version.isNull(), "inserted")
            .when(is_update, "updated")
            .alias("action"),
            when(is_update, array_compact(array(*changed_cols))).alias(
                "changed_columns"
            ),
        )
    )


def build_price_ranges(versions: DataFrame) -> DataFrame:
    """Build validity ranges from one version per product and `valid_from`, collapsing unchanged versions."""
    price_cols = ["listprice", "standardcost"]
    ranges = build_validity_ranges(
        versions.drop(*_DELIVERY_ORDER), ["productid"], ["valid_from"], price_cols
    )
    return ranges.select(
        "productid", "valid_from", "valid_to", *price_cols, "is_current"
    )


def update_price_history(
    products: DataFrame, records: DataFrame, warehouse: Warehouse
) -> Table:
    """Upsert product rows and change records into the versions table, then rebuild the price history.

    Versions with no price change are retained too, because a late-arriving change may fall between two versions.
    """
    versions = (
        parse_valid_changes(records, "Product", warehouse)
        .unionByName(products, allowMissingColumns=True)
        .withColumn("valid_from", parse(col("modifieddate"), "timestamp_ntz"))
        .filter("valid_from IS NOT NULL")
        .select(
            "productid", "valid_from", "listprice", "standardcost", *_DELIVERY_ORDER
        )
    )
    versions_table = KeyedTable(
        warehouse.raw("ProductVersions"), ["productid", "valid_from"]
    )
    versions_table.upsert(versions, _DELIVERY_ORDER)
    history_table = warehouse.staging("ProductPriceHistory")
    history_table.replace(build_price_ranges(versions_table.table.read()))
    return history_table
