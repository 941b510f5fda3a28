"""Incrementally apply a batch of changes to the raw zone and an existing star schema.

Each table is recomputed only for the keys in the batch, and the wide table only for the days those keys
affect. The results are compared with the stored rows, and only changed files or partitions are overwritten.
The refresh does not depend on the progress of earlier attempts, so an interrupted batch is safe to retry.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.operators.audits import count_row_changes
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.merge import (
    KeyedTable,
    build_key_range_filter,
    select_join_keys,
    collect_distinct_parts,
)
from tallyhouse.plans.loading import changes
from tallyhouse.plans.warehouse import build, dimensions, facts
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.zones import Warehouse


@dataclass(frozen=True)
class TableDiff:
    """Summary of a batch's changes to a table. An updated row counts as one removed and one added."""

    table_name: str
    n_before: int
    n_after: int
    n_added: int
    n_removed: int
    amount: Decimal | None

    def __str__(self) -> str:
        return f"{self.table_name}: {self.n_added} rows added and {self.n_removed} removed, now {self.n_after}"


def apply_changes(records: DataFrame, warehouse: Warehouse) -> list[TableDiff]:
    """Upsert person, product and order records into the raw tables, and bring all eight tables up to date."""
    spark = warehouse.spark
    source = warehouse.source
    builder = build.StarSchemaBuilder(warehouse, warehouse.source)
    change_counts: dict[str, tuple[int, int]] = {}

    def upsert_raw(target: changes.UpsertTarget) -> DataFrame:
        latest = changes.get_latest_changes(target, records, warehouse)
        changes.upsert_rows(target, latest, warehouse)
        return latest.select(target.key)

    def refresh_table(name: str, keys: DataFrame, df: DataFrame) -> DataFrame:
        keys = materialize(keys.toDF(df.columns[0]).distinct())
        change_counts[name] = _replace_rows_by_key(builder, name, keys, df)
        return keys

    def apply_person_changes() -> tuple[DataFrame, DataFrame]:
        ids = upsert_raw(changes.PERSONS)
        changed_persons = _filter_by_keys(source("Person"), ids)
        refresh_table(
            build.PERSONS,
            ids,
            dimensions.persons(
                lambda name: changed_persons if name == "Person" else source(name)
            ),
        )
        persons = builder.read(build.PERSONS)
        customers = _filter_by_keys(source("Customer"), ids.toDF("personid"))
        customer_keys = refresh_table(
            build.CUSTOMERS,
            customers.select("customerid"),
            dimensions.build_customer_dimension(source, persons),
        )
        return customer_keys, refresh_table(
            build.SALESPERSONS,
            ids,
            dimensions.build_salesperson_dimension(source, persons),
        )

    def apply_product_changes() -> DataFrame:
        ids = upsert_raw(changes.PRODUCTS)
        return refresh_table(
            build.PRODUCTS, ids, dimensions.build_product_dimension(source)
        )

    def apply_order_changes() -> DataFrame:
        ids = upsert_raw(changes.HEADERS)
        headers, lines = (
            _filter_by_keys(source(name), ids)
            for name in ("SalesOrderHeader", "SalesOrderDetail")
        )
        return refresh_table(
            build.FACT, ids, facts.nest_orders(headers, lines, source("Customer"))
        )

    def build_table_diff(name: str) -> TableDiff:
        audit, (added, removed) = builder.audit(name), change_counts.get(name, (0, 0))
        return TableDiff(
            name,
            audit.n_rows - added + removed,
            audit.n_rows,
            added,
            removed,
            audit.amount,
        )

    person_role_keys, product_keys, order_keys = run_concurrently(
        spark, [apply_person_changes, apply_product_changes, apply_order_changes]
    )
    fact, wide = (builder.table(name).read() for name in (build.FACT, build.WIDE))
    # An order whose date changed is still in its old partition of the wide table.
    lookups = [
        (wide, order_keys),
        (facts.explode_lines(fact), product_keys),
        *((fact, keys) for keys in (order_keys, *person_role_keys)),
    ]
    days = collect_distinct_parts(
        union_all(
            _filter_by_keys(df, keys).select(facts.DAY_COLUMN) for df, keys in lookups
        ),
        facts.DAY_COLUMN,
    )
    if days:
        change_counts[build.WIDE] = _refresh_wide_table(builder, days)
    return run_concurrently(
        spark, (partial(build_table_diff, name) for name in build.TABLES)
    )


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `df` whose key appears in the single-column DataFrame `keys`."""
    (key,) = keys.columns
    return (
        df.filter(build_key_range_filter(keys, key))
        .join(select_join_keys(keys, [key]), key, "left_semi")
        .select(*df.columns)
    )


def _replace_rows_by_key(
    builder: build.StarSchemaBuilder, name: str, keys: DataFrame, source_df: DataFrame
) -> tuple[int, int]:
    """Replace a table's rows for `keys` with those in `source_df`, and return the (added, removed) row counts."""
    new, old = (
        materialize(_filter_by_keys(df, keys)) for df in (source_df, builder.read(name))
    )
    partition_column = facts.DAY_COLUMN if name == build.FACT else None
    if partition_column:
        new, old = facts.with_day_partition(new), facts.with_day_partition(old)
    merge_columns = (
        [*keys.columns, partition_column] if partition_column else keys.columns
    )
    added, removed = (
        materialize(left.exceptAll(right).select(*merge_columns))
        for left, right in ((new, old), (old, new))
    )
    changed = added.union(removed)

    def merge_rows(existing: DataFrame, _: DataFrame) -> DataFrame:
        ids = select_join_keys(changed.dropDuplicates(keys.columns), keys.columns)
        unchanged = existing.join(ids, keys.columns, "left_anti")
        updated = new.join(ids, keys.columns, "left_semi")
        if partition_column:
            # An order may also have rows in partitions that are not being rewritten.
            updated = updated.filter(
                facts.day_partition_filter(
                    collect_distinct_parts(changed, partition_column)
                )
            )
        return unchanged.unionByName(updated).select(*existing.columns)

    KeyedTable(builder.table(name), keys.columns, partition_column).merge(
        changed, merge_rows
    )
    return added.count(), removed.count()


def _refresh_wide_table(
    builder: build.StarSchemaBuilder, days: set[str]
) -> tuple[int, int]:
    """Sync the given wide table partitions with the fact and dimensions, and return the (added, removed) row counts.

    Partitions are always written in full. Rebuilding one from narrow rows moves far less data than updating wide rows.
    """
    table, diffs = builder.table(build.WIDE), []

    def find_changed_days(new: DataFrame) -> set[str]:
        diffs.extend(
            count_row_changes(table.read(days), new, facts.DAY_COLUMN).collect()
        )
        return {str(diff[facts.DAY_COLUMN]) for diff in diffs}

    wide = builder.widen(builder.table(build.FACT).read(days).drop(facts.DAY_COLUMN))
    table.replace_chosen_parts(
        facts.with_day_partition(wide),
        find_changed_days,
        facts.DAY_COLUMN,
        rebalance=False,
    )
    return sum(diff.n_added for diff in diffs), sum(diff.n_removed for diff in diffs)
