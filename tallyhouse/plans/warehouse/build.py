"""Build, audit and publish the staging and analytics zones."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, exists

from tallyhouse.errors import BadInputError
from tallyhouse.operators.audits import count_keys
from tallyhouse.plans.loading.raw_zone import Export, load_valid_records
from tallyhouse.plans.warehouse import dimensions, facts
from tallyhouse.plans.warehouse.surveys import (
    PERSON_SURVEY,
    STORE_SURVEY,
    Survey,
    with_answers,
)
from tallyhouse.session import cached, run_concurrently
from tallyhouse.sources.inputs import SourceReader
from tallyhouse.sources.tables import IdempotencyToken, Table
from tallyhouse.sources.zones import Warehouse

log = logging.getLogger(__name__)

PERSONS = "DimPersona"
CUSTOMERS = "DimCliente"
SALESPERSONS = "DimVendedor"
STORES = "DimDistribuidor"
TERRITORIES = "DimTerritorio"
PRODUCTS = "DimProducto"
FACT = "FactVentas"
WIDE = "TablonVentas"

# Listed in dependency order: each table follows its upstream tables.
TABLES = (PERSONS, CUSTOMERS, SALESPERSONS, STORES, TERRITORIES, PRODUCTS, FACT, WIDE)

# Maps each struct column in the wide table to the dimension it embeds.
EMBEDDED_DIMENSIONS = {
    "cliente": CUSTOMERS,
    "distribuidor": STORES,
    "territorio": TERRITORIES,
    "vendedor": SALESPERSONS,
}


@dataclass(frozen=True)
class KeyAudit:
    """Row and distinct key counts for a stored table. Duplicate keys cause fan-out in joins to it."""

    table_name: str
    zone: str
    n_rows: int
    n_keys: int
    amount: Decimal | None = None

    def __str__(self) -> str:
        summary = f"{self.zone}.{self.table_name}: {self.n_rows} rows, {self.n_keys} distinct keys"
        return summary if self.amount is None else f"{summary}, amount {self.amount:f}"


@dataclass
class StarSchemaBuilder:
    """Builds the star schema from the given source tables.

    In `strict` mode, a survey that is malformed or has an invalid answer fails the build of its table;
    otherwise such surveys are counted in `unreadable_surveys`. If `stamp` is set, tables already
    committed with the same idempotency token are skipped. `on_table` is called after each write.
    """

    warehouse: Warehouse
    source: SourceReader
    strict: bool = False
    stamp: IdempotencyToken | None = None
    on_table: Callable[[Table], None] | None = None
    unreadable_surveys: dict[str, int] = field(default_factory=dict, init=False)

    def table(self, name: str) -> Table:
        """Return the named table. The wide table is in the analytics zone; the rest are in staging."""
        return (
            self.warehouse.analytics(name)
            if name == WIDE
            else self.warehouse.staging(name)
        )

    def read(self, name: str) -> DataFrame:
        """Read a stored table without its partition column."""
        return self.table(name).read().drop(facts.DAY_COLUMN)

    def rebuild(self, *names: str) -> None:
        """Rebuild the named tables sequentially. Their upstream tables must already be stored."""
        for name in names:
            table = self.table(name)
            if table.has(self.stamp):
                continue
            if name == PERSONS:
                self._write_surveyed(table, PERSON_SURVEY, dimensions.persons)
            elif name == STORES:
                self._write_surveyed(table, STORE_SURVEY, dimensions.stores)
            elif name in (FACT, WIDE):
                table.replace(
                    facts.with_day_partition(self._rows(name)),
                    facts.DAY_COLUMN,
                    self.stamp,
                    rebalance=name != WIDE,
                )
            else:
                table.replace(self._rows(name), stamp=self.stamp)
            if self.on_table:
                self.on_table(table)

    def rebuild_all(self) -> None:
        """Rebuild all eight tables, running independent builds concurrently."""
        spark = self.warehouse.spark

        def rebuild_persons_and_dependents() -> None:
            self.rebuild(PERSONS)
            run_concurrently(
                spark,
                [partial(self.rebuild, name) for name in (CUSTOMERS, SALESPERSONS)],
            )

        independent_builds = [
            partial(self.rebuild, name)
            for name in (FACT, STORES, PRODUCTS, TERRITORIES)
        ]
        run_concurrently(spark, [rebuild_persons_and_dependents, *independent_builds])
        self.rebuild(WIDE)

    def refresh(self, since: str) -> set[str]:
        """Overwrite the daily fact partitions affected by rows modified at or after `since`, and return those days.

        If the wide table exists, the same partitions are refreshed using the stored dimensions.
        """
        affected_days = facts.refresh_days(self.table(FACT), self.source, since)
        wide_table = self.table(WIDE)
        if affected_days and wide_table.exists():
            refreshed_fact = self.table(FACT).read(affected_days).drop(facts.DAY_COLUMN)
            wide_table.replace_parts(
                facts.with_day_partition(self.widen(refreshed_fact)),
                affected_days,
                facts.DAY_COLUMN,
            )
        return affected_days

    def audit(self, name: str) -> KeyAudit:
        """Count a stored table's rows and distinct keys. For the fact and wide tables, also sum the amount."""
        df = self.read(name)
        extra_aggs = (
            [F.sum("montototal").alias("amount")] if name in (FACT, WIDE) else []
        )
        audit = KeyAudit(
            name,
            self.table(name).zone,
            **count_keys(df, df.columns[0], *extra_aggs).first().asDict(),
        )
        log.info("%s", audit)
        return audit

    def run(self) -> list[KeyAudit]:
        """Rebuild all tables, publish them as `zone.table` SQL views, and audit each one."""

        def publish_and_audit(name: str) -> KeyAudit:
            self.table(name).publish()
            return self.audit(name)

        self.rebuild_all()
        return run_concurrently(
            self.warehouse.spark, (partial(publish_and_audit, name) for name in TABLES)
        )

    def _rows(self, name: str) -> DataFrame:
        builders = {
            CUSTOMERS: lambda: dimensions.build_customer_dimension(
                self.source, self.read(PERSONS)
            ),
            SALESPERSONS: lambda: dimensions.build_salesperson_dimension(
                self.source, self.read(PERSONS)
            ),
            TERRITORIES: lambda: dimensions.build_territory_dimension(self.source),
            PRODUCTS: lambda: dimensions.build_product_dimension(self.source),
            FACT: lambda: facts.build_sales_fact(self.source),
            WIDE: lambda: self.widen(self.read(FACT)),
        }
        return builders[name]()

    def widen(self, fact: DataFrame) -> DataFrame:
        return facts.widen(
            fact,
            self.read(PRODUCTS),
            {struct: self.read(table) for struct, table in EMBEDDED_DIMENSIONS.items()},
        )

    def _write_surveyed(
        self,
        table: Table,
        survey: Survey,
        build_dimension: Callable[[SourceReader, DataFrame], DataFrame],
    ) -> None:
        with cached(with_answers(self.source, survey)) as parsed_surveys:
            invalid_surveys = parsed_surveys.filter(
                exists("problems.reason", lambda reason: reason != "wrong_root")
            )
            invalid_count, example_id = invalid_surveys.agg(
                count("*"), F.min("businessentityid")
            ).first()
            if invalid_count and self.strict:
                raise BadInputError(
                    f"{invalid_count} {survey.label} surveys are broken or unfit, such as that of {example_id}"
                )
            self.unreadable_surveys[table.name] = invalid_count
            log.info(
                "%s: %d surveys are broken or hold an unfit answer",
                table.name,
                invalid_count,
            )
            table.replace(
                build_dimension(self.source, parsed_surveys), stamp=self.stamp
            )


def load_and_build(
    export: Export,
    warehouse: Warehouse,
    run_id: str,
    on_table: Callable[[Table], None] | None = None,
) -> list[KeyAudit]:
    """Run the full pipeline, from CSV records to the wide table. Bad records are quarantined.

    Rerunning with the same `run_id` resumes an interrupted run and skips completed tables.
    Each new export requires a new `run_id`.
    """
    idempotency_token = IdempotencyToken("load_and_build", run_id)
    load_valid_records(export, warehouse, idempotency_token, on_table)
    return StarSchemaBuilder(
        warehouse, warehouse.source, stamp=idempotency_token, on_table=on_table
    ).run()
