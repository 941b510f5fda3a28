"""Warehouse layout: a root directory of zones, each containing tables."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions import typed_text, xml_text
from tallyhouse.session import apply_defaults, new_scratch_path
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.tables import Table, create_database


@dataclass(frozen=True)
class Warehouse:
    """The location of the warehouse and the names of its zones.

    The raw zone holds typed copies of the source data, the staging zone dimensions, facts and cleaned
    time series, the analytics zone user-facing tables, and the quarantine zone rejected records.
    In SQL, each zone is a database named `database_prefix` followed by the zone's name.
    """

    spark: SparkSession
    root: str
    raw_zone: str = "raw_zone"
    staging_zone: str = "staging_zone"
    analytics_zone: str = "analytics_zone"
    quarantine_zone: str = "quarantine_zone"
    database_prefix: str = ""

    def __post_init__(self) -> None:
        apply_defaults(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared directory. A unique prefix prevents view name collisions."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            database_prefix=f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    @property
    def zones(self) -> tuple[str, ...]:
        return (
            self.raw_zone,
            self.staging_zone,
            self.analytics_zone,
            self.quarantine_zone,
        )

    def database(self, zone: str) -> str:
        return self.database_prefix + zone

    def create_zones(self) -> None:
        """Create each zone's database in the session catalog if it does not exist."""
        for zone in self.zones:
            create_database(self.spark, self.database(zone), f"{self.root}/{zone}")

    def open_for_sql(self) -> None:
        """Register all tables, `xml_to_json` and the raw zone's strict parsers for SQL use in this session."""
        self.create_zones()
        for table in self.tables():
            table.publish()
        xml_text.register_to_json(self.spark)
        typed_text.register_sql_parsers(self.spark, self.database(self.raw_zone))

    def tables(self) -> list[Table]:
        """List all tables that have a committed version."""
        names_by_zone = {
            zone: Folder(self.spark, f"{self.root}/{zone}").names()
            for zone in self.zones
        }
        candidates = (
            self.table(zone, name)
            for zone, names in names_by_zone.items()
            for name in names
        )
        return [table for table in candidates if table.exists()]

    def table(self, zone: str, name: str) -> Table:
        """Return a table by zone and name. It need not exist yet."""
        return Table(self.spark, self.root, zone, name, self.database(zone))

    def raw(self, name: str) -> Table:
        return self.table(self.raw_zone, name)

    def staging(self, name: str) -> Table:
        return self.table(self.staging_zone, name)

    def analytics(self, name: str) -> Table:
        return self.table(self.analytics_zone, name)

    def quarantine(self, name: str) -> Table:
        return self.table(self.quarantine_zone, name)

    def source(self, name: str) -> DataFrame:
        """Read a source table from the raw zone."""
        return self.raw(name).read()
