"""A layered sales and weather warehouse on Spark, built from CSV exports and web pages."""

from tallyhouse.session import build_session
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.tables import Table
from tallyhouse.sources.zones import Warehouse

__all__ = ["Inputs", "Table", "Warehouse", "build_session"]
