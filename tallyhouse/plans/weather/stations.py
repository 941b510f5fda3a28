"""Station metadata, dimension and history, built from the description table of each page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    get,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    struct,
    when,
)

from tallyhouse.functions import html_text
from tallyhouse.functions.typed_text import parse
from tallyhouse.operators.evaluation import compute_once
from tallyhouse.operators.keyed import latest_per_key
from tallyhouse.operators.nearest import find_nearest_neighbours
from tallyhouse.operators.ordered import build_validity_ranges
from tallyhouse.plans.weather import pages
from tallyhouse.session import materialize
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.tables import Table
from tallyhouse.sources.zones import Warehouse

STATIONS_TABLE = "DimStation"

PAIRS_PER_ROW = 3

_ATTRIBUTES = (
    "department",
    "province",
    "district",
    "latitude",
    "longitude",
    "altitude",
)


def _with_description(stored_pages: DataFrame) -> DataFrame:
    """Replace `html` with `description`, the grid of the description table without its title row."""
    description = html_text.skip_rows(
        html_text.grid("html", pages.DESCRIPTION_TABLE), 1
    )
    return compute_once(stored_pages, description=description).drop("html")


def _explode_key_value_pairs(descriptions: DataFrame) -> DataFrame:
    """Explode each description into one row per `key` and `value` pair, read from adjacent cells."""
    row_idx = col("row_idx")
    pair_idx = col("pair_idx")
    # In the last row, the second value spans the columns of the third pair.
    last_pair_idx = when(row_idx < size("rows"), PAIRS_PER_ROW - 1).otherwise(
        PAIRS_PER_ROW - 2
    )
    label = get("cells", 2 * pair_idx)
    value = get("cells", 2 * pair_idx + 1)
    return (
        descriptions.withColumn("rows", html_text.rows("description"))
        .select("*", posexplode("rows").alias("below_title", "row"))
        .withColumns(
            {"row_idx": col("below_title") + 1, "cells": html_text.cells("row")}
        )
        .withColumn("pair_idx", explode(sequence(lit(0), last_pair_idx)))
        .filter(label.isNotNull())
        .withColumn("key", replace(label, lit(html_text.NO_BREAK_SPACE + ":")))
        .withColumn("value", when(value != "", value))
    )


def extract_metadata_pairs(stored_pages: DataFrame) -> DataFrame:
    """Extract each page's station metadata as cleaned key/value pairs."""
    return _explode_key_value_pairs(_with_description(stored_pages)).select(
        "page_id", "row_idx", "pair_idx", "key", "value"
    )


def _get_pages_with_description(stored_pages: DataFrame) -> DataFrame:
    """Return the daily and hourly pages whose description has at least one cell."""
    descriptions = _with_description(
        pages.identify_pages(stored_pages).filter("kind IS NOT NULL")
    )
    return descriptions.filter(col("description").contains("\t"))


def _with_attributes(descriptions: DataFrame) -> DataFrame:
    """Pivot each page's description into station attribute columns, keeping the first value of a duplicate key."""

    def get_first_value(key: str) -> Column:
        return min_by("value", when(col("key") == key, struct("row_idx", "pair_idx")))

    return (
        _explode_key_value_pairs(descriptions)
        .groupBy("station_id", "kind", *pages.FETCH_ORDER)
        .agg(
            get_first_value("Departamento").alias("department"),
            get_first_value("Provincia").alias("province"),
            get_first_value("Distrito").alias("district"),
            parse(get_first_value("Latitud"), "double").alias("latitude"),
            parse(get_first_value("Longitud"), "double").alias("longitude"),
            parse(
                regexp_replace(get_first_value("Altitud"), r" m\z", ""), "double"
            ).alias("altitude"),
        )
    )


def build_station_dimension(stored_pages: DataFrame) -> DataFrame:
    """Return one row per station with the location, coordinates and altitude from its latest description."""
    latest_df = latest_per_key(
        _get_pages_with_description(stored_pages), ["station_id"], pages.FETCH_ORDER
    )
    return _with_attributes(latest_df).select(
        "station_id", "kind", *_ATTRIBUTES, "page_id"
    )


def build_station_history(stored_pages: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of station attributes. Each version is valid from the first fetch reporting it."""
    versions = materialize(_with_attributes(_get_pages_with_description(stored_pages)))
    ranges = build_validity_ranges(
        versions, ["station_id"], pages.FETCH_ORDER, _ATTRIBUTES
    )
    return ranges.select(
        "station_id", "valid_from", "valid_to", *_ATTRIBUTES, "page_id", "is_current"
    )


def get_current_dimension(inputs: Inputs) -> DataFrame:
    """Read the dimension from the input warehouse if it is stored there, otherwise build it from the input pages."""
    if inputs.warehouse and inputs.warehouse.staging(STATIONS_TABLE).exists():
        return inputs.warehouse.staging(STATIONS_TABLE).read()
    return build_station_dimension(inputs.pages())


def rebuild_dimension(stored_pages: DataFrame, warehouse: Warehouse) -> Table:
    """Rebuild and overwrite the stored station dimension."""
    table = warehouse.staging(STATIONS_TABLE)
    table.replace(build_station_dimension(stored_pages))
    return table


def find_neighbouring_stations(stations: DataFrame, n_neighbours: int = 3) -> DataFrame:
    """Find the nearest neighbours of each station with valid coordinates, and their altitude relative to it."""
    valid_df = stations.filter(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )
    points = materialize(
        valid_df.select(
            struct("station_id", "altitude").alias("id"), "latitude", "longitude"
        )
    )
    return find_nearest_neighbours(points, n_neighbours).select(
        "id.station_id",
        "position",
        col("neighbour.station_id").alias("neighbour_id"),
        "distance_km",
        (col("neighbour.altitude") - col("id.altitude")).alias("altitude_difference"),
    )
