"""Exact geospatial k-nearest-neighbour search that handles skewed point density.

Points are converted to unit vectors, so the poles and the date line need no special handling, and counted
in a multi-level cubic grid with cell sizes from the whole globe down to decimetres. The smallest enclosing
cell with enough points bounds a point's search radius. Only cells within that radius are searched, at
a matching grid level, so dense regions use fine cells and sparse regions use coarse ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    collect_list,
    cos,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    radians,
    sequence,
    sin,
    size,
    sort_array,
    sqrt,
    struct,
)

from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.keyed import top_n_per_key
from tallyhouse.session import checkpoint

EARTH_RADIUS_KM = 6371

_AXES = ("x", "y", "z")
_COORDINATE_COLUMNS = ["latitude", "longitude"]
_CELL_COLUMNS = ["level", *(f"cell_{axis}" for axis in _AXES)]
_FINEST_LEVEL = 26
# Pads the search radius by about 6 mm to include every point that ties after rounding.
_EPSILON = 1e-9


def find_nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Return the `k` nearest neighbours of each `id`, with `position`, `neighbour` and `distance_km`.

    Points must have a unique `id`, a `latitude` and a `longitude`. Neighbours are ranked by great-circle
    distance rounded to the millimetre, then by ascending id. Points at the same location share one search.
    """
    # Add one because each point matches itself. This also caps the candidates needed from any one location.
    n_nearest = k + 1
    locations = (
        top_n_per_key(points, _COORDINATE_COLUMNS, ["id"], n_nearest)
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(collect_list("id").alias("ids"))
    )
    grid_index = _build_grid_index(checkpoint(locations))
    candidates = (
        _find_cells_within_radius(_compute_search_radii(grid_index, n_nearest))
        .join(
            grid_index.select(
                *_CELL_COLUMNS, struct(*_COORDINATE_COLUMNS, "ids").alias("other")
            ),
            _CELL_COLUMNS,
        )
        .select(
            *_COORDINATE_COLUMNS,
            _haversine_distance_km(col("other")).alias("distance_km"),
            explode("other.ids").alias("neighbour"),
        )
    )
    nearest_by_location = (
        top_n_per_key(
            candidates,
            _COORDINATE_COLUMNS,
            [F.round("distance_km", 6), "neighbour"],
            n_nearest,
        )
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(
            sort_array(
                collect_list(struct("position", "neighbour", "distance_km"))
            ).alias("closest")
        )
    )
    neighbours = F.slice(
        F.filter("closest", lambda point: point["neighbour"] != col("id")), 1, k
    )
    return (
        skew_join(points, nearest_by_location, _COORDINATE_COLUMNS)
        .select("id", posexplode(neighbours).alias("index", "point"))
        .select(
            "id",
            (col("index") + 1).alias("position"),
            "point.neighbour",
            "point.distance_km",
        )
    )


def _haversine_distance_km(other: Column) -> Column:
    """Return the great-circle distance from the row's location to `other`, using the haversine formula."""
    lat_term, lon_term = (
        sin(radians(other[name] - col(name)) / 2) ** 2 for name in _COORDINATE_COLUMNS
    )
    haversine = (
        lat_term + cos(radians("latitude")) * cos(radians(other["latitude"])) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * asin(least(lit(1.0), sqrt(haversine)))


def _cell_index(coordinate: Column) -> Column:
    """Return the cell index along one axis. Level 0 is a single cell of edge length 4; each level halves the edge."""
    return floor((coordinate + 2) * F.pow(2, col("level") - 2))


def _build_grid_index(locations: DataFrame) -> DataFrame:
    """Return one row per location and grid level, with the location's unit vector and enclosing cell."""
    latitude, longitude = map(radians, _COORDINATE_COLUMNS)
    unit_vector = {
        "x": cos(latitude) * cos(longitude),
        "y": cos(latitude) * sin(longitude),
        "z": sin(latitude),
    }
    return (
        locations.withColumns(unit_vector)
        .withColumn("level", explode(sequence(lit(0), lit(_FINEST_LEVEL))))
        .withColumns({f"cell_{axis}": _cell_index(col(axis)) for axis in _AXES})
    )


def _compute_search_radii(grid_index: DataFrame, min_points: int) -> DataFrame:
    """Compute a `radius` per location that covers at least `min_points` points, or all points if there are fewer."""
    bounding_boxes = (
        grid_index.groupBy(*_CELL_COLUMNS)
        .agg(
            F.sum(size("ids")).alias("n"),
            *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
        )
        .filter((col("n") >= min_points) | (col("level") == 0))
    )
    dx, dy, dz = (
        greatest(col(axis) - col(f"min_{axis}"), col(f"max_{axis}") - col(axis))
        for axis in _AXES
    )
    max_corner_distance = sqrt(dx * dx + dy * dy + dz * dz)
    return (
        skew_join(grid_index, bounding_boxes, _CELL_COLUMNS)
        .groupBy(*_COORDINATE_COLUMNS, *_AXES)
        .agg((F.min(max_corner_distance) + _EPSILON).alias("radius"))
    )


def _find_cells_within_radius(locations: DataFrame) -> DataFrame:
    """Return one row per location and cell within its search radius, at a level that yields at most 27 cells."""
    radius = col("radius")
    level = greatest(lit(0), least(lit(_FINEST_LEVEL), floor(2 - log2(radius))))
    search_cells = locations.withColumn("level", level.cast("int"))
    for axis in _AXES:
        cell_range = sequence(
            _cell_index(col(axis) - radius), _cell_index(col(axis) + radius)
        )
        search_cells = search_cells.withColumn(f"cell_{axis}", explode(cell_range))
    return search_cells
