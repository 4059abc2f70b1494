"""Exact geospatial k-nearest-neighbour search on a grid that adapts to point density.

Each point searches only the radius needed to guarantee its nearest neighbours, so the cost per
point is similar in dense and sparse regions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from playmart.functions.geo import cartesian_km, great_circle_km
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import top_per_group
from playmart.sources.scratch import materialize

POINT = ("latitude", "longitude")

_AXES = ("x", "y", "z")
_CELL = ("level", "cell_x", "cell_y", "cell_z")
# Distances are ranked in whole metres, so pad the search radius to include all ties.
_TIE_MARGIN_KM = 0.0015


def _cell_index(coordinate: Column, max_km: float) -> Column:
    """Return the grid cell index. Cell width is ``max_km`` at level 0 and halves at each level."""
    return floor(coordinate * F.pow(lit(2), "level") / max_km)


def _compute_search_radii(cells: DataFrame, num_ids: int, max_km: float) -> DataFrame:
    """Compute each point's grid level and a radius covering ``num_ids`` ids, up to ``max_km``."""
    bounding_boxes = cells.groupBy(*_CELL).agg(
        F.sum("ids").alias("held"),
        *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
    )
    dx, dy, dz = (
        greatest(col(axis) - col(f"min_{axis}"), col(f"max_{axis}") - col(axis))
        for axis in _AXES
    )
    farthest_corner_km = sqrt(dx * dx + dy * dy + dz * dz)
    with_bounds = lookup_join(
        cells, bounding_boxes.filter(col("held") >= num_ids), _CELL, "left"
    )
    return with_bounds.groupBy(*POINT, *_AXES).agg(
        least(F.min(farthest_corner_km), lit(max_km)).alias("radius"),
        F.max(when(col("held").isNotNull(), col("level")).otherwise(0)).alias("level"),
    )


def _find_candidate_neighbours(
    points: DataFrame, num_ids: int, max_km: float
) -> DataFrame:
    """Pair each point with every ``other_`` point within its search radius, including itself."""
    max_level = max(0, math.ceil(math.log2(max_km / _TIE_MARGIN_KM)) - 1)
    cells = points.withColumn(
        "level", explode(sequence(lit(0), lit(max_level)))
    ).withColumns({f"cell_{axis}": _cell_index(col(axis), max_km) for axis in _AXES})
    queries = materialize(_compute_search_radii(cells, num_ids, max_km), "radii")
    search_radius = col("radius") + _TIE_MARGIN_KM
    for axis in _AXES:
        first, last = (
            _cell_index(col(axis) + sign * search_radius, max_km) for sign in (-1, 1)
        )
        queries = queries.withColumn(f"cell_{axis}", explode(sequence(first, last)))

    other_points = cells.select(
        *_CELL, *(col(c).alias(f"other_{c}") for c in (*POINT, *_AXES))
    )
    dx, dy, dz = (col(axis) - col(f"other_{axis}") for axis in _AXES)
    candidates = lookup_join(other_points, queries, _CELL).filter(
        sqrt(dx * dx + dy * dy + dz * dz) <= search_radius
    )
    return candidates.select(*POINT, *(f"other_{name}" for name in POINT))


def nearest_neighbours(locations: DataFrame, k: int, max_km: float) -> DataFrame:
    """Find up to ``k`` nearest neighbours within ``max_km`` of each ``id``'s latitude and longitude.

    The result has ``position``, ``neighbour_id`` and ``distance_km``, ranked by distance in whole
    metres and then by id. Ids with identical coordinates share one search, and only the smallest
    ``k + 1`` of them can be returned as neighbours.
    """
    num_ids = k + 1
    other_point_cols = [f"other_{name}" for name in POINT]
    eligible_ids = materialize(
        top_per_group(locations, POINT, ["id"], num_ids), "foremost"
    )
    points = eligible_ids.groupBy(*POINT).agg(count("*").alias("ids"))
    points = points.withColumns(cartesian_km(*map(col, POINT)))

    neighbour_ids = eligible_ids.select(*POINT, "id").toDF(
        *other_point_cols, "neighbour_id"
    )
    distances = _find_candidate_neighbours(points, num_ids, max_km).withColumn(
        "distance_km", great_circle_km(*map(col, (*POINT, *other_point_cols)))
    )
    candidates = distances.filter(col("distance_km") <= max_km).join(
        neighbour_ids, other_point_cols
    )
    order = [F.round(col("distance_km") * 1000), "neighbour_id"]
    top_candidates = top_per_group(candidates, POINT, order, num_ids)
    top_candidates = top_candidates.select(*POINT, "neighbour_id", "distance_km")

    neighbours = lookup_join(locations, top_candidates, POINT).filter(
        col("id") != col("neighbour_id")
    )
    return top_per_group(neighbours, ["id"], order, k).select(
        "id", "position", "neighbour_id", "distance_km"
    )
