"""Spatial indexing for the 4km weather grid, and great-circle distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asin, cos, expr, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
CELLS_PER_DEGREE = 24

# A cell id is row * ROW_STRIDE + column, counted from the South Pole and the antimeridian. Ids
# therefore sort by latitude, then longitude, and neighbours differ by 1 or by ROW_STRIDE.
ROW_STRIDE = 1 << 14


def cell_id(lat: str, lon: str) -> Column:
    """Return the id of the 4km cell containing a point. ``lat`` and ``lon`` are column names or SQL expressions."""
    row = f"floor(double({lat}) * {CELLS_PER_DEGREE}) + {90 * CELLS_PER_DEGREE}"
    column = f"floor(double({lon}) * {CELLS_PER_DEGREE}) + {180 * CELLS_PER_DEGREE}"
    return expr(f"({row}) * {ROW_STRIDE} + {column}")


def cell_centre(cell: str) -> dict[str, Column]:
    """Return ``lat`` and ``lon`` columns for the centre of the cell with the given id."""
    return {
        "lat": expr(
            f"({cell} DIV {ROW_STRIDE} - {90 * CELLS_PER_DEGREE} + 0.5D) / {CELLS_PER_DEGREE}"
        ),
        "lon": expr(
            f"({cell} % {ROW_STRIDE} - {180 * CELLS_PER_DEGREE} + 0.5D) / {CELLS_PER_DEGREE}"
        ),
    }


def block_id(cell: str, block_size: int) -> Column:
    """Return the south-west cell id of the square block, ``block_size`` cells wide, that contains a cell."""
    if block_size.bit_count() != 1:
        raise ValueError("The side of a block must be a power of two")
    return expr(f"{cell} & ~{(block_size - 1) * (ROW_STRIDE + 1)}")


def blocks_within(cell: str, block_size: int, margin: int) -> Column:
    """Return the ids of the one to four blocks that contain a cell when padded by ``margin`` cells."""
    if 2 * margin > block_size:
        raise ValueError("The margin may be at most half the side of a block")
    south_west, south_east, north_west, north_east = (
        block_id(f"({cell} + {row_offset * ROW_STRIDE + col_offset})", block_size)
        for row_offset in (-margin, margin)
        for col_offset in (-margin, margin)
    )
    return (
        when(south_west == north_east, array(south_west))
        .when(
            (south_west == south_east) | (south_west == north_west),
            array(south_west, north_east),
        )
        .otherwise(array(south_west, south_east, north_west, north_east))
    )


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the haversine distance between two points. Coordinates are doubles, in degrees."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return asin(sqrt(haversine)) * (2 * EARTH_RADIUS_KM)
