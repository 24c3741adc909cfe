"""Exact nearest-neighbour searches as equi-joins on square buckets of latitude and longitude.

Assumes points are far from the poles and the antimeridian, which holds for valid observations.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    collect_set,
    conv,
    cos,
    explode,
    expr,
    floor,
    lag,
    lead,
    least,
    lit,
    radians,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from leafline.functions.geometry import KM_PER_DEGREE, distance_km
from leafline.operators.skew import skew_aware_join, force_shuffle_join, salted_join
from leafline.storage.scratch import materialize

# Site coordinates are 32-bit floats, so a bucket of this size contains a single position.
FINEST_SIDE_DEGREES = 2.0**-19

# Slightly expands the search radius so that rounding errors cannot exclude a point.
_TOLERANCE_FACTOR = 1.000001


def get_bucket_indices(lat: Column, lon: Column, side: Column | float) -> list[Column]:
    """Return the ``row`` and ``column`` of a point's bucket, for buckets ``side`` degrees wide."""
    return [
        floor((lat + 90) / side).alias("row"),
        floor((lon + 180) / side).alias("column"),
    ]


def explode_nearby_buckets(
    points: DataFrame, radius_km: Column | float, side: Column | float
) -> DataFrame:
    """Explode each point (``y``, ``x``) to the ``row`` and ``column`` of every bucket within ``radius_km``."""
    lat, lon = col("y"), col("x")
    lat_delta = lit(radius_km) * (_TOLERANCE_FACTOR / KM_PER_DEGREE)
    lon_delta = lat_delta / cos(radians(F.abs(lat) + lat_delta))
    first_row, first_column = get_bucket_indices(lat - lat_delta, lon - lon_delta, side)
    last_row, last_column = get_bucket_indices(lat + lat_delta, lon + lon_delta, side)
    exploded_points = points.withColumn("row", explode(sequence(first_row, last_row)))
    return exploded_points.withColumn(
        "column", explode(sequence(first_column, last_column))
    )


def as_points(sites: DataFrame) -> DataFrame:
    """Replace the sites' ``latitude`` and ``longitude`` with double-precision ``y`` and ``x``."""
    return sites.selectExpr(
        "* EXCEPT (latitude, longitude)",
        "double(latitude) AS y",
        "double(longitude) AS x",
    )


def _distance_to_target() -> Column:
    return distance_km(col("y"), col("x"), col("lat"), col("lon"))


def nearest_land_cells(
    sites: DataFrame, land: DataFrame, max_km: float = 10.0
) -> DataFrame:
    """Return the nearest ``land`` cell within ``max_km`` of each site, or nulls if there is none.

    Cells within a micrometre of the minimum distance tie; ties are broken by lowest latitude, then longitude.
    The grid spacing bounds the number of candidate cells per site.
    """
    side = 1.5 * max_km / KM_PER_DEGREE
    cells = land.select("lat", "lon", *get_bucket_indices(col("lat"), col("lon"), side))
    probes = explode_nearby_buckets(materialize(as_points(sites)), max_km, side)
    cell_in_radius = when(
        col("distance_km") <= max_km, struct("lat", "lon", "distance_km")
    )
    nearest = "array_min(filter(cells, cell -> cell.distance_km <= array_min(cells.distance_km) + 1e-9)) AS nearest"
    return (
        salted_join(probes, cells, ["row", "column"], "left")
        .withColumn("distance_km", _distance_to_target())
        .groupBy("site_id")
        .agg(collect_list(cell_in_radius).alias("cells"))
        .selectExpr("site_id", nearest)
        .select("site_id", "nearest.*")
    )


def _top_n_per_group(
    df: DataFrame, n: int, partition_by: list[str], order_by: list[str]
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``rank``. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def _z_order(row: Column, column: Column) -> Column:
    """Interleave the bits of two integers below 2**31. Parsing binary digits as base 4 inserts a zero between bits."""
    row_bits, column_bits = (
        conv(F.bin(index), 4, 10).cast("long") for index in (row, column)
    )
    return 2 * row_bits + column_bits


def _find_finest_dense_levels(sites: DataFrame, n: int, n_levels: int) -> DataFrame:
    """Return each position's finest ``level`` with ``n`` sites found in its bucket, defaulting to ``n_levels``.

    A bucket's sites are contiguous in Z-order, so each site only checks ``n - 1`` rows before and after it.
    Fewer rows are visible at partition boundaries, which can make the search radius larger than necessary.
    """
    z = _z_order(*get_bucket_indices(col("y"), col("x"), FINEST_SIDE_DEGREES))
    partitioned = sites.select("y", "x", z.alias("z")).repartitionByRange("z")
    partitioned = materialize(partitioned.withColumn("range", spark_partition_id()))
    z_window = Window.partitionBy("range").orderBy("z")
    spans = [
        lag("z", i).over(z_window).bitwiseXOR(lead("z", n - 1 - i).over(z_window))
        for i in range(n)
    ]
    level = expr(
        f"least(length(ltrim('0', conv(min(span), 10, 4))), {n_levels}) AS level"
    )
    return (
        partitioned.withColumn("span", array_min(array(*spans)))
        .groupBy("y", "x")
        .agg(level)
    )


def nearest_sites(sites: DataFrame, k: int = 3, max_km: float = 25.0) -> DataFrame:
    """Return each site's ``k`` nearest other sites within ``max_km``, breaking ties by site id.

    Comparing all sites within ``max_km`` would be quadratic in dense areas. Two exact optimisations avoid this:

    * Co-located sites share one search, and only their ``k + 1`` lowest ids are candidates.
    * If a position's bucket contains ``k + 1`` sites, the bucket's diagonal bounds the neighbour distance,
      so the search probes buckets of the smallest such size within that radius.

    Candidates are replicated only to the bucket levels probed in their area. An isolated site near a
    dense cluster probes a bucket containing the whole cluster, so the join is salted to handle the skew.
    """
    points = materialize(as_points(sites).select("site_id", "y", "x"))
    n_levels = max(
        math.ceil(math.log2(max_km / KM_PER_DEGREE / FINEST_SIDE_DEGREES)), 0
    )
    side = FINEST_SIDE_DEGREES * F.pow(2.0, "level")
    y = col("y")
    x = col("x")
    bucket_key = ["level", "row", "column"]
    targets = materialize(
        _top_n_per_group(points, k + 1, ["y", "x"], ["site_id"]).drop("rank")
    )
    radius_km = least(side * (math.sqrt(2) * KM_PER_DEGREE), lit(max_km))
    positions = materialize(
        _find_finest_dense_levels(targets, k + 1, n_levels).withColumn(
            "reach_km", radius_km
        )
    )
    probes = explode_nearby_buckets(positions, col("reach_km"), side)

    # An area is a bucket at the coarsest level.
    area_indices = [
        expr(f"shiftright({axis}, {n_levels} - level) AS {axis}")
        for axis in ("row", "column")
    ]
    levels_by_area = probes.groupBy(*area_indices).agg(
        collect_set("level").alias("levels")
    )
    bucketed_targets = targets.select(
        "*", *get_bucket_indices(y, x, FINEST_SIDE_DEGREES * 2**n_levels)
    )
    neighbours = (
        skew_aware_join(
            bucketed_targets, materialize(levels_by_area), ["row", "column"]
        )
        .withColumn("level", explode("levels"))
        .select(
            col("site_id").alias("neighbour_id"),
            y.alias("lat"),
            x.alias("lon"),
            "level",
            *get_bucket_indices(y, x, side),
        )
    )
    candidates = (
        salted_join(neighbours, force_shuffle_join(probes), bucket_key)
        .withColumn("distance_km", _distance_to_target())
        .filter("distance_km <= reach_km")
        .select("y", "x", "neighbour_id", "distance_km")
    )
    distance_order = ["distance_km", "neighbour_id"]
    nearest_by_position = _top_n_per_group(
        candidates, k + 1, ["y", "x"], distance_order
    ).drop("rank")
    site_pairs = salted_join(points, nearest_by_position, ["y", "x"]).filter(
        "neighbour_id != site_id"
    )
    return _top_n_per_group(site_pairs, k, ["site_id"], distance_order).selectExpr(
        "site_id", "rank AS neighbour_rank", "neighbour_id", "distance_km"
    )
