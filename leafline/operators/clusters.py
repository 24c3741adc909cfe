"""Single-linkage clustering of sites without comparing every pair of nearby sites.

Sites are assigned to spatial buckets small enough that all sites in a bucket are linked. The graph's
nodes are then buckets rather than sites, so it is enough to check whether two nearby buckets have *any* link.
"""

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, exists, expr, greatest, row_number, xxhash64

from leafline.functions.geometry import EARTH_RADIUS_KM, KM_PER_DEGREE, distance_km
from leafline.operators.components import connected_components
from leafline.operators.neighbours import (
    as_points,
    get_bucket_indices,
    explode_nearby_buckets,
)
from leafline.operators.reuse import prevent_filter_pushdown
from leafline.operators.skew import skew_aware_join
from leafline.storage.scratch import materialize

# Maximum points sampled per bounding box. Boxes with more points are split until the result is exact.
MAX_SAMPLE_POINTS = 16

# Each split divides a box into 2**SPLIT_BITS parts along both axes.
SPLIT_BITS = 2


def _bucket_id(row: str = "row", column: str = "column", bits_coarser: int = 0) -> str:
    """Return a SQL expression for the numeric id of a bucket, or of the coarser bucket that contains it."""
    return f"shiftleft(shiftright({row}, {bits_coarser}), 32) + shiftright({column}, {bits_coarser})"


def _build_bounding_boxes(points: DataFrame, bucket_size: float) -> DataFrame:
    """Return one bounding box per bucket, with its ``id``, point count, bounds and sample points (``witnesses``)."""
    bucketed = points.select(
        "y", "x", *get_bucket_indices(col("y"), col("x"), bucket_size)
    )
    bounds = bucketed.groupBy("row", "column").agg(
        expr("count(*) AS n"),
        expr("min(y) AS south"),
        expr("max(y) AS north"),
        expr("min(x) AS west"),
        expr("max(x) AS east"),
    )
    sample_rank = row_number().over(
        Window.partitionBy("row", "column").orderBy(xxhash64("y", "x"))
    )
    samples = (
        bucketed.withColumn("draw", sample_rank)
        .filter(col("draw") <= MAX_SAMPLE_POINTS)
        .groupBy("row", "column")
        .agg(expr("collect_list(struct(y, x)) AS witnesses"))
    )
    return bounds.join(samples, ["row", "column"]).selectExpr(
        "*", f"{_bucket_id()} AS id"
    )


def _alias_box_columns(prefix: str) -> list[str]:
    """Return expressions that prefix the bounding box columns for one side of a pair."""
    return [
        f"{name} AS {prefix}_{name}"
        for name in ("id", "n", "south", "north", "west", "east", "witnesses")
    ]


def _filter_candidate_pairs(pairs: DataFrame, link_km: float) -> DataFrame:
    """Keep the box pairs (``one``, ``two``) that are ``linked`` by their sample points or cannot yet be ruled out."""

    def is_within_link_distance(p: Column, q: Column) -> Column:
        return distance_km(p["y"], p["x"], q["y"], q["x"]) <= link_km

    is_linked = exists(
        "one_witnesses",
        lambda p: exists("two_witnesses", lambda q: is_within_link_distance(p, q)),
    )
    lower_bound_km = expr(
        f"""
        {2 * EARTH_RADIUS_KM} * asin(sqrt(
            pow(sin(radians(greatest(one_south - two_north, two_south - one_north, 0)) / 2), 2)
            + pow(sin(radians(greatest(one_west - two_east, two_west - one_east, 0)) / 2), 2)
              * cos(radians(greatest(-one_south, one_north))) * cos(radians(greatest(-two_south, two_north)))))"""
    )
    is_unresolved = (greatest("one_n", "two_n") > MAX_SAMPLE_POINTS) & (
        lower_bound_km <= link_km + 1e-9
    )
    candidates = prevent_filter_pushdown(
        pairs.withColumn("linked", is_linked), ["linked"]
    ).filter(col("linked") | is_unresolved)
    return candidates.select("a", "b", "linked", "one_id", "two_id")


def _find_linked_buckets(
    points: DataFrame, bucket_size: float, link_km: float
) -> DataFrame:
    """Return the bucket pairs (``a``, ``b``) where a point in one is within ``link_km`` of a point in the other.

    Sample points confirm most links and bounding boxes rule out most other pairs. Unresolved pairs are
    split into pairs of child boxes until the boxes are small enough for their samples to include every point.
    """
    boxes = _build_bounding_boxes(points, bucket_size)
    # All points in a bucket are within link_km / 2 of its bounding box's centre.
    centres = boxes.selectExpr(
        *_alias_box_columns("one"), "(south + north) / 2 AS y", "(west + east) / 2 AS x"
    )
    pairs = (
        explode_nearby_buckets(centres, 1.5 * link_km, bucket_size)
        .join(
            boxes.selectExpr(*_alias_box_columns("two"), "row", "column"),
            ["row", "column"],
        )
        .selectExpr("*", "one_id AS a", "two_id AS b")
        .filter("a < b")
    )
    links = []
    for n_splits in itertools.count(1):
        candidates = materialize(_filter_candidate_pairs(pairs, link_km))
        links.append(candidates.filter("linked").select("a", "b").distinct())
        if candidates.filter("NOT linked").isEmpty():
            return reduce(DataFrame.union, links)
        child_boxes = _build_bounding_boxes(
            points, bucket_size / 2 ** (SPLIT_BITS * n_splits)
        )
        pairs = candidates.join(links[-1], ["a", "b"], "left_anti")
        for prefix in ("one", "two"):
            aliased_boxes = child_boxes.selectExpr(
                f"{_bucket_id(bits_coarser=SPLIT_BITS)} AS whole",
                *_alias_box_columns(prefix),
            )
            pairs = (
                pairs.withColumnRenamed(f"{prefix}_id", "whole")
                .join(aliased_boxes, "whole")
                .drop("whole")
            )


def _region_id(node: str, step: int) -> Column:
    """Return the node's region id. Regions start at 256 buckets per side and widen by a factor of 8 each step."""
    return expr(
        _bucket_id(
            f"shiftright({node}, 32)", f"{node} % {2**32}", min(8 + 3 * step, 32)
        )
    )


def site_clusters(sites: DataFrame, link_km: float = 1.0) -> DataFrame:
    """Cluster sites by single linkage with a distance threshold of ``link_km``.

    Returns each site with its cluster's id (the smallest site id), site count and observation count.
    """
    bucket_size = 0.999 * link_km / (math.sqrt(2) * KM_PER_DEGREE)
    points = as_points(sites).select(
        "*", *get_bucket_indices(col("y"), col("x"), bucket_size)
    )
    points = materialize(
        points.selectExpr(
            "site_id", "n_observations", "y", "x", f"{_bucket_id()} AS node"
        )
    )
    edges = _find_linked_buckets(
        points.select("y", "x").distinct(), bucket_size, link_km
    )
    components = materialize(connected_components(edges, _region_id))
    members = skew_aware_join(points, components, ["node"], "left").selectExpr(
        "site_id", "n_observations AS n", "coalesce(component, node) AS component"
    )
    members = materialize(members)
    clusters = members.groupBy("component").agg(
        expr("min(site_id) AS cluster_id"),
        expr("count(*) AS n_sites"),
        expr("sum(n) AS n_observations"),
    )
    return skew_aware_join(members, materialize(clusters), ["component"]).select(
        "site_id", "cluster_id", "n_sites", "n_observations"
    )
