"""Connected components of spatial graphs whose edges join nearby nodes."""

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from leafline.operators.skew import skew_aware_join
from leafline.storage.scratch import materialize


def smallest_connected(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with the smallest node in their component, given edges (``src``, ``dst``)."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        src, dst = root[src], root[dst]
        src, dst = src[src != dst], dst[src != dst]
    return root


def _label_region(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    return pa.table(
        {
            "node": nodes,
            "root": nodes[smallest_connected(len(nodes), *np.split(endpoints, 2))],
        }
    )


def connected_components(
    edges: DataFrame, region_fn: Callable[[str, int], Column]
) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``, the smallest node connected to it.

    ``region_fn(column, step)`` partitions the map into regions that grow with ``step`` until one covers it.
    Each region's edges are resolved in one task, regardless of path length. Only components that cross
    a boundary continue to the next step, as edges between their roots, so larger regions process only the
    links between smaller ones. The number of steps is logarithmic in the map's width.
    """
    components = None
    for step in itertools.count():
        edges_by_region = edges.select(
            "a", "b", region_fn("a", step).alias("region")
        ).groupBy("region")
        labelled = materialize(
            edges_by_region.applyInArrow(_label_region, "node BIGINT, root BIGINT")
        )
        roots = labelled.groupBy("node").agg(
            F.min("root").alias("a"), collect_set("root").alias("roots")
        )
        if components is None:
            components = roots.selectExpr("node", "a AS component")
        else:
            new_roots = roots.selectExpr("node AS component", "a")
            merged = skew_aware_join(
                materialize(components), new_roots, ["component"], "left"
            )
            components = merged.selectExpr(
                "node", "coalesce(a, component) AS component"
            )
        edges = roots.selectExpr("a", "explode(array_remove(roots, a)) AS b").distinct()
        if edges.isEmpty():
            return components
