"""Distributed connected components for graphs too large for a single task or machine."""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array

from leafline.llm.texts import mix64
from leafline.operators.components import smallest_connected
from leafline.operators.skew import skew_aware_join
from leafline.storage.scratch import materialize

# Number of Arrow batches of edges that a task contracts at a time.
BATCHES_PER_CONTRACTION = 100


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, seed: int = 0
) -> pa.RecordBatch:
    """Map each ``node`` in the edge list to its component's ``root``, the node with the smallest seeded hash."""
    endpoints = np.concatenate([src, dst])
    _, first_idx, inverse_idx = np.unique(
        mix64(endpoints + seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_idx]
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes[smallest_connected(len(nodes), *np.split(inverse_idx, 2))],
        }
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(batches, BATCHES_PER_CONTRACTION)):
        edges = pa.Table.from_batches(chunk)
        yield find_component_roots(edges["a"].to_numpy(), edges["b"].to_numpy(), seed)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized table mapping each ``node`` in the edges (``a``, ``b``) to its ``component``'s root node.

    Edges are range-partitioned in both directions, which co-locates a node with its neighbours while splitting
    high-degree nodes across tasks. Each task contracts its local subgraph. Nodes assigned multiple roots link
    those roots, forming the next, smaller graph. Roots are chosen at random, so the iteration count is logarithmic
    in the size of the largest component, even for a chain. ``edges`` should already be materialized.
    """
    mappings = []
    for seed in itertools.count():
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        # Sort so that a retried task sees the same batches and therefore chooses the same roots.
        partitioned_edges = symmetric_edges.repartitionByRange(
            "a", "b"
        ).sortWithinPartitions("a", "b")
        local_roots = partitioned_edges.mapInArrow(
            partial(_contract_edges, seed=seed), "node BIGINT, root BIGINT"
        )
        roots = materialize(
            local_roots.groupBy("node").agg(
                sort_array(collect_set("root")).alias("roots")
            )
        )
        mappings.append(roots.selectExpr("node", "roots[0] AS component"))
        multi_root_nodes = roots.filter("size(roots) > 1")
        if multi_root_nodes.isEmpty():
            break
        edges = multi_root_nodes.selectExpr(
            "roots[0] AS a", "explode(array_remove(roots, roots[0])) AS b"
        ).distinct()

    components = mappings.pop()
    for mapping in reversed(mappings):
        merged = skew_aware_join(
            mapping, components.toDF("component", "merged"), ["component"], "left"
        )
        components = materialize(
            merged.selectExpr("node", "coalesce(merged, component) AS component")
        )
    return components
