"""Compute connected components by iterative graph contraction.

Label propagation needs as many iterations as the graph's diameter, which is large for road networks and traffic jams.
Instead, each pass splits the edges into blocks, contracts the connected nodes within each block into a partial
component (``piece``), and connects partial components that share a node. The next pass runs on that much smaller graph.

The first pass partitions by a caller-supplied locality key. Later passes colocate each node's edges and label each
partial component with a pseudo-random member, which removes a constant fraction of the nodes regardless of the graph's
topology (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamhouse.operators.joins import lookup
from jamhouse.session import checkpoint, written

LINKS_PER_BLOCK = 1_000_000
_PARTIAL_COMPONENTS_SCHEMA = "node long, piece long"


def connected_components(
    edges: DataFrame, near: Column, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Label each ``node`` in the undirected ``edges`` (``a``, ``b``) with a representative node of its ``component``.

    ``near`` is a locality key: edges that sort close together should be close in the graph. It only affects performance.
    """
    blocks = edges.select("a", "b", near.alias("near")).repartitionByRange(
        "near", "a", "b"
    )
    blocks = blocks.sortWithinPartitions("near").select("a", "b")
    labels_by_pass = []
    for seed in count():
        merge = partial(_merge_blocks, size=links_per_block, seed=seed)
        partial_components = checkpoint(
            blocks.mapInPandas(merge, _PARTIAL_COMPONENTS_SCHEMA)
        )
        labels = partial_components.groupBy("node").agg(
            F.min("piece").alias("component"), F.max("piece").alias("other")
        )
        labels_by_pass.append(labels.drop("other"))
        # A node has at most one row per block, so even high-degree nodes don't skew this join.
        overlaps = partial_components.join(
            labels.where("component != other"), "node"
        ).where("piece != component")
        symmetric_edges = written(
            overlaps.selectExpr(
                "stack(2, piece, component, component, piece) AS (a, b)"
            ).distinct()
        )
        n_edges = symmetric_edges.count()
        if n_edges == 0:
            break
        if n_edges <= links_per_block:
            # The remaining edges fit in one block, so no nodes span blocks and its components are final.
            labels_by_pass.append(
                written(
                    symmetric_edges.coalesce(1)
                    .mapInPandas(merge, _PARTIAL_COMPONENTS_SCHEMA)
                    .toDF("node", "component")
                )
            )
            break
        blocks = symmetric_edges.repartitionByRange(
            math.ceil(n_edges / links_per_block), "a", "b"
        )
        blocks = blocks.sortWithinPartitions("a")

    labels = labels_by_pass.pop()
    for fine_labels in reversed(labels_by_pass):
        coarse_labels = labels.selectExpr("node AS component", "component AS merged")
        joined = lookup(fine_labels, coarse_labels, "component", "left", by="node")
        labels = written(
            joined.selectExpr("node", "coalesce(merged, component) AS component")
        )
    return labels


def _merge_blocks(
    batches: Iterator[pd.DataFrame], size: int, seed: int
) -> Iterator[pd.DataFrame]:
    """Yield the components of each block of about ``size`` edges, keeping memory bounded for any partition size."""
    block = []
    for batch in batches:
        block.append(batch)
        if sum(map(len, block)) >= size:
            yield _pieces(pd.concat(block), seed)
            block = []
    if block:
        yield _pieces(pd.concat(block), seed)


def _pieces(edges: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Find components with union-find: attach each edge's higher root to the lower and compress paths until converged."""
    nodes, endpoints = np.unique(edges.to_numpy().T, return_inverse=True)
    permutation = np.argsort(
        pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
    )
    nodes = nodes[permutation]
    endpoints = np.argsort(permutation)[endpoints].reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pd.DataFrame({"node": nodes, "piece": nodes[parent]})
