"""Connected components, with per-partition graph contraction before any joins."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from runledger.llm.tasks import Batches, map_batches
from runledger.operators.graphs import connected_components
from runledger.session import get_block_rows
from runledger.sources.scratch import materialize

# Maximum number of edge blocks contracted by a single task.
BLOCKS_PER_TASK = 64


def components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the graph with edges ``(node, other)``.

    The lowest node of each component is omitted. Each task contracts a bounded partition of the
    edges into star graphs, and iterative joins then merge the stars across partitions.
    """
    edges = materialize(edges, "links")
    n_tasks = math.ceil(
        edges.count() / (BLOCKS_PER_TASK * get_block_rows(edges.sparkSession))
    )
    stars = map_batches(
        edges.repartition(max(n_tasks, 1)),
        _emit_star_edges,
        "node BIGINT, other BIGINT",
    )
    stars = materialize(stars, "stars")
    return (
        connected_components(stars) if n_tasks > 1 else stars.toDF("node", "component")
    )


def _emit_star_edges(batches: Batches) -> Batches:
    edges = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if not edges:
        return
    nodes, edges = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    is_leaf = root != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_leaf], "other": nodes[root[is_leaf]]})
