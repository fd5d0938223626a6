"""Connected components by randomised contraction.

In each iteration, every task finds the components of its local edges, each node is mapped to the best root found
by any task, and the edges are relabelled to connect roots. A root is the node with the minimum hash, reseeded in
every iteration, so the graph shrinks by a constant factor regardless of its diameter. No iteration requires all
edges of a node or component to be in the same task.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.execution import register_pickle_by_value
from feedwright.operators.lookup import lookup_join
from feedwright.scratch import SnapshotManager

register_pickle_by_value(__name__)

_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` that is connected to another, with its `component`, given (`node`, `other`) edges.

    Node ids are strings or integers. A component is identified by its smallest node id.
    """
    # Materialise the edges so that Spark's skew join can split high-degree nodes in the joins that follow.
    edge_snapshots = SnapshotManager()
    mapping_snapshots = SnapshotManager()
    edges = edge_snapshots.take(_deduplicate_links(edges))
    mappings = []
    while not edges.isEmpty():
        mapping = mapping_snapshots.take(_min_hash_roots(edges, seed=len(mappings)))
        mappings.append(mapping)
        partly_relabelled = edges.join(mapping, "node").selectExpr(
            "other AS node", "root AS other"
        )
        edges = edge_snapshots.supersede(
            _deduplicate_links(
                partly_relabelled.join(mapping, "node").selectExpr(
                    "root AS node", "other"
                )
            )
        )
    if not mappings:
        return edges.selectExpr("node", "other AS component")

    roots = mappings.pop()
    while mappings:
        final_roots = roots.selectExpr("node AS root", "root AS last_root")
        roots = (
            mappings.pop()
            .join(final_roots, "root", "left")
            .selectExpr("node", "coalesce(last_root, root) AS root")
        )
        roots = (
            mapping_snapshots.take(roots)
            if mappings
            else mapping_snapshots.supersede(roots)
        )
    component_ids = roots.groupBy("root").agg(F.min("node").alias("component"))
    return lookup_join(roots, component_ids, ["root"], by=["node"]).drop("root")


def _deduplicate_links(edges: DataFrame) -> DataFrame:
    canonical = edges.where("node != other").selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return canonical.distinct()


def _min_hash_roots(edges: DataFrame, seed: int) -> DataFrame:
    hashed = edges.selectExpr(
        "*",
        f"xxhash64(node, {seed}) AS node_lot",
        f"xxhash64(other, {seed}) AS other_lot",
    )
    node_type = edges.schema["node"].dataType.simpleString()
    candidate_roots = hashed.mapInArrow(
        _local_roots, f"node {node_type}, root {node_type}"
    )
    return candidate_roots.groupBy("node").agg(
        F.expr(f"min_by(root, xxhash64(root, {seed})) AS root")
    )


def _local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(
            edges["node"].chunks + edges["other"].chunks
        ).dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[endpoints.indices] = np.concatenate(
            [edges["node_lot"], edges["other_lot"]]
        )
        hash_order = np.argsort(hashes)
        nodes = endpoints.dictionary.take(hash_order)
        left, right = np.argsort(hash_order)[endpoints.indices].reshape(2, -1)
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes.take(_min_reachable_nodes(left, right, len(nodes))),
            }
        )


def _min_reachable_nodes(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node index reachable from each node. Nodes are indexed from 0."""
    root = np.arange(num_nodes)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    return root
