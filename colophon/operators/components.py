"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration reseeds the hash and merges every node into the lowest-hash node in its neighbourhood.
This removes a constant fraction of the nodes, so even a long chain converges in O(log n) iterations.
Before each iteration, every task contracts its own edges with a local union-find, which eliminates
most iterations.
"""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.operators.joins import find_hot_keys, lookup
from colophon.sources.workspace import materialize, store_as_table

# Number of Arrow batches a task holds in memory at once (two million edges by default).
_BATCHES_PER_CHUNK = 200


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``source`` and ``target``, as ``node``, to a ``component`` identified by one of its members.

    The graph is contracted until no edges remain, using the same algorithm regardless of graph size.
    """
    edges = input_edges.select("source", "target")
    contractions = []
    for seed in count():
        edges, edge_count = store_as_table(
            _contract_locally(edges.filter("source != target"), seed)
        )
        if not edge_count:
            break
        symmetric_edges = edges.union(edges.select("target", "source"))
        hot_keys = find_hot_keys(symmetric_edges, ["source"], edge_count)
        candidates = (
            f"named_struct('rank', xxhash64({seed}, {endpoint}), 'node', {endpoint})"
            for endpoint in ("source", "target")
        )
        representatives = materialize(
            symmetric_edges.groupBy("source").agg(
                F.expr(f"min(least({', '.join(candidates)})).node AS head")
            )
        )
        contractions.append((representatives, hot_keys))
        # Replace the source with its representative and reverse the edge; two passes relabel both endpoints.
        for _ in range(2):
            edges = lookup(edges, representatives, ["source"], hot=hot_keys).selectExpr(
                "target AS source", "head AS target"
            )
        edges = edges.distinct()

    components = edges.toDF("node", "component")
    for representatives, hot_keys in reversed(contractions):
        # A node can only represent itself and its neighbours, so only high-degree nodes can be hot keys here.
        members = representatives.toDF("node", "source")
        components = lookup(
            members,
            components.toDF("source", "component"),
            ["source"],
            "left",
            hot_keys,
        )
        components = components.selectExpr(
            "node", "coalesce(component, source) AS component"
        )
    return components


def _contract_locally(edges: DataFrame, seed: int) -> DataFrame:
    """Contract edges within each partition, preserving connectivity without increasing the edge count."""
    ranked = edges.selectExpr(
        "*",
        *(
            f"xxhash64({seed}, {endpoint}) AS {endpoint}_rank"
            for endpoint in ("source", "target")
        ),
    )
    return ranked.mapInArrow(_link_to_min_node, edges.schema.toNullable())


def _link_to_min_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each chunk of edges, link every node directly to the lowest-ranked node in its component."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints, ranks = (
            pa.concat_arrays(
                [
                    batch[endpoint + suffix]
                    for endpoint in ("source", "target")
                    for batch in chunk
                ]
            )
            for suffix in ("", "_rank")
        )
        # Assign indices in rank order, so the lowest index in a component also has the lowest rank.
        rank_order = np.argsort(ranks.to_numpy())
        nodes = endpoints.take(rank_order).dictionary_encode()
        node_indices = np.empty(len(endpoints), np.int64)
        node_indices[rank_order] = nodes.indices.to_numpy()

        roots = _union_find(node_indices.reshape(2, -1), len(nodes.dictionary))
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {
                "source": nodes.dictionary.take(non_roots),
                "target": nodes.dictionary.take(roots[non_roots]),
            }
        )


def _union_find(edges: np.ndarray, size: int) -> np.ndarray:
    """Map each node index below ``size`` to the lowest index in its component, using a vectorised union-find."""
    parents = np.arange(size)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parents
