"""Graph algorithms over an edge DataFrame with ``source`` and ``target`` columns.

Each iteration is materialized to shared storage to truncate lineage, so plans stay small and an
executor failure only affects the current iteration. High-degree nodes are pre-aggregated or salted.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.operators.joins import find_hot_keys
from colophon.sources.workspace import cached, materialize_with, store_as_table

_ROWS_PER_PARTITION = 500_000


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute ``in_links``, ``out_links`` and the PageRank ``score`` for each ``node``. Scores sum to 1.

    Edges must be distinct, with both endpoints in ``nodes``. A dangling node's score is redistributed
    to all nodes. Outgoing edges are collected into one adjacency list per node, which suits edges that
    come from an array in a single record. Incoming edges are unbounded, so they are only summed.
    """
    endpoints = edges.selectExpr(
        "inline(array(struct(source AS node, target), struct(target AS node, NULL AS target)))"
    )
    adjacency = endpoints.groupBy("node").agg(
        F.expr("count_if(target IS NULL) AS in_links"),
        F.expr("collect_list(target) AS targets"),
    )
    graph = nodes.join(adjacency, "node", "left").selectExpr(
        "node",
        "coalesce(in_links, 0) AS in_links",
        "bigint(coalesce(array_size(targets), 0)) AS out_links",
        "targets",
    )
    graph, node_count = materialize_with(graph, F.count("*"))

    def with_scores(
        rows: DataFrame, inflow: DataFrame, total_inflow: float | None
    ) -> DataFrame:
        # Distribute the remaining rank mass (teleportation and dangling nodes) uniformly.
        base_score = (1 - (total_inflow or 0.0)) / max(node_count, 1)
        return rows.join(inflow, "node", "left").withColumn(
            "score", F.expr("coalesce(inflow, 0D)") + base_score
        )

    inflow_state = graph.selectExpr("node", "0D AS inflow").limit(0), 0.0
    with _cache_by_keys(
        graph.filter("out_links > 0"), node_count, "node"
    ) as source_nodes:
        for _ in range(iterations):
            contributions = with_scores(source_nodes, *inflow_state).selectExpr(
                "explode(targets) AS node", "score / out_links AS share"
            )
            inflow = contributions.groupBy("node").agg(
                (damping * F.sum("share")).alias("inflow")
            )
            inflow_state = materialize_with(inflow, F.sum("inflow"))
    return with_scores(graph, *inflow_state).select(
        "node", "in_links", "out_links", "score"
    )


def nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the ``nearest`` target and its ``distance`` for each ``node`` that can reach one of ``targets``.

    Ties go to the smallest target ID. Runs a multi-source breadth-first search over reversed edges:
    each iteration expands the previous frontier and materializes only the unvisited nodes.
    """
    edges, edge_count = materialize_with(edges, F.count("*"))
    hot_keys = find_hot_keys(edges, ["target"], edge_count)
    frontier, frontier_size = materialize_with(
        targets.selectExpr("node", "0 AS distance", "node AS nearest"), F.count("*")
    )
    visited = frontier
    with _cache_by_keys(
        hot_keys.spread(edges, "salt"), edge_count, "target", "salt"
    ) as incoming_edges:
        while frontier_size:
            frontier_edges = incoming_edges.join(
                hot_keys.copy(frontier.withColumnRenamed("node", "target"), "salt"),
                ["target", "salt"],
            )
            candidates = frontier_edges.groupBy(F.col("source").alias("node")).agg(
                F.expr("min(distance) + 1 AS distance"),
                F.expr("min(nearest) AS nearest"),
            )
            frontier, frontier_size = store_as_table(
                candidates.join(visited, "node", "left_anti")
            )
            visited = visited.union(frontier)
    return visited


def _cache_by_keys(
    rows: DataFrame, row_count: int, *keys: str
) -> AbstractContextManager[DataFrame]:
    """Cache the rows partitioned and sorted by join key, to avoid a shuffle and sort on every iteration."""
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        row_count // _ROWS_PER_PARTITION,
    )
    return cached(rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys))
