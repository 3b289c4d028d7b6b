"""Approximate k-nearest-neighbours (k-NN) classification of works.

A k-d tree partitions the feature space into cells of similar size. Each work is compared only with the
labelled works in the cells with the nearest centroids, so a neighbour in a farther cell can be missed.
The number of cells searched grows until recall on a sample reaches ``TARGET_RECALL``, measured against
a brute-force search. Probes (query points) are deduplicated by feature vector, so very common vectors
do not cause task skew.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colophon.operators.features import FEATURES
from colophon.operators.joins import lookup
from colophon.sources.workspace import materialize, materialize_with

POINTS_PER_CELL = 256
# Minimum number of cells searched per probe; increased as needed to reach the target recall.
CELLS_PER_PROBE = 8
TARGET_RECALL = 0.9
PROBES_PER_TASK = 2_000
# Sample size for building the k-d tree: points per cell, and an approximate overall cap.
_SAMPLE_PER_CELL = 128
_MAX_SAMPLE = 1_000_000
_DISTANCES_PER_STEP = 1_000_000
_RECALL_PROBES = 500

_log = logging.getLogger(__name__)

_POINT = list(FEATURES)
_POINT_DDL = ", ".join(f"{name} bigint" for name in FEATURES)
_FOUND_DDL = f"{_POINT_DDL}, cell bigint, distance array<double>, work_id array<string>, verdict array<boolean>"


@dataclass(frozen=True)
class _KdTree:
    """An array-backed k-d tree rooted at node 0. ``axes`` and ``positions`` hold each node's split axis and threshold.

    ``halves`` holds each node's children. The children of a leaf (cell) are the leaf itself and the last
    node, which is an empty sentinel.
    """

    axes: np.ndarray
    positions: np.ndarray
    halves: np.ndarray
    centres: np.ndarray

    def homes(self, coordinates: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        node_ids = np.zeros(len(coordinates), np.int64)
        row_indices = np.arange(len(coordinates))
        while (self.halves[node_ids, 0] != node_ids).any():
            node_ids = self.halves[
                node_ids,
                (
                    coordinates[row_indices, self.axes[node_ids]]
                    > self.positions[node_ids]
                )
                * 1,
            ]
        return node_ids[:, None]

    def nearest(self, coordinates: np.ndarray, count: int) -> np.ndarray:
        """Return up to ``count`` cells with the nearest centroids for each point, using beam search."""
        beam = np.zeros((len(coordinates), 1), np.int64)
        while (self.halves[beam, 0] != beam).any():
            beam = self.halves[beam].reshape(len(beam), -1)
            distances = np.abs(self.centres[beam] - coordinates[:, None]).sum(axis=2)
            beam = np.take_along_axis(
                beam, distances.argsort(axis=1, kind="stable")[:, : 2 * count], axis=1
            )
        return beam[:, :count]


def predict_knn(works: DataFrame, neighbors: int = 15) -> DataFrame:
    """Return the works without a ``verdict``, adding their ``neighbors`` count and ``model_proba``.

    ``model_proba`` is the fraction of research verdicts among the nearest labelled works by Manhattan
    distance over ln(1 + feature), with ties broken by lowest ``work_id``. ``works`` should be
    materialized. The result is empty if there are no labelled works.
    """
    rank = F.row_number().over(Window.partitionBy(*_POINT).orderBy("work_id"))
    labelled = works.where("verdict IS NOT NULL").select(
        *_POINT, "work_id", "verdict", rank.alias("rank")
    )
    # Among labelled works with identical features, only the first k can ever be neighbours.
    points, point_count = materialize_with(
        labelled.where(F.col("rank") <= neighbors).drop("rank"), F.count("*")
    )
    tree = _build_kd_tree(points, point_count, neighbors)

    def with_cell_ids(
        df: DataFrame, choose: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        output_schema = df.withColumn("cell", F.lit(0).cast("long")).schema
        return materialize(
            df.mapInPandas(partial(_assign_to_cells, choose), output_schema)
        )

    unlabelled = works.where("verdict IS NULL")
    probes = materialize(unlabelled.select(*_POINT).distinct())
    points = with_cell_ids(points, tree.homes)
    cell_count = _estimate_cells_for_recall(tree, probes, points, neighbors)
    cell_neighbors = _search(
        with_cell_ids(probes, partial(tree.nearest, count=cell_count)),
        points,
        neighbors,
    )

    candidates_sql = "flatten(collect_list(arrays_zip(distance, work_id, verdict)))"
    votes = cell_neighbors.groupBy(*_POINT).agg(
        F.expr(f"slice(sort_array({candidates_sql}), 1, {neighbors}).verdict AS votes")
    )
    predictions = votes.selectExpr(
        *_POINT,
        "size(votes) AS neighbors",
        "size(array_remove(votes, false)) / size(votes) AS model_proba",
    )
    return lookup(unlabelled, predictions, _POINT)


def _coordinates(pdf: pd.DataFrame) -> np.ndarray:
    return np.log1p(pdf[_POINT].to_numpy(np.float64))


def _build_kd_tree(points: DataFrame, point_count: int, neighbors: int) -> _KdTree:
    """Split a sample at medians until the expected cell size is small enough.

    Each split must leave at least ``neighbors`` points on both sides, enough for a full vote.
    """
    sample_fraction = min(
        1.0, _SAMPLE_PER_CELL / POINTS_PER_CELL, _MAX_SAMPLE / max(point_count, 1)
    )
    sampled_points = points.where(
        F.pmod(F.xxhash64("work_id"), F.lit(1 << 40)) < sample_fraction * (1 << 40)
    )
    sample = _coordinates(
        sampled_points.select(*_POINT).limit(2 * _MAX_SAMPLE).toArrow().to_pandas()
    )
    nodes = []

    def build_subtree(node_points: np.ndarray) -> int:
        node_id = len(nodes)
        centroid = node_points.sum(axis=0) / max(len(node_points), 1)
        nodes.append((0, np.inf, (node_id, -1), centroid))
        if len(node_points) > POINTS_PER_CELL * sample_fraction:
            for axis in np.argsort(-np.abs(node_points - centroid).mean(axis=0)):
                values, counts = np.unique(node_points[:, axis], return_counts=True)
                left_counts = np.cumsum(counts)
                split_index = np.abs(left_counts - len(node_points) / 2).argmin()
                if (
                    min(
                        left_counts[split_index],
                        len(node_points) - left_counts[split_index],
                    )
                    >= neighbors
                ):
                    left_mask = node_points[:, axis] <= values[split_index]
                    children = build_subtree(node_points[left_mask]), build_subtree(
                        node_points[~left_mask]
                    )
                    nodes[node_id] = (
                        axis,
                        (values[split_index] + values[split_index + 1]) / 2,
                        children,
                        centroid,
                    )
                    break
        return node_id

    build_subtree(sample)
    nodes.append((0, np.inf, (-1, -1), np.full(len(_POINT), np.inf)))
    return _KdTree(*map(np.array, zip(*nodes)))


def _estimate_cells_for_recall(
    tree: _KdTree, probes: DataFrame, points: DataFrame, neighbors: int
) -> int:
    """Estimate how many cells to search to reach ``TARGET_RECALL``, using a sample of the probes."""
    sample = (
        probes.orderBy(F.xxhash64(*_POINT)).limit(_RECALL_PROBES).toArrow().to_pandas()
    )
    if sample.empty:
        return CELLS_PER_PROBE
    coordinates = _coordinates(sample)
    output_schema = "probe bigint, distance double, work_id string, cell bigint"
    candidates = points.mapInPandas(
        partial(_nearest_in_frames, coordinates, neighbors), output_schema
    )
    rank = F.row_number().over(
        Window.partitionBy("probe").orderBy("distance", "work_id")
    )
    exact_neighbors = (
        candidates.withColumn("rank", rank)
        .where(F.col("rank") <= neighbors)
        .select("probe", "cell")
        .toArrow()
    )
    probe_indices, neighbor_cells = (
        column.to_numpy() for column in exact_neighbors.columns
    )

    count = CELLS_PER_PROBE
    # The loop terminates because searching all cells gives full recall.
    while len(neighbor_cells):
        recall = (
            (tree.nearest(coordinates, count)[probe_indices] == neighbor_cells[:, None])
            .any(axis=1)
            .mean()
        )
        _log.info(
            "Searching %d cells finds %.3f of the neighbours of %d probes",
            count,
            recall,
            len(sample),
        )
        if recall >= TARGET_RECALL:
            break
        count += math.ceil(count / 4)
    return count


def _nearest_in_frames(
    probes: np.ndarray, neighbors: int, frames: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield the nearest points to every ``probe`` within each pandas batch."""
    for pdf in (pdf.sort_values("work_id") for pdf in frames if len(pdf)):
        indices, distances = _top_k_nearest_batched(probes, pdf, neighbors)
        probe_indices = np.repeat(np.arange(len(probes)), indices.shape[1])
        yield pdf[["work_id", "cell"]].iloc[indices.ravel()].assign(
            probe=probe_indices, distance=distances.ravel()
        )


def _assign_to_cells(
    choose: Callable[[np.ndarray], np.ndarray], frames: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Emit each row once for every cell that ``choose`` assigns to it."""
    for pdf in frames:
        cells = choose(_coordinates(pdf))
        yield pdf.iloc[np.nonzero(cells >= 0)[0]].assign(cell=cells[cells >= 0])


def _search(probes: DataFrame, points: DataFrame, neighbors: int) -> DataFrame:
    """Find each probe's nearest points in its ``cell``. Cells with many probes are salted across tasks."""
    # There are fewer cells than sampled points, so the per-cell counts are small enough to broadcast.
    task_counts = F.broadcast(
        probes.groupBy("cell").agg(
            F.ceil(F.count("*") / PROBES_PER_TASK).alias("tasks")
        )
    )
    probes = probes.join(task_counts, "cell").withColumn(
        "task", F.pmod(F.xxhash64(*_POINT), "tasks")
    )
    points = points.join(task_counts, "cell").withColumn(
        "task", F.expr("explode(sequence(0L, tasks - 1))")
    )
    cogrouped = (
        probes.drop("tasks")
        .groupBy("cell", "task")
        .cogroup(points.drop("tasks").groupBy("cell", "task"))
    )
    return cogrouped.applyInPandas(
        lambda left, right: _find_neighbors(left, right, neighbors), _FOUND_DDL
    )


def _find_neighbors(
    probes: pd.DataFrame, points: pd.DataFrame, neighbors: int
) -> pd.DataFrame:
    if probes.empty or points.empty:
        return pd.DataFrame()
    points = points.sort_values("work_id")
    indices, distances = _top_k_nearest_batched(_coordinates(probes), points, neighbors)
    return probes[[*_POINT, "cell"]].assign(
        distance=list(distances),
        work_id=list(points["work_id"].to_numpy()[indices]),
        verdict=list(points["verdict"].to_numpy(bool)[indices]),
    )


def _top_k_nearest_batched(
    probes: np.ndarray, points: pd.DataFrame, neighbors: int
) -> tuple[np.ndarray, ...]:
    """Run ``_top_k_nearest`` on batches of probes to bound the size of the distance matrix."""
    axes = np.ascontiguousarray(_coordinates(points).T)
    keep = min(neighbors, len(points))
    batches = np.array_split(
        probes, 1 + len(probes) * len(points) // _DISTANCES_PER_STEP
    )
    return tuple(
        np.concatenate(parts)
        for parts in zip(*map(partial(_top_k_nearest, axes, keep), batches))
    )


def _top_k_nearest(
    axes: np.ndarray, keep: int, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each probe's ``keep`` nearest points, breaking ties by lowest index."""
    distances = np.zeros((len(probes), axes.shape[1]))
    for axis, values in enumerate(axes):
        distances += np.abs(probes[:, axis, None] - values)
    # Round so that floating-point summation order does not affect ties.
    distances = distances.round(10)
    kth_distance = np.partition(distances, keep - 1, axis=1)[:, keep - 1, None]
    is_closer = distances < kth_distance
    is_tied = distances == kth_distance
    top_k_mask = is_closer | (
        is_tied
        & (is_tied.cumsum(axis=1) <= keep - is_closer.sum(axis=1, keepdims=True))
    )
    return np.nonzero(top_k_mask)[1].reshape(-1, keep), distances[top_k_mask].reshape(
        -1, keep
    )
