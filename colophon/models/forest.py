"""Ensembles of decision trees that are supplied as a table of nodes."""

import json
import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions.expressions import let, evaluate_once
from colophon.models.adapters import Model
from colophon.operators.features import FEATURES

log = logging.getLogger(__name__)

# The nodes travel with every task, at about 100 bytes each.
MAX_NODES = 250_000
_NODES_TYPE = "array<struct<feature: int, threshold: double, left: int, right: int, proba: double>>"


class Node(NamedTuple):
    """A leaf has only ``proba`` and an inner node all the rest. Features and children are positions."""

    feature: int | None
    threshold: float | None
    left: int | None
    right: int | None
    proba: float | None


@dataclass(frozen=True)
class ForestModel(Model):
    """The mean leaf probability of several trees.

    The nodes are one constant array that each row walks natively, so the plan is as small for a
    thousand trees as for one.
    """

    nodes: tuple[Node, ...]
    roots: tuple[int, ...]
    depth: int

    @classmethod
    def from_table(cls, table: DataFrame) -> "ForestModel":
        """Read rows of ``node_id, is_root, feature, threshold, left_id, right_id, leaf_proba``.

        A node with a probability is a leaf. At any other, a work goes left if the named feature is at
        most the threshold, and otherwise right. Where an unknown feature or child ends its path, that
        tree is left out of the work's mean, which is null if no tree is left.
        """
        rows = table.take(MAX_NODES + 1)
        if len(rows) > MAX_NODES:
            raise ValueError(
                f"A forest can have at most {MAX_NODES} nodes; supply a larger one as an estimator"
            )
        rows.sort(key=lambda row: row.node_id)
        place = {row.node_id: position for position, row in enumerate(rows)}.get
        feature = {name: position for position, name in enumerate(FEATURES)}.get
        nodes = tuple(
            (
                Node(
                    feature(row.feature),
                    row.threshold,
                    place(row.left_id),
                    place(row.right_id),
                    None,
                )
                if row.leaf_proba is None
                else Node(None, None, None, None, row.leaf_proba)
            )
            for row in rows
        )
        roots = tuple(place(row.node_id) for row in rows if row.is_root)
        if not roots:
            raise ValueError("The forest has no tree")
        if incomplete := sum(
            node.proba is None and None in node[:-1] for node in nodes
        ):
            log.warning(
                "%d of the forest's %d nodes are incomplete", incomplete, len(nodes)
            )
        return cls(nodes, roots, _max_tree_depth(nodes, roots))

    def score(self, works: DataFrame) -> DataFrame:
        # The optimiser folds this into one literal; ``lit`` would build an expression per value.
        nodes = F.from_json(
            F.lit(json.dumps([node._asdict() for node in self.nodes])), _NODES_TYPE
        )
        inputs = F.struct(
            nodes.alias("nodes"),
            F.array(*FEATURES).cast("array<double>").alias("features"),
        )
        return works.withColumn(
            "model_proba",
            evaluate_once(let(let(inputs, self._leaf_probas), _array_mean)),
        )

    def _leaf_probas(self, inputs: Column) -> Column:
        nodes = inputs["nodes"]
        features = inputs["features"]

        def descend(at: Column, _: Column) -> Column:
            node = nodes[at]
            goes_left = features[node["feature"]] <= node["threshold"]
            return (
                F.when(node["feature"].isNull(), at)
                .when(goes_left, node["left"])
                .otherwise(node["right"])
            )

        roots = F.from_json(F.lit(json.dumps(self.roots)), "array<int>")
        steps = F.array_repeat(F.lit(0), self.depth)
        return F.array_compact(
            F.transform(
                roots, lambda root: nodes[F.aggregate(steps, root, descend)]["proba"]
            )
        )


def _array_mean(values: Column) -> Column:
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda total, value: total + value),
        F.size(values),
    )


def _max_tree_depth(nodes: tuple[Node, ...], roots: tuple[int, ...]) -> int:
    level = set(roots)
    for depth in range(len(nodes)):
        level = {
            child for at in level for child in (nodes[at].left, nodes[at].right)
        } - {None}
        if not level:
            return depth
    raise ValueError("The nodes form a cycle, not trees")
