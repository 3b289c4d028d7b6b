"""Merkle manifests: a root digest that commits to a whole corpus, and an inclusion proof for each document.

Each source has a Merkle tree with its documents as leaves. The roots of these trees (subroots) are the
leaves of a top-level tree. Only every ``stride``-th level is stored. Each stored row is a *tile*: the nodes
of one level that share an ancestor at the next stored level. To extract proofs, a task recomputes the levels
above a tile's nodes, emits their siblings and drops the levels. Paths are propagated down from the root
tile by tile, so every join is one-to-one and no task sees more than a few tiles of a source.

Digests are SHA-256 in lowercase hex, and a parent is the digest of its children's concatenated hex strings.
All steps use native Spark expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from colophon.functions.expressions import quote_identifier, evaluate_once
from colophon.llm.frames import document_id
from colophon.llm.ranking import with_group_positions
from colophon.llm.scratch import ScratchStore, temporary_scratch
from colophon.operators.joins import lookup
from colophon.sources.files import escape_glob

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_TILE_SCHEMA = (
    "tree string, tile long, size long, nodes array<string>, names array<string>"
)
_SUMMARY_SCHEMA = "root string, arity int, stride int, fields array<string>, source_levels int, top_levels int"
_PROOF_SCHEMA = "array<struct<left: array<string>, right: array<string>>>"
_MAX_TILE_NODES = 4_096


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: every ``arity`` consecutive nodes share a parent, and every ``stride``-th level is stored."""

    arity: int = 3
    stride: int = 4

    def __post_init__(self):
        if self.arity < 2 or self.stride < 1 or self.tile_nodes > _MAX_TILE_NODES:
            raise ValueError(
                f"A node needs at least two children, and a tile from 2 to {_MAX_TILE_NODES} nodes"
            )

    @property
    def tile_nodes(self) -> int:
        return self.arity**self.stride

    def levels(self) -> Column:
        """Compute all levels of a tile, from its stored ``nodes`` up to its root.

        A single node is still hashed if the level's ``size`` shows that the level has other tiles.
        """

        def hash_parents(nodes: Column) -> Column:
            starts = F.sequence(F.lit(1), F.size(nodes), F.lit(self.arity))
            return F.transform(
                starts, lambda start: _digest(F.slice(nodes, start, self.arity))
            )

        def append_level(levels: Column, _: Column) -> Column:
            nodes = F.element_at(levels, -1)
            is_root = (F.size(nodes) == 1) & (F.col("size") <= self.tile_nodes)
            return F.when(is_root, levels).otherwise(
                F.array_append(levels, hash_parents(nodes))
            )

        initial_levels = F.array("nodes").cast("array<array<string>>")
        return F.aggregate(
            F.array_repeat(F.lit(0), self.stride), initial_levels, append_level
        )

    def siblings(self, levels: Column, position: Column) -> Column:
        """Return the proof steps from the node at ``position`` in a tile up to the tile's root."""

        def build_proof_step(nodes: Column, height: Column) -> Column:
            index = F.floor(position / F.pow(F.lit(self.arity), height)).cast("int")
            n_left = index % self.arity
            left = F.slice(nodes, index - n_left + 1, n_left)
            right = F.slice(nodes, index + 2, self.arity - n_left - 1)
            return F.struct(left.alias("left"), right.alias("right"))

        return F.transform(F.slice(levels, 1, F.size(levels) - 1), build_proof_step)


@dataclass(frozen=True)
class Forest:
    """The stored levels of Merkle trees of any size, leaves first. A tree ends at the level where it has one tile."""

    levels: Sequence[DataFrame]
    shape: TreeShape

    @classmethod
    def write(cls, leaves: DataFrame, directory: str, shape: TreeShape) -> "Forest":
        """Build and write trees from leaf rows with ``tree``, tree ``size``, ``position``, ``digest`` and ``name``."""
        nodes, tile_size = leaves, shape.tile_nodes
        for level in count():
            members = F.sort_array(
                F.collect_list(F.struct("position", "digest", "name"))
            ).alias("members")
            tiles = nodes.groupBy(
                "tree", F.expr(f"position div {tile_size} AS tile"), "size"
            ).agg(members)
            tiles = tiles.selectExpr(
                "tree",
                "tile",
                "size",
                "members.digest AS nodes",
                "members.name AS names",
            )
            observation = Observation()
            tiles.observe(
                observation, F.count_if(F.col("size") > tile_size).alias("open")
            ).write.parquet(f"{directory}/{level}")
            forest = cls.read(leaves.sparkSession, directory, level + 1, shape)
            if not observation.get["open"]:
                return forest
            nodes = forest._with_tops(
                forest.levels[-1].filter(F.col("size") > tile_size)
            ).selectExpr(
                "tree",
                f"(size + {tile_size - 1}) div {tile_size} AS size",
                "tile AS position",
                "digest",
                "string(NULL) AS name",
            )

    @classmethod
    def read(
        cls, spark: SparkSession, directory: str, n_levels: int, shape: TreeShape
    ) -> "Forest":
        return cls(
            [
                spark.read.schema(_TILE_SCHEMA).parquet(f"{escape_glob(directory)}/{n}")
                for n in range(n_levels)
            ],
            shape,
        )

    def leaves(self) -> DataFrame:
        """Return the ``tree``, ``tile``, ``place`` (index within the tile), ``digest`` and ``name`` of every leaf."""
        exploded = self.levels[0].selectExpr(
            "tree", "tile", "posexplode(arrays_zip(nodes, names)) AS (place, leaf)"
        )
        return exploded.selectExpr(
            "tree", "tile", "place", "leaf.nodes AS digest", "leaf.names AS name"
        )

    def tops(self) -> DataFrame:
        """Return the root ``digest`` of each ``tree``."""
        root_tiles = (
            tiles.filter(F.col("size") <= self.shape.tile_nodes)
            for tiles in self.levels
        )
        return self._with_tops(reduce(DataFrame.union, root_tiles)).select(
            "tree", "digest"
        )

    def leaf_tiles(self, root_paths: DataFrame) -> DataFrame:
        """Return each leaf tile with its recomputed ``levels``, tree root (``top``) and the proof ``path`` above it.

        ``root_paths`` has one row per ``tree``, with its root (``top``) and the proof ``path`` above that root.
        """
        child_paths = None
        for tiles in reversed(self.levels):
            tile_paths = (
                tiles.filter(F.col("size") <= self.shape.tile_nodes)
                .select("tree", "tile")
                .join(root_paths, "tree")
            )
            tile_paths = (
                tile_paths
                if child_paths is None
                else tile_paths.unionByName(child_paths)
            )
            expanded = tiles.join(tile_paths, ["tree", "tile"]).withColumn(
                "levels", evaluate_once(self.shape.levels())
            )
            node_paths = self.descend(
                expanded.select("*", F.posexplode("nodes").alias("place", "digest"))
            )
            child_paths = node_paths.selectExpr(
                "tree", f"tile * {self.shape.tile_nodes} + place AS tile", "top", "path"
            )
        return expanded

    def descend(self, nodes: DataFrame) -> DataFrame:
        """Extend each tile's proof ``path`` down to the node at ``place``, and drop the tile's array columns."""
        steps = self.shape.siblings(F.col("levels"), F.col("place"))
        return nodes.withColumn("path", F.concat(steps, "path")).drop(
            "levels", "nodes", "names"
        )

    def _with_tops(self, tiles: DataFrame) -> DataFrame:
        return tiles.withColumn("digest", F.element_at(self.shape.levels(), -1)[0])


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. ``root`` is None for an empty corpus."""

    root: str | None
    fields: Sequence[str]
    sources: Forest
    top: Forest


def write_manifest(
    docs: DataFrame,
    directory: str,
    shape: TreeShape = TreeShape(),
    fields: Sequence[str] = DOCUMENT_FIELDS,
) -> Manifest:
    """Write the manifest of ``docs`` to a new directory, scanning the input once.

    A leaf is the digest of a row's ``fields``, each serialized as ``-`` if null and otherwise as
    ``<UTF-8 byte length>:<text>``, so null and empty strings hash differently. Texts are never truncated,
    and other columns are ignored. Leaves are sorted by ``doc_id`` and then digest, and sources by
    byte order, both ascending with nulls first. Duplicate rows each get a leaf.
    """
    spark = docs.sparkSession
    # Derive a non-null key that preserves the sort order of the nullable source column.
    tree_key = F.coalesce(
        F.concat(F.lit("/"), F.col("source").cast("string")), F.lit("")
    ).alias("tree")
    with temporary_scratch(spark) as scratch:
        leaves = docs.select(
            tree_key, document_id(), leaf_digest(fields).alias("digest")
        )
        leaves = with_group_positions(leaves, "tree", ["doc_id", "digest"], scratch)
        source_trees = Forest.write(
            leaves.withColumn("name", F.col("doc_id").cast("string")),
            f"{directory}/sources",
            shape,
        )
        subroots = source_trees.tops().selectExpr(
            "'' AS tree", "tree AS name", "digest"
        )
        top_tree = Forest.write(
            with_group_positions(subroots, "tree", ["name"], scratch),
            f"{directory}/top",
            shape,
        )
    settings = (
        shape.arity,
        shape.stride,
        list(fields),
        len(source_trees.levels),
        len(top_tree.levels),
    )
    summary = top_tree.tops().agg(F.max("digest"), *map(F.lit, settings))
    # Write the summary last so that partial output from an interrupted run cannot be read as a manifest.
    summary.toDF(
        "root", "arity", "stride", "fields", "source_levels", "top_levels"
    ).write.parquet(f"{directory}/summary")
    return read_manifest(spark, directory)


def read_manifest(spark: SparkSession, directory: str) -> Manifest:
    """Read a manifest written by ``write_manifest``."""
    summary = (
        spark.read.schema(_SUMMARY_SCHEMA)
        .parquet(f"{escape_glob(directory)}/summary")
        .first()
    )
    shape = TreeShape(summary.arity, summary.stride)
    source_trees = Forest.read(
        spark, f"{directory}/sources", summary.source_levels, shape
    )
    top_tree = Forest.read(spark, f"{directory}/top", summary.top_levels, shape)
    return Manifest(summary.root, summary.fields, source_trees, top_tree)


def extract_proofs(manifest: Manifest) -> DataFrame:
    """Return the ``doc_id``, ``leaf``, ``subroot`` and ``proof`` of every leaf, without reading the documents.

    A proof has one step per level from the leaf to the root, holding the ``left`` and ``right`` siblings.
    """
    leaves = _read_leaf_tiles(manifest).select(
        "*", F.posexplode("names").alias("place", "doc_id")
    )
    proofs = manifest.sources.descend(
        leaves.withColumn("leaf", F.get("nodes", "place"))
    )
    return proofs.selectExpr(
        "bigint(doc_id) AS doc_id", "leaf", "top AS subroot", "path AS proof"
    )


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify some or all documents against a manifest.

    Returns each document's ``extract_proofs`` columns, the ``folded_root`` recomputed from its current content
    and that proof, and ``verified``, which is true if this matches the manifest's root.

    Rows are matched to the first leaf with the same digest, falling back to the first with the same ``doc_id``.
    A modified row whose id is null or unmatched gets null proof columns and is not verified.
    Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    scratch = ScratchStore(docs.sparkSession)
    leaves = manifest.sources.leaves()
    first_location = F.min(F.struct("tree", "tile", "place"))
    by_digest = leaves.groupBy("digest").agg(first_location.alias("same"))
    by_id = leaves.groupBy(F.col("name").cast("long").alias("doc_id")).agg(
        first_location.alias("named")
    )
    with temporary_scratch(docs.sparkSession) as temp_scratch:
        digests = temp_scratch.store(
            docs.select(document_id(), leaf_digest(manifest.fields).alias("digest"))
        )
        matches = lookup(
            temp_scratch.store(lookup(digests, by_digest, ["digest"], "left")),
            by_id,
            ["doc_id"],
            "left",
        )
        locations = scratch.store(
            matches.withColumn("at", F.coalesce("same", "named")).select(
                "doc_id", "digest", "at.*"
            )
        )

    doc_tiles = lookup(
        locations, _read_leaf_tiles(manifest), ["tree", "tile"], "left"
    ).withColumn("leaf", F.get("nodes", "place"))
    proofs = manifest.sources.descend(doc_tiles).withColumn(
        "folded_root", fold_proof(F.col("digest"), F.col("path"))
    )
    verified = F.coalesce(F.col("folded_root") == F.lit(manifest.root), F.lit(False))
    renamed = proofs.withColumnsRenamed({"top": "subroot", "path": "proof"})
    return renamed.select(
        "doc_id", "leaf", "subroot", "proof", "folded_root", verified.alias("verified")
    )


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row's ``fields`` into its leaf digest."""
    values = (F.col(quote_identifier(name)).cast("string") for name in fields)
    return _digest(
        *(
            F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
            for value in values
        )
    )


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof."""
    return F.aggregate(
        proof, leaf, lambda node, step: _digest(step["left"], node, step["right"])
    )


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof, level by level and from left to right."""
    return _digest(
        F.flatten(
            F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
        )
    )


def _read_leaf_tiles(manifest: Manifest) -> DataFrame:
    root = manifest.top.tops().select(
        "tree",
        F.col("digest").alias("top"),
        F.array().cast(_PROOF_SCHEMA).alias("path"),
    )
    subroots = manifest.top.leaf_tiles(root).select(
        "*", F.posexplode("names").alias("place", "name")
    )
    subroot_paths = manifest.top.descend(
        subroots.withColumn("top", F.get("nodes", "place"))
    )
    # Materialize these paths because every stored level of the source trees joins against them.
    stored_paths = ScratchStore(subroot_paths.sparkSession).store(
        subroot_paths.selectExpr("name AS tree", "top", "path")
    )
    return manifest.sources.leaf_tiles(stored_paths)


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat_ws("", *parts), 256)
