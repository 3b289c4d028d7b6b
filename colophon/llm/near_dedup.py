"""Cluster near-duplicate documents using locality-sensitive hashing (LSH) on min-max hash signatures.

Texts with the same word sequence form one *node*. Nodes whose signatures match in a band share a bucket.
Candidate pairs are generated in two stages to avoid an all-pairs comparison within each bucket:

1. Each node is compared with the most central node of each of its buckets. This connects most
   clusters, regardless of size, with a linear number of comparisons.
2. Nodes in buckets that still span several components go through the exact ``prefix_filter``,
   which pairs only nodes from different components that share their rarest shingles. This prunes
   documents that only share a common passage or a template.

Every edge is verified on the full shingle sets, and no edge within a bucket that connects two clusters is missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colophon.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    slices,
    to_struct_array,
)
from colophon.llm.frames import (
    CHUNK_BYTES,
    document_id,
    map_texts,
    select_one_row_per_key,
    text_bytes,
    text_hash,
    with_struct_fields,
)
from colophon.llm.prefix_filter import BITMAP_WORDS, PrefixFilter
from colophon.llm.scratch import ScratchStore, temporary_scratch
from colophon.llm.shingles import ShingleSets, compute_overlap_sizes
from colophon.llm.texts import LOWER_CASE, Texts
from colophon.operators.components import connected_components
from colophon.operators.joins import HotKeys, find_hot_keys, lookup


@dataclass(frozen=True)
class SimilarityOptions:
    """Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    The number of LSH bands, each of ``band_rows`` values, is chosen so that a pair exactly at the threshold
    is missed with probability at most ``miss_rate``. The defaults give 32 bands from 64 permutations.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 4
    miss_rate: float = 5e-8
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the similarity is 1 to 100 percent"
            )

    @property
    def bands(self) -> int:
        collision_prob = (self.percent / 100) ** self.band_rows
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Cluster documents by the connected components of their similarity graph.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size
    forms a single shingle. A null text or one without words has no shingles and matches nothing.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest
    id), ``kept`` (whether the row has that id), and a ``text_hash`` that distinguishes rows with the
    same id. A null ``doc_id`` sorts last, and rows tied for the smallest id are all ``kept``.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return _group_documents(docs, similarity).drop("kept_hash")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Keep exactly one unmodified row per cluster, choosing one with the smallest ``doc_id``."""
    assignments = _group_documents(docs, similarity)
    return select_one_row_per_key(
        docs, assignments, assignments.filter("kept AND text_hash = kept_hash")
    )


def _group_documents(docs: DataFrame, similarity: SimilarityOptions) -> DataFrame:
    key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), document_id(), text_hash()
    )
    rows = docs.select(key.alias("key"), "text")
    with temporary_scratch(docs.sparkSession) as scratch:
        signatures = scratch.store(
            with_struct_fields(rows, _minhash_signature(similarity)).drop("text")
        )
        nodes = _distinct_texts(signatures, scratch)
        components = _Linker(similarity, scratch).components(
            nodes, rows, find_hot_keys(signatures, ["key"])
        )

        members = scratch.store(
            nodes.join(components, "node", "left").select(
                "digest", "key", _component_id()
            )
        )
        representatives = members.groupBy("component").agg(F.min("key").alias("first"))
        clusters = lookup(members, representatives, ["component"]).select(
            "digest", "first"
        )
        clustered = lookup(signatures.drop("bands"), clusters, ["digest"], "left")
        representative = F.coalesce("first", "key")
        result = clustered.select(
            "key.doc_id",
            "n_shingles",
            representative["doc_id"].alias("component_id"),
            representative["doc_id"].eqNullSafe(F.col("key.doc_id")).alias("kept"),
            "key.text_hash",
            representative["text_hash"].alias("kept_hash"),
        )
        return ScratchStore(docs.sparkSession).store(result)


def _minhash_signature(similarity: SimilarityOptions) -> Column:
    def compute_signatures(texts: Texts) -> pa.StructArray:
        words = texts.words(LOWER_CASE)
        shingle_sets = ShingleSets.of(words, similarity.shingle_words)
        keys = shingle_sets.band_keys(
            similarity.bands, similarity.band_rows, similarity.seed
        )
        digests = [
            blake2b(text, digest_size=16).digest()
            for text in words.joined().to_arrow().to_pylist()
        ]
        return to_struct_array(
            digest=pa.array(digests, pa.binary()),
            n_shingles=shingle_sets.sizes,
            bands=_matrix_to_list_array(keys),
        )

    return map_texts(
        compute_signatures, "digest binary, n_shingles long, bands array<long>"
    )


def _distinct_texts(signatures: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Deduplicate texts to one ``node`` per word sequence, with its ``bands`` and smallest row ``key``."""
    by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
    distinct = by_digest.agg(F.min("key").alias("key"), F.first("bands").alias("bands"))
    return scratch.store(distinct.withColumn("node", F.monotonically_increasing_id()))


class _Linker:
    def __init__(self, similarity: SimilarityOptions, scratch: ScratchStore):
        self._similarity = similarity
        self._scratch = scratch

    def components(
        self, nodes: DataFrame, rows: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        """Return the ``component`` of each ``node`` that has an edge. ``hot_keys`` are the skewed keys in ``rows``."""
        store = self._scratch.store
        entries = self._shared_buckets(nodes)
        candidates = nodes.join(entries, "node", "left_semi").select("key", "node")
        candidate_rows = lookup(rows, candidates, ["key"], hot=hot_keys)
        texts = store(
            candidate_rows.dropDuplicates(["key"]).select("node", text_bytes())
        )

        hot_buckets = find_hot_keys(entries, ["bucket"])
        centres = entries.groupBy("bucket").agg(
            F.max(F.struct("centrality", "node"))["node"].alias("target")
        )
        candidate_pairs = lookup(entries, centres, ["bucket"], hot=hot_buckets).filter(
            "node != target"
        )
        edges = self._confirm(
            candidate_pairs.select(F.col("node").alias("source"), "target"), texts
        )
        components = store(connected_components(edges))

        # Skip buckets of size two, since their only pair has already been compared.
        large_buckets = entries.filter("size > 2")
        assignments = store(
            large_buckets.join(components, "node", "left").select(
                "bucket", "node", _component_id()
            )
        )
        mixed_buckets = (
            assignments.groupBy("bucket")
            .agg((F.min("component") != F.max("component")).alias("mixed"))
            .filter("mixed")
        )
        unresolved = (
            lookup(assignments, mixed_buckets, ["bucket"], "left_semi", hot_buckets)
            .select("node", "component")
            .distinct()
        )
        unresolved, unresolved_count = self._scratch.store_and_sum(unresolved)
        if not unresolved_count:
            return components
        cross_edges = self._confirm(
            self._prefix_pairs(texts.join(unresolved, "node")), texts
        )
        return (
            components
            if cross_edges.isEmpty()
            else store(connected_components(edges.union(cross_edges)))
        )

    def _shared_buckets(self, nodes: DataFrame) -> DataFrame:
        """Return ``node``, ``bucket`` and ``size`` for multi-node buckets. ``centrality`` sums a node's bucket sizes."""
        entries = nodes.select("node", F.explode("bands").alias("bucket"))
        sizes = self._scratch.store(
            entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
        )
        centrality = F.sum("size").over(Window.partitionBy("node"))
        return self._scratch.store(
            lookup(entries, sizes, ["bucket"]).withColumn("centrality", centrality)
        )

    def _confirm(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the distinct (``source``, ``target``) pairs whose exact Jaccard similarity meets the threshold."""
        shingle_words = self._similarity.shingle_words
        percent = self._similarity.percent

        def filter_by_jaccard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(
                    Texts.of(batch["left"]).lengths + Texts.of(batch["right"]).lengths,
                    CHUNK_BYTES,
                ):
                    pair_texts = Texts.of(
                        pa.concat_arrays([batch["left"][part], batch["right"][part]])
                    )
                    intersection_sizes, union_sizes = compute_overlap_sizes(
                        pair_texts.words(LOWER_CASE), shingle_words
                    )
                    yield batch[part].select(["source", "target"]).filter(
                        100 * intersection_sizes >= percent * union_sizes
                    )

        pairs, pair_count = self._scratch.store_and_sum(pairs.distinct())
        if not pair_count:
            return pairs
        hot_sources, hot_targets = (
            find_hot_keys(pairs, [column], pair_count)
            for column in ("source", "target")
        )
        joined = lookup(
            pairs, texts.toDF("source", "left"), ["source"], hot=hot_sources
        )
        joined = lookup(
            joined, texts.toDF("target", "right"), ["target"], hot=hot_targets
        )
        return self._scratch.store(
            joined.mapInArrow(filter_by_jaccard, "source long, target long")
        )

    def _prefix_pairs(self, texts: DataFrame) -> DataFrame:
        """Generate cross-component candidate pairs by prefix filtering, with no false negatives."""
        shingle_words = self._similarity.shingle_words
        percent = self._similarity.percent

        def build_shingle_sets(texts: Texts) -> pa.StructArray:
            shingle_sets = ShingleSets.of(texts.words(LOWER_CASE), shingle_words)
            shingles = to_list_array(
                shingle_sets.hashes.view(np.int64), shingle_sets.offsets
            )
            bitmaps = {
                name: _matrix_to_list_array(shingle_sets.parities(n_words))
                for name, n_words in BITMAP_WORDS.items()
            }
            return to_struct_array(
                shingles=shingles, size=shingle_sets.sizes, **bitmaps
            )

        schema = ", ".join(
            [
                "shingles array<long>, size long",
                *(f"{name} array<long>" for name in BITMAP_WORDS),
            ]
        )
        shingle_sets = with_struct_fields(texts, map_texts(build_shingle_sets, schema))
        return PrefixFilter(
            self._scratch.store(shingle_sets.drop("text")), percent, self._scratch
        ).pairs()


def _component_id() -> Column:
    return F.coalesce("component", "node").alias("component")


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(
        matrix.ravel(), lengths_to_offsets(np.full(len(matrix), matrix.shape[1]))
    )
