"""Find benchmark items in documents, allowing for word substitutions, insertions and deletions.

Item-sized document windows are embedded with the random walks in ``cgk`` and hashed by bit sampling.
Hash collisions between a window and an item are verified by exact edit distance. Before hashing,
``piece_filter`` prunes window-item pairs that provably cannot start a match, so the cost is nearly
independent of the benchmark size.

Walks diverge over many edits, so long items are split into passages for hashing. If an item matches, at
least one passage has no more than its share of the edits; the distance is then computed for the whole item.

The benchmark is broadcast in blocks sized by byte count. With a single block, documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.errors import RejectedInput
from colophon.llm.arrays import (
    to_list_array,
    parent_indices,
    concat_ranges,
    run_offsets,
    to_struct_array,
)
from colophon.llm.cgk import Sequences, WalkHashes, min_edit_distances
from colophon.llm.frames import broadcast, map_texts, text_bytes
from colophon.llm.piece_filter import SegmentFilter
from colophon.llm.scratch import ScratchStore
from colophon.llm.texts import WITHOUT_PUNCTUATION, Texts
from colophon.operators.joins import lookup

_MATCHES_SCHEMA = "array<struct<item_id: long, edits: long>>"
_PASSAGE_WORDS = 64
# Passages share hash functions within a bucket, where lengths differ by less than this factor.
_LENGTH_RATIO = 1.25
_SEARCH_BATCH_BYTES = 2 << 20
# Items with fewer words may be common phrases. They are flagged only above the document count threshold.
_DISTINCTIVE_WORDS = 8
_COMMON_ITEM_DOC_THRESHOLD = 10
# Non-ASCII quotes, dashes and spaces, treated as word separators.
_SEPARATORS = r"[^\x00-\x7f\p{L}\p{M}\p{N}\p{S}]"
# Characters tokenized as individual words: scripts written without spaces, and pictographs.
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}\x{3000}-\x{30ff}\p{So}]"


@dataclass(frozen=True)
class SearchOptions:
    """Options for fuzzy matching of benchmark items.

    An item matches a text span if their edit distance is at most ``max_edit_share`` of the item's word count.
    Exact matches are always found. ``target_recall`` is the recall at the maximum edit distance, measured on
    scattered, evenly spaced, leading and adjacent edits. About ``block_bytes`` of the benchmark are loaded at a time.
    """

    max_edit_share: float = 0.2
    target_recall: float = 0.99
    block_bytes: int = 8 << 20
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.max_edit_share < 0.5 or not 0 < self.target_recall <= 1:
            raise ValueError(
                "Fewer than half of an item's words may be edited, and a recall is above 0 and up to 1"
            )


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, options: SearchOptions = SearchOptions()
) -> DataFrame:
    """Add a ``matches`` column with the ``item_id`` and minimum ``edits`` of each benchmark ``text`` found.

    Matching is case-insensitive for A-Z, and words are split on both punctuation and whitespace.
    In scripts without spaces, such as Chinese, each character is a word. The same rule applies to all
    items with at least one word, so an item that is a single common word matches every document containing it.

    Matches are sorted by item. Null or empty text on either side matches nothing. Benchmark rows are
    deduplicated, and a null ``item_id`` is returned as is. Each document is searched independently and
    in full. Duplicate documents and other columns are preserved, and empty input produces empty output.
    """
    num_blocks, match_cols = _build_block_searches(benchmark, options)
    if num_blocks == 1:
        return docs.withColumn("matches", F.sort_array(next(match_cols)))
    # Each task loads one block at a time. Each pass stores only its matches, keyed by the document text's digest.
    scratch = ScratchStore(docs.sparkSession)
    digest = F.sha2(text_bytes(), 256).alias("digest")
    block_dfs = [
        scratch.store(
            docs.select("text", F.inline(match_col)).withColumn("text", digest)
        )
        for match_col in match_cols
    ]
    by_digest = reduce(DataFrame.union, block_dfs).groupBy(
        F.col("text").alias("digest")
    )
    matches_df = by_digest.agg(
        F.sort_array(F.collect_set(F.struct("item_id", "edits"))).alias("found")
    )
    joined_df = lookup(
        docs.select(F.struct("*").alias("row"), digest), matches_df, ["digest"], "left"
    )
    return joined_df.select(
        F.col("row").withField("matches", F.coalesce("found", F.array())).alias("row")
    ).select("row.*")


def find_common_items(
    docs: DataFrame,
    benchmark: DataFrame,
    options: SearchOptions = SearchOptions(),
    max_share: float = 0.01,
) -> DataFrame:
    """Return the ``item_id`` and ``documents`` count of short items whose document frequency exceeds ``max_share``.

    These are common phrases and do not indicate contamination. No documents are read if there are no short items.
    """
    word_count = map_texts(
        lambda texts: pa.array(_to_word_sequences(texts).lengths), "long"
    )
    short_items_df = benchmark.select(
        "item_id", "text", word_count.alias("words")
    ).filter(f"words < {_DISTINCTIVE_WORDS}")
    docs = docs.limit(0) if short_items_df.filter("words > 0").isEmpty() else docs
    matches_df = find_benchmark_items(
        docs.select("text"), short_items_df, options
    ).select(F.inline("matches"))
    counts_df = matches_df.groupBy("item_id").agg(F.count("*").alias("documents"))
    return counts_df.filter(
        F.col("documents") > max(max_share * docs.count(), _COMMON_ITEM_DOC_THRESHOLD)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    options: SearchOptions = SearchOptions(),
    max_share: float = 0.01,
) -> DataFrame:
    """Drop documents that contain a benchmark item and return the rest unchanged.

    Raises ``RejectedInput`` before dropping anything if ``find_common_items`` returns any items.
    """
    if (
        common_items := find_common_items(docs, benchmark, options, max_share)
        .orderBy(F.desc("documents"))
        .take(20)
    ):
        details = ", ".join(
            f"{item_id} ({doc_count} documents)" for item_id, doc_count in common_items
        )
        raise RejectedInput(
            f"These items are everyday phrases; leave them out or raise max_share: {details}"
        )
    matches_df = find_benchmark_items(
        docs.select(F.struct("*").alias("row"), "text"), benchmark, options
    )
    return matches_df.filter(F.size("matches") == 0).select("row.*")


def _build_block_searches(
    benchmark: DataFrame, options: SearchOptions
) -> tuple[int, Iterator[Column]]:
    """Return the block count and one match expression over ``text`` per block. Blocks are collected lazily."""
    items_df = benchmark.select(F.col("item_id").cast("long"), text_bytes()).distinct()
    num_blocks = math.ceil(
        (items_df.agg(F.sum(F.length("text") + 8)).first()[0] or 1)
        / options.block_bytes
    )
    block_dfs = (
        items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        for block_id in range(num_blocks)
    )
    return num_blocks, (
        _search(benchmark.sparkSession, _BenchmarkBlock(block_df.toArrow(), options))
        for block_df in block_dfs
    )


def _search(spark: SparkSession, block: "_BenchmarkBlock") -> Column:
    block_bc = broadcast(spark, block)
    return map_texts(
        lambda texts: block_bc.value.search(texts), _MATCHES_SCHEMA, _SEARCH_BATCH_BYTES
    )


class _BenchmarkBlock:
    def __init__(self, items: pa.Table, options: SearchOptions):
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        self._item_ids = pa.array(items["item_id"].to_pylist(), pa.int64())
        self._items = _to_word_sequences(Texts.of(items["text"]))
        self._edits = _allowed_edits(self._items, options)

        lengths = self._items.lengths
        passage_counts = -(-lengths // _PASSAGE_WORDS)
        self._owners = parent_indices(passage_counts)
        starts, stops = (
            (concat_ranges(offset, passage_counts) * lengths[self._owners])
            // passage_counts[self._owners]
            for offset in (0, 1)
        )
        self._shifts = starts
        self._passages = Sequences(
            self._items.words, self._items.starts[self._owners] + starts, stops - starts
        )
        max_edits = _allowed_edits(self._passages, options)
        self._filter, self._classes = SegmentFilter(
            self._passages, max_edits
        ), _length_buckets(self._passages.lengths)
        self._hashes = {
            self._classes[bucket[0]]: WalkHashes(
                self._passages[bucket],
                max_edits[bucket],
                options.target_recall,
                options.seed,
            )
            for bucket in _group_by_length(self._passages.lengths)
        }

    def search(self, texts: Texts) -> pa.ListArray:
        documents = _to_word_sequences(texts)
        verified = [np.empty((0, 3), np.int64)]
        for candidates in self._filter.places(documents):
            has_collision = self._collide(documents, *candidates)
            verified.append(
                self._verify(
                    documents, *(column[has_collision] for column in candidates)
                )
            )
        verified = np.unique(np.concatenate(verified), axis=0)
        doc_indices, item_indices, distances = verified[
            run_offsets(verified[:, 0] << 32 | verified[:, 1])[:-1]
        ].T
        matches = to_struct_array(
            item_id=self._item_ids.take(item_indices), edits=distances
        )
        return to_list_array(
            matches, np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        )

    def _collide(
        self,
        documents: Sequences,
        doc_indices: np.ndarray,
        passage_indices: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Check if each passage shares a hash with a document window starting near its candidate position."""
        has_collision = np.zeros(len(passage_indices), bool)
        for bucket in _group_by_length(self._passages.lengths[passage_indices]):
            indices = passage_indices[bucket]
            candidates = (
                self._passages[indices],
                self._filter.reaches[indices],
                documents[doc_indices[bucket]],
                positions[bucket],
            )
            has_collision[bucket] = self._hashes[self._classes[indices[0]]].collide(
                *candidates
            )
        return has_collision

    def _verify(
        self,
        documents: Sequences,
        doc_indices: np.ndarray,
        passage_indices: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Return (document index, item index, edit distance) rows for candidates within the allowed distance."""
        item_indices = self._owners[passage_indices]
        starts = positions - self._shifts[passage_indices]
        # Candidates whose estimated item starts fall in the same item-sized span are verified together.
        keys = np.column_stack(
            [doc_indices, item_indices, starts // self._items.lengths[item_indices]]
        )
        keys, group_ids = np.unique(keys, axis=0, return_inverse=True)
        min_starts, max_starts = np.full(
            (2, len(keys)), [[np.iinfo(np.int32).max], [np.iinfo(np.int32).min]]
        )
        np.minimum.at(
            min_starts, group_ids, starts - self._filter.reaches[passage_indices]
        )
        np.maximum.at(
            max_starts, group_ids, starts + self._filter.reaches[passage_indices]
        )
        doc_indices, item_indices, _ = keys.T
        lengths = self._items.lengths[item_indices]
        max_edits = self._edits[item_indices]
        regions = documents[doc_indices].between(
            min_starts - max_edits, max_starts + lengths + max_edits
        )
        distances = max_edits + 1
        candidates = np.flatnonzero(regions.lengths >= lengths - max_edits)
        for bucket in (
            candidates[group] for group in _group_by_length(lengths[candidates])
        ):
            distances[bucket] = min_edit_distances(
                self._items[item_indices[bucket]], regions[bucket]
            )
        return np.column_stack([doc_indices, item_indices, distances])[
            distances <= max_edits
        ]


def _allowed_edits(sequences: Sequences, options: SearchOptions) -> np.ndarray:
    return np.floor(sequences.lengths * options.max_edit_share + 1e-9).astype(np.int64)


def _length_buckets(lengths: np.ndarray) -> np.ndarray:
    return np.floor(np.log(lengths) / np.log(_LENGTH_RATIO))


def _group_by_length(lengths: np.ndarray) -> list[np.ndarray]:
    bucket_ids = _length_buckets(lengths)
    return [
        np.flatnonzero(bucket_ids == bucket_id) for bucket_id in np.unique(bucket_ids)
    ]


def _to_word_sequences(texts: Texts) -> Sequences:
    normalized = pc.replace_substring_regex(
        texts.to_arrow().view(pa.string()),
        f"{_SEPARATORS}|({_UNSPACED_SCRIPTS})",
        r" \1 ",
    )
    words = Texts.of(normalized).words(WITHOUT_PUNCTUATION)
    return Sequences(words.spelled.hashes(), words.bounds[:-1], words.counts)
