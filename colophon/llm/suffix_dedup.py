"""Deduplicate byte sequences across documents using suffix arrays.

A suffix array of the whole corpus does not fit on one machine, so the corpus is sharded by content:

1. Each pack (text partition) emits its minimizers. Every repeated minimizer is assigned a *home block*,
   the first text block containing it. Identical windows share a minimizer, and therefore a home block.
2. Consecutive windows with the same home block are shuffled to its shard as one *segment*. A duplicated
   passage therefore needs few records and is co-located with its original.
3. Each shard builds a suffix array, in which identical windows are adjacent. Only these exact matches are removed.

To handle skew, the shard of a frequent minimizer is split across the bounded-size leaves of a reduction tree.
The earliest occurrences in each leaf are promoted and repartitioned by window content until they match an
earlier one or reach the root. This keeps shards small even if a phrase has many copies or many contexts.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from colophon.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    slices,
)
from colophon.llm.minimizers import find_minimizer_runs
from colophon.llm.packs import (
    PACK_BYTES,
    REPEATED,
    VERDICT,
    Pack,
    TextPartitions,
    TokenizedTexts,
    remove_duplicate_spans,
)
from colophon.llm.parcels import decode_messages, encode_messages, build_records
from colophon.llm.suffix_sort import suffix_arrays
from colophon.llm.texts import Texts, uint64_windows

MIN_WINDOW, MAX_WINDOW = 8, 10_000
# Upper bound on the average number of occurrences of a minimizer per leaf.
LEAF_OCCURRENCES = 128
# Number of binary tree levels by which unresolved windows are promoted in each round.
LEVELS_PER_ROUND = 10

_ROOT = 1
_HOME_BYTES = 512
_STRETCH_WINDOWS = 4096
_SORTING_BYTES = 1 << 19
_MAILING_BYTES = 4 << 20

_SIGHTING = np.dtype([("key", "<u4"), ("block", "<u2"), ("count", "u1")])
_HOME = np.dtype([("key", "<u4"), ("pack", "<u4"), ("block", "<u2"), ("levels", "u1")])
# Tree node ``n`` has children ``2n`` and ``2n + 1``. ``first`` is a byte offset from the start of the pack.
_STRETCH = np.dtype(
    [
        ("shard", "<u4"),
        ("node", "<u8"),
        ("doc_id", "<i8"),
        ("pack", "<i4"),
        ("first", "<i4"),
        ("windows", "<i2"),
    ]
)


def remove_duplicate_byte_spans(
    docs: DataFrame, window: int = 50, pack_bytes: int = PACK_BYTES
) -> DataFrame:
    """Remove every byte covered by a sequence of ``window`` bytes that also occurs under a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes, with null treated as empty. Matches use the original input and never
    span documents. Rows sharing a ``doc_id`` are not deduplicated against each other, and null IDs sort last.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (maximal removed ranges, end
    exclusive) and ``kept`` (remaining bytes). A span may end inside a multi-byte character. Texts are
    never truncated, other columns are ignored, and empty input produces no rows.
    """
    if not MIN_WINDOW <= window <= MAX_WINDOW:
        raise ValueError(f"A window has {MIN_WINDOW} to {MAX_WINDOW} bytes")
    deduped = remove_duplicate_spans(
        docs,
        _tokenize_bytes,
        partial(_find_duplicate_windows, window),
        window,
        pack_bytes,
    )
    return deduped.withColumnRenamed("n_units", "n_bytes")


def _tokenize_bytes(texts: Texts) -> TokenizedTexts:
    return TokenizedTexts(texts, texts.offsets)


def _find_duplicate_windows(window: int, packs: TextPartitions) -> DataFrame:
    max_leaves = packs.total_bytes // (window * LEAF_OCCURRENCES)
    rounds = math.ceil(max_leaves.bit_length() / LEVELS_PER_ROUND)
    search = _DuplicateSearch(window, packs.count, rounds * LEVELS_PER_ROUND)
    messages = packs.deliver(
        packs.relay(packs.ask(search.sightings), search.homes), search.stretches
    )
    for _ in range(rounds + 1):
        messages = packs.relay(messages, search.settle)
    return messages


@dataclass(frozen=True)
class _DuplicateSearch:
    """Stages of the duplicate search, in execution order. Trees have at most ``levels`` levels below the root."""

    window: int
    addresses: int
    levels: int

    def sightings(self, pack: Pack) -> pa.Table:
        """Emit each minimizer in a pack with its first block and count. Large counts span several records."""
        runs = find_minimizer_runs(pack.units.texts, self.window)
        order = np.argsort(runs.fingerprints)
        fingerprints = runs.fingerprints[order]
        is_first = np.ones(len(order), bool)
        is_first[1:] = fingerprints[1:] != fingerprints[:-1]
        is_first[:: np.iinfo(_SIGHTING["count"]).max] = True
        starts = np.flatnonzero(is_first)
        blocks = np.minimum.reduceat(runs.first[order], starts) // _HOME_BYTES
        counts = np.diff(starts, append=len(order))
        occurrences = build_records(
            _SIGHTING, key=fingerprints[starts], block=blocks, count=counts
        )
        return encode_messages(
            pack.address, self._address_of(fingerprints[starts]), occurrences
        )

    def homes(self, messages: pa.Table) -> pa.Table:
        """Send the home block and tree height of each repeated minimizer to the packs that contain it."""
        occurrences, senders, _ = decode_messages(messages, _SIGHTING)
        order = np.argsort(occurrences["key"])
        occurrences = occurrences.take(order)
        senders = senders[order].astype(np.int64)
        runs = run_offsets(occurrences["key"])
        totals = np.add.reduceat(occurrences["count"], runs[:-1], dtype=np.int64)
        repeated = np.flatnonzero(totals > 1)
        sizes = np.diff(runs)[repeated]
        locations = np.minimum.reduceat(
            senders << 16 | occurrences["block"], runs[:-1]
        )[repeated].repeat(sizes)
        levels = (
            np.ceil(np.log2(totals[repeated] / LEAF_OCCURRENCES))
            .clip(0, self.levels)
            .repeat(sizes)
        )
        rows = concat_ranges(runs[repeated], sizes)
        homes = build_records(
            _HOME,
            key=occurrences["key"][rows],
            pack=locations >> 16,
            block=locations,
            levels=levels,
        )
        return encode_messages(messages["address"][0].as_py(), senders[rows], homes)

    def stretches(self, pack: Pack, messages: pa.Table) -> pa.Table:
        """Merge windows that have a home block into segments, and route each to one leaf of that block's tree."""
        homes, senders, _ = decode_messages(messages, _HOME)
        runs = find_minimizer_runs(pack.units.texts, self.window)
        join_keys = (
            self._address_of(runs.fingerprints) << 32 | runs.fingerprints & 0xFFFFFFFF
        )
        rows = (
            pc.index_in(
                join_keys, pa.array(senders.astype(np.uint64) << 32 | homes["key"])
            )
            .fill_null(-1)
            .to_numpy()
        )
        homes = homes.take(rows[rows >= 0])
        offsets = runs.first[rows >= 0]
        counts = runs.windows[rows >= 0]
        tree_keys = (
            homes["pack"].astype(np.uint64) << 16 | homes["block"]
        ) << 8 | homes["levels"]

        is_first = np.ones(len(offsets), bool)
        is_first[1:] = (tree_keys[1:] != tree_keys[:-1]) | (
            np.diff(offsets) > counts[:-1]
        )
        is_first[1:] |= np.diff(offsets // _STRETCH_WINDOWS) > 0
        starts = np.flatnonzero(is_first)
        offsets = offsets[starts]
        counts = np.add.reduceat(counts, starts)
        n_leaves = np.uint64(1) << homes["levels"][starts].astype(np.uint64)
        nodes = (
            n_leaves + mix64(offsets.astype(np.uint64) | pack.address << 32) % n_leaves
        )
        doc_ids = pack.doc_ids[pack.units.text_numbers(offsets)]
        segments = build_records(
            _STRETCH,
            node=nodes,
            doc_id=doc_ids,
            pack=pack.address,
            first=offsets,
            windows=counts,
        )
        return self._mail(
            pack.address, segments, tree_keys[starts], pack.units.texts, offsets
        )

    def settle(self, messages: pa.Table) -> pa.Table:
        """Run one reduction round on a partition, returning earlier results, new results and promoted windows."""
        address = messages["address"][0].as_py()
        has_text = messages["text"].is_valid()
        segments, _, data = decode_messages(messages.filter(has_text), _STRETCH)
        texts = Texts(data, lengths_to_offsets(segments["windows"] + (self.window - 1)))
        # Use a total order so that a retried task promotes the same windows.
        order = np.lexsort(
            [segments[name] for name in ("first", "pack", "doc_id", "shard")]
        )
        shard_offsets = run_offsets(segments["shard"][order])
        sizes = np.diff(lengths_to_offsets(texts.lengths[order])[shard_offsets])
        counts = np.diff(shard_offsets)

        first_rows = order[shard_offsets[:-1]]
        last_rows = order[shard_offsets[1:] - 1]
        is_below_root = (
            np.maximum.reduceat(segments["node"][order], shard_offsets[:-1]) > _ROOT
        )
        promoted = [texts.offsets[first_rows[is_below_root & (sizes == self.window)]]]
        # Skip single-window shards and single-document root shards, which have nothing to deduplicate.
        has_multiple_docs = (
            segments["doc_id"][first_rows] < segments["doc_id"][last_rows]
        )
        candidate_shards = np.flatnonzero(
            has_multiple_docs | is_below_root & (sizes > self.window)
        )
        receivers = [segments["pack"][:0]]
        results = [build_records(VERDICT)]
        # Batch shards of similar size, since they take about the same number of sorting steps.
        by_size = candidate_shards[np.argsort(sizes[candidate_shards])]
        for batch in slices(sizes[by_size], _SORTING_BYTES):
            batch_shards = by_size[batch]
            rows = order[
                concat_ranges(shard_offsets[batch_shards], counts[batch_shards])
            ]
            earliest = earliest_windows(
                texts.take(rows), lengths_to_offsets(counts[batch_shards]), self.window
            )
            pack_ids, batch_results, unresolved = _classify_windows(
                segments.take(rows), earliest
            )
            receivers.append(pack_ids)
            results.append(batch_results)
            promoted.append(
                concat_ranges(texts.offsets[rows], segments["windows"][rows])[
                    unresolved
                ]
            )

        encoded = encode_messages(
            address, np.concatenate(receivers), np.concatenate(results)
        )
        forwarded = messages.filter(pc.invert(has_text)).cast(encoded.schema)
        return pa.concat_tables(
            [
                forwarded,
                encoded,
                self._move_up(address, segments, texts, np.concatenate(promoted)),
            ]
        )

    def _move_up(
        self, sender: int, segments: np.ndarray, texts: Texts, starts: np.ndarray
    ) -> pa.Table:
        segment_ids = np.searchsorted(texts.offsets, starts, "right") - 1
        promoted = segments.take(segment_ids)
        promoted["first"] += starts - texts.offsets[segment_ids]
        promoted["node"], promoted["windows"] = (
            np.maximum(promoted["node"] >> LEVELS_PER_ROUND, _ROOT),
            1,
        )
        limbs = uint64_windows(texts.data)
        content_hashes = np.zeros(len(starts), np.uint64)
        for offset in _limb_offsets(self.window):
            content_hashes = mix64(content_hashes + limbs[starts + offset])
        return self._mail(sender, promoted, content_hashes, texts, starts)

    def _mail(
        self,
        sender: int,
        segments: np.ndarray,
        tree_keys: np.ndarray,
        texts: Texts,
        starts: np.ndarray,
    ) -> pa.Table:
        """Encode segments and their text at ``starts`` as messages, sharded by tree key and node."""
        segments["shard"] = shard_hashes = mix64(mix64(tree_keys) + segments["node"])
        addresses = self._address_of(shard_hashes)
        sizes = segments["windows"] + (self.window - 1)
        order = np.argsort(addresses, kind="stable")
        messages = [encode_messages(sender, addresses[:0], segments[:0])]
        for batch in slices(sizes[order], _MAILING_BYTES):
            rows = order[batch]
            payload = texts.cut(starts[rows], starts[rows] + sizes[rows])
            messages.append(
                encode_messages(sender, addresses[rows], segments.take(rows), payload)
            )
        return pa.concat_tables(messages)

    def _address_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * self.addresses >> 32


def earliest_windows(
    texts: Texts, shard_offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return, for each window within a text, the index of the first identical window in its shard.

    Shard ``i`` holds texts ``shard_offsets[i]:shard_offsets[i + 1]``. Every text must contain at least one window.
    """
    counts = texts.lengths - window + 1
    window_offsets = lengths_to_offsets(counts)
    window_ids = np.full(len(texts.data), -1)
    window_ids[concat_ranges(texts.offsets[:-1], counts)] = np.arange(
        window_offsets[-1]
    )
    suffixes = suffix_arrays(Texts(texts.data, texts.offsets[shard_offsets]))
    suffixes = suffixes[window_ids[suffixes] >= 0]

    is_boundary = np.zeros(len(suffixes) + 1, bool)
    limbs = uint64_windows(texts.data).copy()
    is_boundary[window_offsets[shard_offsets]] = True
    for offset in _limb_offsets(window):
        limb = limbs[offset:][suffixes]
        is_boundary[1:-1] |= limb[1:] != limb[:-1]
    runs = np.flatnonzero(is_boundary)
    window_ids = window_ids[suffixes]
    earliest = np.empty_like(window_ids)
    earliest[window_ids] = np.minimum.reduceat(window_ids, runs[:-1]).repeat(
        np.diff(runs)
    )
    return earliest


def _classify_windows(
    segments: np.ndarray, earliest: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the destination packs, their ``VERDICT`` records and the indices of the windows to promote.

    A window is a duplicate if its earliest match has a smaller ``doc_id``. Below the root, all others remain
    unresolved. Among identical unresolved windows in a pack, the first is promoted and the rest reference it.
    """
    segment_ids = parent_indices(segments["windows"])
    offsets = concat_ranges(segments["first"], segments["windows"])
    doc_ids = segments["doc_id"].repeat(segments["windows"])
    is_duplicate = doc_ids[earliest] < doc_ids
    unresolved = np.flatnonzero(
        ~is_duplicate & (segments["node"] != _ROOT)[segment_ids]
    )
    keys = earliest[unresolved] << 32 | segments["pack"][segment_ids[unresolved]]
    _, first_indices, inverse = np.unique(keys, return_index=True, return_inverse=True)
    representatives = unresolved[first_indices]
    distances = np.zeros_like(offsets)
    distances[unresolved] = offsets[representatives[inverse]] - offsets[unresolved]

    resolved = np.flatnonzero(is_duplicate | (distances != 0))
    runs = run_offsets(
        (resolved - np.arange(len(resolved)) + segment_ids[resolved] << 32)
        + distances[resolved]
    )
    run_starts = resolved[runs[:-1]]
    sources = np.where(
        distances[run_starts] == 0,
        REPEATED,
        offsets[run_starts] + distances[run_starts],
    )
    results = build_records(
        VERDICT, first=offsets[run_starts], windows=np.diff(runs), source=sources
    )
    return segments["pack"][segment_ids[run_starts]], results, representatives


def _limb_offsets(window: int) -> list[int]:
    """Return the start offsets of the 8-byte chunks (limbs) that cover a window."""
    return [*range(0, window - 8, 8), window - 8]
