"""Exact detection of duplicate text windows without shuffling every window.

An anchor strategy selects *anchors* such that a window and its first occurrence share one, and assigns
each anchor a *segment*: the consecutive windows it covers. Documents are split into partitions (*packs*)
of a few megabytes and processed in three stages:

1. Partitions shuffle only their anchor fingerprints to find out which anchors have a match.
2. Partitions shuffle the segments of matched anchors. All segments of an anchor go to one task, where
   the strategy compares their full content. Fingerprints only route text and never decide equality.
3. Duplicate windows are sent back to their source partitions and merged into maximal runs.

Frequent text does not cause skew. Each partition deduplicates fingerprints and segments before the
shuffle, and segments of a frequent anchor are split into single windows partitioned by content hash.
"""

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from colophon.llm.arrays import factorize, concat_ranges, run_offsets, slices
from colophon.llm.packs import REPEATED, VERDICT, Pack, TextPartitions, TokenizedTexts
from colophon.llm.parcels import decode_messages, encode_messages, build_records
from colophon.llm.texts import Texts

# An anchor with more occurrences than this is frequent.
FREQUENT_ANCHOR_THRESHOLD = 128
_SEGMENTS_PER_BATCH = 1 << 15
_SINGLE_WINDOW = -1

# The lowest key bit flags an indexed anchor in occurrence records, and a frequent anchor in match records.
_OCCURRENCE_DTYPE = np.dtype([("key", "<u4"), ("count", "u1")])
_MATCH_DTYPE = np.dtype([("key", "<u4")])
# ``first`` is the token offset within the partition; ``place`` is the token offset within the document.
_SEGMENT_DTYPE = np.dtype(
    [
        ("key", "<u4"),
        ("doc_id", "<i8"),
        ("place", "<i4"),
        ("first", "<i4"),
        ("size", "<i4"),
    ]
    + [("windows", "<i2"), ("lead", "<i2")]
)


@dataclass(frozen=True)
class Anchors:
    """Anchors that each cover ``windows`` windows starting at token ``first``, and sit at ``first + lead``.

    An anchor has a match if its fingerprint occurs at least twice and is ``indexed`` at least once.
    """

    fingerprints: np.ndarray
    indexed: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    lead: np.ndarray


class AnchorStrategy(Protocol):
    """Strategy for finding identical windows of ``window`` tokens."""

    window: int

    def anchors(self, tokens: TokenizedTexts) -> Anchors: ...

    def window_classes(
        self, segments: Texts, anchors: np.ndarray, anchor_offsets: np.ndarray
    ) -> np.ndarray:
        """Assign an equivalence class id to each window of ``segments``, which are sorted by anchor.

        Only identical windows may share an id, and they must if they have the same anchor at the same offset.
        """


def find_repeats(method: AnchorStrategy, packs: TextPartitions) -> DataFrame:
    """Return verdicts for windows that also occur under a smaller ``doc_id``, or earlier under the same one."""
    num_partitions = packs.count
    occurrences = packs.ask(
        lambda pack: _AnchoredPack(pack, method, num_partitions).sightings()
    )
    matches = packs.relay(occurrences, _find_anchor_matches)
    segments = packs.deliver(
        matches,
        lambda pack, mail: _AnchoredPack(pack, method, num_partitions).pieces(mail),
    )
    return packs.relay(segments, lambda mail: _compare_segments(method, mail))


class _AnchoredPack:
    """Builds the shuffle messages for the anchors of one partition."""

    def __init__(self, pack: Pack, method: AnchorStrategy, num_partitions: int):
        self._address = pack.address
        self._doc_ids = pack.doc_ids
        self._units = pack.units
        self._method = method
        self._addresses = num_partitions

    def sightings(self) -> pa.Table:
        """Return each distinct fingerprint with its capped occurrence count in this partition."""
        anchors = self._method.anchors(self._units)
        routing_keys = np.sort(self._routes(anchors.fingerprints) | anchors.indexed)
        runs = run_offsets(routing_keys >> 1)
        routing_keys = routing_keys[runs[1:] - 1]
        counts = np.minimum(np.diff(runs), FREQUENT_ANCHOR_THRESHOLD + 1)
        return encode_messages(
            self._address,
            routing_keys >> 32,
            build_records(_OCCURRENCE_DTYPE, key=routing_keys, count=counts),
        )

    def pieces(self, matches: pa.Table) -> pa.Table:
        """Return the segments of matched anchors, plus verdicts for duplicates within this partition."""
        anchors = self._method.anchors(self._units)
        records, senders, _ = decode_messages(matches, _MATCH_DTYPE)
        matched_keys = senders.astype(np.uint64) << 32 | records["key"]
        routing_keys = self._routes(anchors.fingerprints)
        match_indices = (
            pc.index_in(routing_keys, pa.array(matched_keys >> 1 << 1))
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(match_indices >= 0)
        hits = hits[np.argsort(routing_keys[hits], kind="stable")]

        messages = [encode_messages(self._address, hits[:0], build_records(VERDICT))]
        is_single_window = np.zeros(self._units.bounds[-1], bool)
        for batch in slices(np.ones(len(hits)), _SEGMENTS_PER_BATCH):
            indices = hits[batch]
            segments, texts = self._cut(
                anchors.first[indices], anchors.windows[indices], anchors.lead[indices]
            )
            is_canonical = self._collapse(segments, texts, messages)
            is_frequent = matched_keys[match_indices[indices]] & 1 == 1
            self._send(
                segments,
                texts,
                routing_keys[indices],
                is_canonical & ~is_frequent,
                messages,
            )
            frequent_segments = segments[is_canonical & is_frequent]
            is_single_window[
                concat_ranges(frequent_segments["first"], frequent_segments["windows"])
            ] = True

        window_starts = np.flatnonzero(is_single_window)
        for batch in slices(np.ones(len(window_starts)), _SEGMENTS_PER_BATCH):
            segments, texts = self._cut(window_starts[batch], 1, _SINGLE_WINDOW)
            self._send(
                segments,
                texts,
                self._routes(texts.hashes()),
                self._collapse(segments, texts, messages),
                messages,
            )
        return pa.concat_tables(messages)

    def _routes(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return routing keys: the target partition in the high 32 bits, the fingerprint key in the low 32."""
        return (
            fingerprints >> 32
        ) * self._addresses >> 32 << 32 | fingerprints & 0xFFFFFFFE

    def _cut(
        self,
        starts: np.ndarray,
        window_counts: np.ndarray | int,
        anchor_offsets: np.ndarray | int,
    ) -> tuple[np.ndarray, Texts]:
        tokens, method = self._units, self._method
        texts = tokens.texts.cut(
            tokens.positions(starts),
            tokens.positions(starts + window_counts + method.window - 1),
        )
        doc_indices = tokens.text_numbers(starts)
        offsets_in_doc = starts - tokens.bounds[doc_indices]
        position_fields = {
            "doc_id": self._doc_ids[doc_indices],
            "place": offsets_in_doc,
            "first": starts,
        }
        return (
            build_records(
                _SEGMENT_DTYPE,
                **position_fields,
                size=texts.lengths,
                windows=window_counts,
                lead=anchor_offsets
            ),
            texts,
        )

    def _collapse(
        self, segments: np.ndarray, texts: Texts, mail: list[pa.Table]
    ) -> np.ndarray:
        """Return a mask that deduplicates ``segments``, and append verdicts for the duplicates to ``mail``."""
        first_indices, is_duplicate = _find_first_occurrences(segments, texts)
        is_canonical = first_indices == np.arange(len(segments))
        sources = np.where(is_duplicate, REPEATED, segments["first"][first_indices])
        verdicts = build_records(
            VERDICT,
            first=segments["first"],
            windows=segments["windows"],
            source=sources,
        )[~is_canonical]
        mail.append(
            encode_messages(
                self._address, np.full(len(verdicts), self._address), verdicts
            )
        )
        return is_canonical

    def _send(
        self,
        segments: np.ndarray,
        texts: Texts,
        routing_keys: np.ndarray,
        mask: np.ndarray,
        mail: list[pa.Table],
    ) -> None:
        segments["key"] = routing_keys * (segments["lead"] != _SINGLE_WINDOW)
        mail.append(
            encode_messages(
                self._address,
                routing_keys[mask] >> 32,
                segments[mask],
                texts.take(np.flatnonzero(mask)),
            )
        )


def _find_anchor_matches(mail: pa.Table) -> pa.Table:
    occurrences, senders, _ = decode_messages(mail, _OCCURRENCE_DTYPE)
    order = np.argsort(occurrences["key"])
    keys = occurrences["key"][order]
    runs = run_offsets(keys >> 1)
    totals = np.diff(
        np.cumsum(occurrences["count"][order], dtype=np.int64)[runs[1:] - 1], prepend=0
    )
    matched = np.flatnonzero((totals > 1) & (keys[runs[1:] - 1] & 1 == 1))
    group_sizes = np.diff(runs)[matched]
    matched_keys = np.repeat(
        keys[runs[matched]] >> 1 << 1 | (totals[matched] > FREQUENT_ANCHOR_THRESHOLD),
        group_sizes,
    )
    receivers = senders[order[concat_ranges(runs[matched], group_sizes)]]
    return encode_messages(
        mail["address"][0].as_py(),
        receivers,
        build_records(_MATCH_DTYPE, key=matched_keys),
    )


def _compare_segments(method: AnchorStrategy, mail: pa.Table) -> pa.Table:
    partition_id = mail["address"][0].as_py()
    has_segments = mail["text"].is_valid()
    segments, senders, data = decode_messages(mail.filter(has_segments), _SEGMENT_DTYPE)
    texts = Texts(data, np.append(0, np.cumsum(segments["size"], dtype=np.int64)))
    _, is_duplicate = _find_first_occurrences(segments, texts)
    segment_verdicts = build_records(
        VERDICT, first=segments["first"], windows=segments["windows"], source=REPEATED
    )[is_duplicate]

    # Exact duplicates are resolved. Compare windows only for anchors with multiple distinct segments.
    distinct = np.flatnonzero(~is_duplicate & (segments["lead"] != _SINGLE_WINDOW))
    distinct = distinct[np.argsort(segments["key"][distinct])]
    group_sizes = np.diff(run_offsets(segments["key"][distinct]))
    candidates = distinct[np.repeat(group_sizes > 1, group_sizes)]
    segment_indices, window_verdicts = _repeated_windows(
        method, segments[candidates], texts.take(candidates)
    )
    forwarded = mail.filter(pc.invert(has_segments))
    messages = [
        encode_messages(partition_id, senders[is_duplicate], segment_verdicts),
        encode_messages(
            partition_id, senders[candidates[segment_indices]], window_verdicts
        ),
    ]
    return pa.concat_tables([forwarded.cast(messages[0].schema), *messages])


def _repeated_windows(
    method: AnchorStrategy, segments: np.ndarray, texts: Texts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and verdict for each run of windows that duplicate earlier ones."""
    class_ids = method.window_classes(
        texts, factorize(segments["key"].copy()), segments["lead"].astype(np.int64)
    )
    window_offsets = concat_ranges(0, segments["windows"])
    sort_keys = (
        np.repeat(_position_sort_keys(segments), segments["windows"]) + window_offsets
    )
    duplicates = np.flatnonzero(_min_per_group(class_ids, sort_keys) < sort_keys)
    segment_indices = np.searchsorted(
        np.cumsum(segments["windows"]), duplicates, "right"
    )
    runs = run_offsets(duplicates - np.arange(len(duplicates)) + segment_indices)
    segment_indices = segment_indices[runs[:-1]]
    window_offsets = window_offsets[duplicates[runs[:-1]]]
    return segment_indices, build_records(
        VERDICT,
        first=segments["first"][segment_indices] + window_offsets,
        windows=np.diff(runs),
        source=REPEATED,
    )


def _find_first_occurrences(
    segments: np.ndarray, texts: Texts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each segment's first occurrence, and whether that occurrence is strictly earlier.

    Segments are compared by text and anchor offset.
    """
    group_ids = factorize(
        factorize(texts.to_arrow()) << 16 | segments["lead"].astype(np.uint16)
    )
    sort_keys = _position_sort_keys(segments)
    is_duplicate = _min_per_group(group_ids, sort_keys) < sort_keys
    return (
        _min_per_group(
            group_ids, np.where(is_duplicate, len(segments), np.arange(len(segments)))
        ),
        is_duplicate,
    )


def _position_sort_keys(segments: np.ndarray) -> np.ndarray:
    return (
        np.unique(segments["doc_id"], return_inverse=True)[1] << 32 | segments["place"]
    )


def _min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    group_mins = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(group_mins, group_ids, values)
    return group_mins[group_ids]
