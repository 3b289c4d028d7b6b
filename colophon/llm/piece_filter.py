"""Find candidate start positions for approximate passage matches, with no false negatives.

Each passage is split into two-word segments. An edit affects at most one segment, so of any ``edits + n`` segments
``n`` stay intact, all shifted by nearly the same amount from their positions in the passage. Each passage is indexed
by its rarest segments only, so a text hits few index entries regardless of the number of passages. A window
that contains these segments must also contain enough of the passage's words.
"""

from collections.abc import Iterator

import numpy as np

from colophon.llm.arrays import (
    HashFilter,
    mix64,
    factorize,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    rolling_hashes,
    slices,
)
from colophon.llm.cgk import Sequences

_MIN_INTACT_SEGMENTS = 3
_HITS_PER_BATCH = 1 << 18
# Each hit is packed into one sort key: passage index in the high bits, implied start position in the low bits.
_POSITION_BITS = 36


class SegmentFilter:
    """Index of each passage's rarest segments. Passages must be non-empty, with ``edits`` below half their length.

    Every match of passage ``i`` starts within ``reaches[i]`` words of one of its candidates from ``places``.
    """

    def __init__(self, passages: Sequences, edits: np.ndarray):
        segment_sizes = np.where(passages.lengths // 2 > edits, 2, 1)
        segment_counts = passages.lengths // segment_sizes
        passage_indices = parent_indices(segment_counts)
        offsets = concat_ranges(0, segment_counts) * segment_sizes[passage_indices]
        is_bigram = segment_sizes[passage_indices] == 2
        starts = passages.starts[passage_indices] + offsets
        words = np.append(passages.words, np.uint64(0))
        hashes = np.where(
            is_bigram,
            rolling_hashes(words, 2)[starts],
            rolling_hashes(words, 1)[starts],
        )

        word_freqs = _frequencies(words)
        by_rarity = np.lexsort(
            [
                word_freqs[starts] * word_freqs[starts + is_bigram],
                _frequencies(hashes),
                passage_indices,
            ]
        )
        self._edits = edits
        self._needed = np.minimum(segment_counts - edits, _MIN_INTACT_SEGMENTS)
        selected = by_rarity[
            concat_ranges(lengths_to_offsets(segment_counts)[:-1], edits + self._needed)
        ]
        selected = selected[np.argsort(hashes[selected])]
        self._hashes = hashes[selected]
        self._passages = passage_indices[selected]
        self._shifts = offsets[selected]
        self._sizes, self._filter = np.unique(segment_sizes).tolist(), HashFilter(
            self._hashes
        )
        self._lengths = passages.lengths
        self._gap = 4 * int(passages.lengths.max(initial=0))
        self._words = HashFilter(
            _hash_passage_words(passages, np.arange(len(passages)))
        )
        self.reaches = edits + -(-edits // 2)

    def places(
        self, documents: Sequences
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of candidates as (document indices, passage indices, word positions).

        Positions are relative to the start of the document and may be negative.
        """
        for size in self._sizes:
            hashes = rolling_hashes(documents.words, size)
            starts = np.flatnonzero(self._filter.may_have(hashes))
            starts = starts[np.argsort(hashes[starts])]
            for candidates in self._places(documents, starts, hashes[starts]):
                has_enough_words = self._has_enough_words(documents, *candidates)
                yield tuple(column[has_enough_words] for column in candidates)

    def _places(
        self, documents: Sequences, starts: np.ndarray, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        # Pad positions between documents so that hits from different documents are never counted together.
        doc_offsets = documents.starts + self._gap * np.arange(1, len(documents) + 1)
        starts = starts + self._gap * np.searchsorted(documents.starts, starts, "right")
        first = np.searchsorted(hashes, self._hashes)
        counts = np.searchsorted(hashes, self._hashes, "right") - first
        matched = np.flatnonzero(counts)
        hits_per_passage = np.bincount(
            self._passages[matched], counts[matched], len(self._edits)
        ).astype(np.int64)
        for batch in slices(hits_per_passage, _HITS_PER_BATCH):
            entries = matched[
                (self._passages[matched] >= batch.start)
                & (self._passages[matched] < batch.stop)
            ]
            base_keys = (self._passages[entries] << _POSITION_BITS) - self._shifts[
                entries
            ]
            hits = np.sort(
                np.repeat(base_keys, counts[entries])
                + starts[concat_ranges(first[entries], counts[entries])]
            )
            passage_indices = hits >> _POSITION_BITS
            last = np.arange(len(hits)) + self._needed[passage_indices] - 1
            has_enough_hits = (last < len(hits)) & (
                hits.take(last, mode="clip") - hits <= self._edits[passage_indices]
            )
            passage_indices, positions = np.divmod(
                hits[has_enough_hits], 1 << _POSITION_BITS
            )
            doc_indices = (
                np.searchsorted(doc_offsets - self._gap // 2, positions, "right") - 1
            )
            # Periodic text yields a candidate at every word, so merge neighbouring positions into their midpoint.
            positions += self._edits[passage_indices] // 2 - (
                positions - doc_offsets[doc_indices]
            ) % (self._edits[passage_indices] + 1)
            distinct = np.unique(
                passage_indices << _POSITION_BITS | positions, return_index=True
            )[1]
            yield doc_indices[distinct], passage_indices[distinct], (
                positions - doc_offsets[doc_indices]
            )[distinct]

    def _has_enough_words(
        self,
        documents: Sequences,
        doc_indices: np.ndarray,
        passage_indices: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        lengths = self._lengths[passage_indices]
        margins = self.reaches[passage_indices]
        windows = documents[doc_indices].between(
            positions - margins, positions + lengths + margins
        )
        cumulative_matches = lengths_to_offsets(
            self._words.may_have(_hash_passage_words(windows, passage_indices))
        )[lengths_to_offsets(windows.lengths)]
        return np.diff(cumulative_matches) >= lengths - self._edits[passage_indices]


def _hash_passage_words(
    sequences: Sequences, passage_indices: np.ndarray
) -> np.ndarray:
    """Hash each word together with the passage index of its sequence."""
    salts = np.repeat(passage_indices, sequences.lengths).view(np.uint64)
    return mix64(
        mix64(sequences.words[concat_ranges(sequences.starts, sequences.lengths)])
        + salts
    )


def _frequencies(values: np.ndarray) -> np.ndarray:
    codes = factorize(values)
    return np.bincount(codes)[codes]
