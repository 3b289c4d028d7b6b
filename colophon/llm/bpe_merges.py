"""Vectorized byte-pair merges over a batch of pre-tokenized text pieces.

Pieces of similar length are bucketed into a padded matrix of token ids. Each iteration merges the
leftmost lowest-rank pair in every row, shifts the remaining ids left, and drops finished rows.
"""

from collections.abc import Mapping

import numpy as np

from colophon.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from colophon.llm.texts import Texts

# Sentinel used both as row padding and as the rank of a pair that cannot be merged.
_NO_RANK = np.iinfo(np.int32).max
_EMPTY_SLOT = np.uint64(np.iinfo(np.uint64).max)
# One merge per iteration is quadratic in the row width, so longer pieces are merged individually.
_MAX_MATRIX_WIDTH = 512


class PairRanks:
    """Open-addressing hash table mapping a pair of token ids to the merged token's rank, which is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys, self._ranks = np.full(1 << self._bits, _EMPTY_SLOT), np.full(
            1 << self._bits, _NO_RANK, np.int32
        )
        keys, slots = self._locate(left, right)
        while len(keys):
            is_free = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or ``_NO_RANK`` if it cannot be merged."""
        keys, slots = self._locate(left.ravel(), right.ravel())
        slot_keys = self._keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != _EMPTY_SLOT))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self._keys)
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != _EMPTY_SLOT)]
        return self._ranks[slots].reshape(left.shape)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.uint64) << 32 | right.astype(np.uint64)
        return keys, (keys * GOLDEN_RATIO_64 >> 64 - self._bits).view(np.int64)


def merge_pieces(
    pieces: Texts, byte_ids: np.ndarray, pair_ranks: PairRanks
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges and return the flattened token ids and the token count of each piece."""
    ids = byte_ids[pieces.data]
    lengths = pieces.lengths
    # Bucket widths grow by about 25% to limit padding overhead.
    buckets = np.ceil(np.log(np.maximum(lengths, 1)) / np.log(1.25))
    is_batchable = (lengths > 1) & (lengths <= _MAX_MATRIX_WIDTH)
    for bucket in np.unique(buckets[is_batchable]):
        rows = np.flatnonzero(is_batchable & (buckets == bucket))
        positions = concat_ranges(pieces.offsets[rows], lengths[rows])
        mask = np.arange(lengths[rows].max() + 1) < lengths[rows, None]
        matrix = np.full(mask.shape, _NO_RANK, np.int32)
        matrix[mask] = ids[positions]
        ids[positions] = _merge_rows(matrix, pair_ranks)[mask]
    for row in np.flatnonzero(lengths > _MAX_MATRIX_WIDTH):
        piece = ids[pieces.offsets[row] : pieces.offsets[row + 1]]
        merged = _merge_long_row(np.append(piece, np.int32(_NO_RANK)), pair_ranks)
        piece[: len(merged)], piece[len(merged) :] = merged, _NO_RANK
    is_token = ids != _NO_RANK
    return ids[is_token], np.diff(lengths_to_offsets(is_token)[pieces.offsets])


def _merge_rows(ids: np.ndarray, pair_ranks: PairRanks) -> np.ndarray:
    """Merge each row until no mergeable pairs remain.

    Every row must end in padding. ``ranks[:, i]`` is the rank of the pair in columns ``i`` and ``i + 1``.
    """
    result, source_rows = np.full_like(ids, _NO_RANK), np.arange(len(ids))
    ranks = pair_ranks.of(ids, np.roll(ids, -1, axis=1))
    while len(ids):
        columns = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(ids)), columns]
        if (done := merged == _NO_RANK).any():
            result[source_rows[done], : ids.shape[1]] = ids[done]
            ids, ranks, source_rows, columns, merged = (
                array[~done] for array in (ids, ranks, source_rows, columns, merged)
            )
        shift_mask = np.arange(ids.shape[1] - 1) > columns[:, None]
        rows = np.arange(len(ids))
        ids, ranks = np.where(shift_mask, ids[:, 1:], ids[:, :-1]), np.where(
            shift_mask, ranks[:, 1:], ranks[:, :-1]
        )
        ids[rows, columns] = merged
        ranks[rows, columns] = pair_ranks.of(merged, ids[rows, columns + 1])
        # For the first column, index -1 wraps around to the trailing padding.
        ranks[rows, columns - 1] = pair_ranks.of(ids[rows, columns - 1], merged)
    return result


def _merge_long_row(ids: np.ndarray, pair_ranks: PairRanks) -> np.ndarray:
    """Merge a single row like ``_merge_rows``, applying successive merges of the same rank in one iteration."""
    ranks = pair_ranks.of(ids, np.roll(ids, -1))
    while (rank := ranks.min()) != _NO_RANK:
        positions = np.flatnonzero(ranks == rank)
        run_lengths = np.diff(run_offsets(positions - np.arange(len(positions))))
        positions = positions[concat_ranges(0, run_lengths) % 2 == 0]
        # Stop after the first merge that creates a lower-rank pair, because that pair must be merged next.
        merged = np.full(len(positions), rank)
        left_ids = np.where(
            np.diff(positions, prepend=-3) == 2, rank, ids[positions - 1]
        )
        creates_lower_rank = (
            np.minimum(
                pair_ranks.of(left_ids, merged),
                pair_ranks.of(merged, ids[positions + 2]),
            )
            < rank
        )
        positions = (
            positions[: creates_lower_rank.argmax() + 1]
            if creates_lower_rank.any()
            else positions
        )

        ids[positions] = rank
        ids = np.delete(ids, positions + 1)
        ranks = np.delete(ranks, positions + 1)
        positions -= np.arange(len(positions))
        changed = np.concatenate([positions - 1, positions])
        ranks[changed] = pair_ranks.of(ids[changed], ids[changed + 1])
    return ids[:-1]
