"""Locality-sensitive hashing (LSH) of word sequences under edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step
emits the current word and advances if a random bit derived from that word and step is set. Two walks
misaligned by an edit quickly resynchronize, so a small edit distance maps to a small Hamming
distance. Each hash then samples bits from an embedding (Zhang and Zhang, 2017).
"""

from dataclasses import dataclass
from itertools import product

import numpy as np

from colophon.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slices,
)

# A hash samples about 16 bits per coordinate. Walks agree over contiguous spans, so nearby coordinates are used.
_SAMPLED_COORDINATES = 4
_STEPS_PER_SPAN = 16
_HASHES_PER_WALK = 8
_WALKS_PER_ROUND = 2
_MAX_ROUNDS = 128
_TRIALS_PER_PATTERN = 200
_CELLS_PER_BATCH = 1 << 20
# Pairs of edit layout and edit types. A type is the output length per word: 0 deletes, 1 substitutes, 2 inserts.
_EDIT_PATTERNS = [
    ("scattered", (0, 1, 2)),
    *product(("even", "block", "leading"), ((0,), (1,), (2,))),
]


@dataclass(frozen=True)
class Sequences:
    """Ragged array of word hashes, where sequence ``i`` is ``words[starts[i]:starts[i] + lengths[i]]``."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, indices: np.ndarray | slice) -> "Sequences":
        return Sequences(self.words, self.starts[indices], self.lengths[indices])

    def padded(self, width: int) -> np.ndarray:
        """Return a zero-padded matrix with one row per sequence."""
        matrix = np.zeros((len(self), width), np.uint64)
        matrix[np.arange(width) < self.lengths[:, None]] = self.words[
            concat_ranges(self.starts, self.lengths)
        ]
        return matrix

    def between(self, starts: np.ndarray, stops: np.ndarray) -> "Sequences":
        """Slice each sequence, clipping the range to its bounds."""
        starts = starts.clip(0, self.lengths)
        stops = stops.clip(0, self.lengths)
        return Sequences(self.words, self.starts + starts, stops - starts)

    def windows(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> np.ndarray:
        """Return one zero-padded window per sequence. Out-of-bounds positions get hashes that match no word."""
        positions = starts[:, None] + np.arange(width)
        in_bounds = (positions >= 0) & (positions < self.lengths[:, None])
        words = self.words.take(self.starts[:, None] + positions, mode="clip")
        return np.where(
            in_bounds, words, mix64(positions.view(np.uint64) + GOLDEN_RATIO_64)
        ) * (np.arange(width) < lengths[:, None])


class WalkHashes:
    """LSH functions for similar-length items and item-sized windows, grouped into rounds of random walks.

    Rounds are added until the target ``recall`` is reached for every simulated edit pattern, with the
    maximum number of ``edits`` applied to each sampled item.
    """

    def __init__(self, items: Sequences, edits: np.ndarray, recall: float, seed: int):
        self._random = np.random.default_rng(seed)
        self._shortest = int(items.lengths.min())
        self._width = int(items.lengths.max()) + 1
        self._rounds = []
        sample_indices = self._random.integers(
            len(items), size=_TRIALS_PER_PATTERN * len(_EDIT_PATTERNS)
        )
        texts, estimated_starts = _apply_edit_patterns(
            items[sample_indices], edits[sample_indices], self._random
        )
        missed = np.arange(len(sample_indices))
        # Target half the allowed miss rate to leave a margin for sampling error with so few trials.
        while (
            np.bincount(missed % len(_EDIT_PATTERNS), minlength=1).max()
            > (1 - recall) / 2 * _TRIALS_PER_PATTERN
        ):
            if len(self._rounds) == _MAX_ROUNDS:
                raise ValueError(
                    f"{_MAX_ROUNDS} rounds of walks do not reach a recall of {recall} with so many edits"
                )
            self._rounds.append(self._new_round())
            trials = (
                items[sample_indices[missed]],
                edits[sample_indices[missed]],
                texts[missed],
                estimated_starts[missed],
            )
            missed = missed[~self.collide(*trials, first_round=len(self._rounds) - 1)]

    def collide(
        self,
        items: Sequences,
        max_shifts: np.ndarray,
        texts: Sequences,
        starts: np.ndarray,
        first_round: int = 0,
    ) -> np.ndarray:
        """Check if each item shares a hash with a window of its text starting within ``max_shifts`` of ``starts``."""
        has_collision = np.zeros(len(items), bool)
        window_counts = 2 * max_shifts + 1
        for round_params in self._rounds[first_round:]:
            pending = np.flatnonzero(~has_collision)
            for batch in slices(
                window_counts[pending] * round_params[0].size, _CELLS_PER_BATCH // 4
            ):
                indices = pending[batch]
                rows = parent_indices(window_counts[indices])
                window_starts = concat_ranges(
                    starts[indices] - max_shifts[indices], window_counts[indices]
                )
                windows = texts[indices[rows]].windows(
                    window_starts, items.lengths[indices[rows]], self._width
                )
                is_equal = (
                    _hashes(windows, *round_params)
                    == _hashes(items[indices].padded(self._width), *round_params)[
                        :, rows
                    ]
                )
                has_collision[indices[rows[is_equal.any(axis=0)]]] = True
        return has_collision

    def _new_round(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Generate the per-step salts, sampled coordinates and bit masks for one round."""
        # A walk takes two steps per word on average.
        num_steps = 2 * self._shortest
        shape = (_SAMPLED_COORDINATES, _WALKS_PER_ROUND, _HASHES_PER_WALK)
        salts = (
            self._random.integers(
                1 << 63, size=(num_steps, _WALKS_PER_ROUND, 1), dtype=np.uint64
            )
            << 1
            | 1
        )
        span = min(_STEPS_PER_SPAN, num_steps)
        coordinates = self._random.integers(span, size=shape)
        coordinates += self._random.integers(num_steps - span + 1, size=shape[1:])
        bits = self._random.integers(1 << 64, size=(2, *shape, 1), dtype=np.uint64)
        return salts, coordinates, bits[0] & bits[1]


def _hashes(
    matrix: np.ndarray, salts: np.ndarray, coordinates: np.ndarray, masks: np.ndarray
) -> np.ndarray:
    """Return one round's hashes with shape ``(hashes, sequences)``. Walks never advance on zero padding."""
    words = matrix.ravel()
    positions = np.tile(np.arange(len(matrix)) * matrix.shape[1], (_WALKS_PER_ROUND, 1))
    embeddings = np.empty((len(salts), *positions.shape), np.uint64)
    for step_words, step_salts in zip(embeddings, salts):
        step_words[:] = words[positions]
        positions += (step_words * step_salts >> 63).view(np.int64)
    hashes = np.zeros((_WALKS_PER_ROUND, _HASHES_PER_WALK, len(matrix)), np.uint64)
    for steps, mask in zip(coordinates, masks):
        hashes = hashes * GOLDEN_RATIO_64 + (
            embeddings[steps, np.arange(_WALKS_PER_ROUND)[:, None]] & mask
        )
    return hashes.reshape(-1, len(matrix))


def min_edit_distances(items: Sequences, regions: Sequences) -> np.ndarray:
    """Return each item's minimum Levenshtein distance to any contiguous span of the corresponding region."""
    distances = np.zeros(len(items), np.int64)
    width = int(regions.lengths.max(initial=0))
    columns = np.arange(width + 1, dtype=np.int32)[:, None]
    for batch in slices(np.full(len(items), width + 1), _CELLS_PER_BATCH // 8):
        lengths = items.lengths[batch]
        region_words = regions[batch].padded(width).T
        costs = np.zeros((width + 1, len(lengths)), np.int32)
        for prefix_length, words in enumerate(items[batch].padded(lengths.max()).T, 1):
            costs[1:], costs[0] = (
                np.minimum(costs[1:] + 1, costs[:-1] + (region_words != words)),
                prefix_length,
            )
            costs = np.minimum.accumulate(costs - columns) + columns
            distances[batch][lengths == prefix_length] = costs[
                :, lengths == prefix_length
            ].min(axis=0)
    return distances


def _apply_edit_patterns(
    items: Sequences, edits: np.ndarray, rng: np.random.Generator
) -> tuple[Sequences, np.ndarray]:
    """Apply ``_EDIT_PATTERNS`` to the items in round-robin order.

    Return the edited sequences and their start offsets, each estimated from a random anchor word.
    """
    texts, estimated_starts = [], []
    for i, (start, length, num_edits) in enumerate(
        zip(items.starts, items.lengths, edits)
    ):
        layout, edit_types = _EDIT_PATTERNS[i % len(_EDIT_PATTERNS)]
        if layout == "scattered":
            positions = rng.permutation(length)[:num_edits]
        elif layout == "even":
            positions = (np.arange(num_edits) * length + rng.integers(length)) // max(
                num_edits, 1
            )
        else:
            positions = np.arange(num_edits) + (
                rng.integers(length - num_edits + 1) if layout == "block" else 0
            )
        repeat_counts = np.ones(length, np.int64)
        repeat_counts[positions] = np.take(
            edit_types, rng.integers(len(edit_types), size=num_edits)
        )
        words = np.repeat(items.words[start : start + length], repeat_counts)
        offsets = lengths_to_offsets(repeat_counts)
        words[offsets[positions[repeat_counts[positions] > 0]]] *= GOLDEN_RATIO_64
        texts.append(words)
        estimated_starts.append(offsets[anchor := rng.integers(length)] - anchor)
    lengths = np.array(list(map(len, texts)))
    return Sequences(
        np.concatenate(texts), lengths_to_offsets(lengths)[:-1], lengths
    ), np.array(estimated_starts)
