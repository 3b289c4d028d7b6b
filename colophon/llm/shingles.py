"""Build word shingle sets and compute their min-max hash signatures and exact overlaps."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from colophon.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    factorize,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    rolling_hashes,
    run_offsets,
)
from colophon.llm.texts import Words


@dataclass(frozen=True)
class ShingleSets:
    """Sorted 64-bit hashes of each text's distinct shingles. Set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``.

    A text shorter than the shingle width produces one shingle, and a text with no words produces none.
    """

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: Words, width: int) -> Self:
        counts = _shingle_counts(words, width)
        offsets = lengths_to_offsets(counts)
        padded = np.append(words.spelled.hashes(), np.zeros(width - 1, np.uint64))
        hashes = rolling_hashes(padded, width)[concat_ranges(words.bounds[:-1], counts)]
        short_indices = np.flatnonzero((words.counts < width) & (counts > 0))
        hashes[offsets[short_indices]] = words.joined().take(short_indices).hashes()
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_run_start = np.zeros(len(hashes) + 1, bool)
        is_run_start[run_offsets(hashes)] = is_run_start[offsets] = True
        return cls(
            hashes[is_run_start[:-1]], lengths_to_offsets(is_run_start[:-1])[offsets]
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def signatures(self, permutations: int, seed: int) -> np.ndarray:
        """Return each set's minimum hash under every permutation, followed by the maximums. Empty sets get zeros.

        The minimum and the maximum each match between two sets with probability equal to their Jaccard similarity,
        so one hash evaluation yields two estimates (Ji, Li, Yan, Tian and Zhang, 2013).
        """
        multipliers, xor_masks = np.random.default_rng(seed).integers(
            1 << 32, size=(2, permutations), dtype=np.uint32
        )
        is_nonempty = self.sizes > 0
        values = self.hashes.astype(np.uint32)
        starts = self.offsets[:-1][is_nonempty]
        permuted = np.empty_like(values)
        extrema = np.zeros((2, permutations, len(starts)), np.uint32)
        for min_hashes, max_hashes, multiplier, xor_mask in zip(
            *extrema, multipliers | 1, xor_masks
        ):
            np.multiply(
                np.bitwise_xor(values, xor_mask, out=permuted), multiplier, out=permuted
            )
            np.minimum.reduceat(permuted, starts, out=min_hashes)
            np.maximum.reduceat(permuted, starts, out=max_hashes)
        signatures = np.zeros((len(is_nonempty), 2 * permutations), np.uint32)
        signatures[is_nonempty] = extrema.reshape(2 * permutations, len(starts)).T
        return signatures

    def band_keys(self, num_bands: int, rows_per_band: int, seed: int) -> np.ndarray:
        """Hash each LSH band of each set's signature. No band contains both the min and the max of one permutation."""
        signatures = self.signatures(
            max((num_bands * rows_per_band + 1) // 2, rows_per_band), seed
        )[:, : num_bands * rows_per_band]
        keys = np.arange(num_bands, dtype=np.uint64)
        for row in range(rows_per_band):
            keys = mix64(keys * GOLDEN_RATIO_64 + signatures[:, row::rows_per_band])
        return keys.view(np.int64)

    def parities(self, bitmap_words: int) -> np.ndarray:
        """Return a parity bitmap of 64-bit words for each set, in which every shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference
        (Sandes, Teodoro and Melo, 2020).
        """
        num_bits = 64 * bitmap_words
        num_sets = len(self.sizes)
        flips = np.bincount(
            parent_indices(self.sizes) * num_bits
            + (self.hashes % num_bits).view(np.int64),
            minlength=num_sets * num_bits,
        )
        return np.packbits(flips & 1).view(np.int64).reshape(num_sets, bitmap_words)


def compute_overlap_sizes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle intersection and union sizes for each text in the first half and its counterpart in the second.

    Shingles are compared by their words, not by hashes.
    """
    counts = _shingle_counts(words, width)
    num_pairs = len(words.counts) // 2
    text_indices = parent_indices(counts)
    starts = concat_ranges(words.bounds[:-1], counts)
    word_ids = factorize(words.spelled.to_arrow()) + 1
    ends = words.bounds[1:][text_indices]
    shingle_ids = text_indices % max(num_pairs, 1)
    word_bits = int(word_ids.max(initial=0)).bit_length()
    for offset in range(width):
        if int(shingle_ids.max(initial=0)).bit_length() + word_bits > 62:
            shingle_ids = factorize(shingle_ids)
        shingle_ids = shingle_ids << word_bits | word_ids.take(
            starts + offset, mode="clip"
        ) * (starts + offset < ends)
    shingle_ids = factorize(shingle_ids)
    is_first_half = text_indices < num_pairs
    in_first, in_second = np.zeros((2, shingle_ids.max(initial=-1) + 1), bool)
    in_first[shingle_ids[is_first_half]] = in_second[shingle_ids[~is_first_half]] = True
    pair_indices = np.empty(len(in_first), np.int64)
    pair_indices[shingle_ids] = np.where(
        is_first_half, text_indices, text_indices - num_pairs
    )
    return np.bincount(
        pair_indices[in_first & in_second], minlength=num_pairs
    ), np.bincount(pair_indices, minlength=num_pairs)


def _shingle_counts(words: Words, width: int) -> np.ndarray:
    return np.maximum(words.counts - width + 1, words.counts > 0)
