"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a fixed set of landmark words.

A word's features are its fixed-length character subsequences. Each occurrence is down-weighted for every character
it skips, so a word with inserted characters remains similar to the original. Landmarks are stored in an inverted
index keyed by subsequence, so the cost per word depends on its length rather than on the number of landmarks.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow.compute as pc

from colophon.llm.arrays import (
    GOLDEN_RATIO_64,
    HashFilter,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    slices,
)
from colophon.llm.texts import Texts

# Each occurrence is packed into one integer sort key: word index, subsequence hash and gap count.
_HASH_BITS, _GAP_BITS = 44, 4
_WORD_BITS = 64 - _HASH_BITS - _GAP_BITS
_BATCH_BYTES = 1 << 13
_MIN_EIGENVALUE = 1e-6


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel over subsequences of ``length`` characters, counting word start and end markers as characters.

    An occurrence skips at most ``max_gaps`` characters, each of which multiplies its weight by ``decay``. The kernel
    is the cosine similarity of two feature vectors raised to ``degree``, or 0 if a word is too short to have features.
    """

    length: int = 4
    max_gaps: int = 2
    decay: float = 0.8
    degree: int = 2

    def __post_init__(self):
        if (
            min(self.length, self.degree) < 1
            or not 0 <= self.max_gaps < 1 << _GAP_BITS
            or not 0 < self.decay <= 1
        ):
            raise ValueError(
                "Give a positive length and degree, up to 15 gaps, and a decay above 0 and up to 1"
            )

    def features(self, words: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse L2-normalized feature vectors as (word indices, subsequence hashes, values).

        Words must not contain spaces.
        """
        padded = Texts.of(
            pc.binary_join_element_wise(b"", words.to_arrow(), b"", b" ")
        ).data.tobytes()
        codes = np.frombuffer(
            padded.decode(errors="replace").encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        word_ends = np.flatnonzero(codes == ord(" "))[1::2]
        word_ids = parent_indices(np.diff(word_ends, prepend=-1))
        remaining_chars, codes = word_ends[word_ids] - np.arange(len(codes)), mix64(
            codes
        )

        occurrences = []
        for gaps in range(self.max_gaps + 1 if self.length > 1 else 1):
            last_offset = self.length + gaps - 1
            starts = np.flatnonzero(remaining_chars >= last_offset)
            characters = [codes[starts + offset] for offset in range(last_offset + 1)]
            base_keys = word_ids[starts].view(np.uint64) << 64 - _WORD_BITS | gaps
            for inner_offsets in combinations(
                range(1, last_offset), max(self.length - 2, 0)
            ):
                hashes = characters[0] * GOLDEN_RATIO_64
                for offset in (*inner_offsets, last_offset):
                    hashes += characters[offset]
                    hashes *= GOLDEN_RATIO_64
                occurrences.append(hashes >> 64 - _HASH_BITS << _GAP_BITS | base_keys)

        occurrences = np.sort(np.concatenate(occurrences))
        weights = (self.decay ** np.arange(1 << _GAP_BITS))[
            occurrences.view(np.int64) & (1 << _GAP_BITS) - 1
        ]
        group_starts = run_offsets(occurrences >> _GAP_BITS)[:-1]
        values = np.add.reduceat(weights, group_starts)
        feature_keys = occurrences[group_starts]
        word_ids = (feature_keys >> 64 - _WORD_BITS).view(np.int64)
        values /= np.sqrt(np.bincount(word_ids, values * values))[word_ids]
        return word_ids, feature_keys >> _GAP_BITS << 64 - _HASH_BITS, values


class Landmarks:
    """Reference words, indexed by subsequence for kernel evaluation against other words."""

    def __init__(self, words: Texts, kernel: SubsequenceKernel):
        self.words, self._kernel = words, kernel
        batches = [
            (rows.start, *kernel.features(batch))
            for rows, batch in _split_into_batches(words)
        ]
        word_ids, hashes, values = map(
            np.concatenate, zip(*((offset + i, h, v) for offset, i, h, v in batches))
        )
        order = np.argsort(hashes, kind="stable")
        self._numbers = word_ids[order]
        self._values = values[order]
        self._hashes, self._counts = np.unique(hashes, return_counts=True)
        self._starts, self._filter = lengths_to_offsets(self._counts), HashFilter(
            self._hashes
        )

    def __len__(self) -> int:
        return len(self.words)

    def summed_kernels(self, words: Texts) -> np.ndarray:
        """Return each landmark's kernel values summed over ``words``."""
        batch_kernels = (
            self._kernels(batch) for _, batch in _split_into_batches(words)
        )
        return sum(
            np.bincount(landmark_ids, values, len(self))
            for _, landmark_ids, values in batch_kernels
        )

    def expansion(self, words: Texts, coefficients: np.ndarray) -> np.ndarray:
        """Return each word's kernel values summed over the landmarks, weighted by ``coefficients``."""
        sums = np.zeros(len(words))
        for rows, batch in _split_into_batches(words):
            word_ids, landmark_ids, values = self._kernels(batch)
            sums[rows] = np.bincount(
                word_ids, values * coefficients[landmark_ids], len(batch)
            )
        return sums

    def projection(self) -> np.ndarray:
        """Return the Nystroem map from landmark kernel values to vectors whose dot products approximate the kernel."""
        gram = np.zeros((len(self), len(self)))
        for rows, batch in _split_into_batches(self.words):
            word_ids, landmark_ids, values = self._kernels(batch)
            gram[rows.start + word_ids, landmark_ids] = values
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        above_threshold = eigenvalues > _MIN_EIGENVALUE
        return eigenvectors[:, above_threshold] / np.sqrt(eigenvalues[above_threshold])

    def _kernels(self, words: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nonzero kernel entries as (word indices, landmark indices, values)."""
        word_ids, hashes, values = self._kernel.features(words)
        candidates = np.flatnonzero(self._filter.may_have(hashes))
        list_ids = np.minimum(
            np.searchsorted(self._hashes, hashes[candidates]), len(self._hashes) - 1
        )
        counts = self._counts[list_ids] * (self._hashes[list_ids] == hashes[candidates])
        matches = np.repeat(candidates, counts)
        postings = concat_ranges(self._starts[list_ids], counts)
        # Packing each pair and its product index into one sort key is several times faster than argsort.
        pairs = np.sort(
            word_ids[matches] * len(self) + self._numbers[postings] << 32
            | np.arange(len(matches))
        )
        products = values[matches] * self._values[postings]
        group_starts = run_offsets(pairs >> 32)[:-1]
        cosines = np.add.reduceat(products[pairs & 0xFFFFFFFF], group_starts)
        return (
            *np.divmod(pairs[group_starts] >> 32, max(len(self), 1)),
            cosines**self._kernel.degree,
        )


def _split_into_batches(words: Texts) -> list[tuple[slice, Texts]]:
    """Split words into batches whose working arrays fit in the CPU cache. Always return at least one batch."""
    column = words.to_arrow()
    return [
        (rows, Texts.of(column[rows]))
        for rows in list(slices(words.lengths + 2, _BATCH_BYTES)) or [slice(0, 0)]
    ]
