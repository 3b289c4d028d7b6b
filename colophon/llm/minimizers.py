"""Minimizer keys for sliding byte windows. Identical windows always share a key, and adjacent ones usually do.

A window's *minimizer* is the minimum hash over its k-grams, where k is about two thirds of the window size.
"""

from dataclasses import dataclass

import numpy as np

from colophon.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges, run_offsets
from colophon.llm.texts import Texts, uint64_windows

_HASH_BATCH_BYTES = 1 << 15


@dataclass(frozen=True)
class MinimizerRuns:
    """Runs of ``windows`` consecutive windows starting at byte offset ``first``, each with its minimizer fingerprint."""

    fingerprints: np.ndarray
    first: np.ndarray
    windows: np.ndarray


def find_minimizer_runs(texts: Texts, window_size: int) -> MinimizerRuns:
    """Group each text's windows into runs of at most ``window_size`` windows. The size must be at least 8 bytes."""
    minimizers = _compute_minimizers(texts.data, window_size)
    offsets = texts.offsets
    window_ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[run_offsets(minimizers)] = is_boundary[offsets] = is_boundary[
        window_ends
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    is_within_text = boundaries[:-1] < np.repeat(
        window_ends, np.diff(np.searchsorted(boundaries, offsets))
    )
    starts = boundaries[:-1][is_within_text]
    ends = boundaries[1:][is_within_text]

    # Split long runs, since the minimizer of periodic text never changes.
    n_chunks = (ends - starts + window_size - 1) // window_size
    chunk_starts = (
        np.repeat(starts, n_chunks) + concat_ranges(0, n_chunks) * window_size
    )
    return MinimizerRuns(
        mix64(minimizers[chunk_starts]),
        chunk_starts,
        np.minimum(np.repeat(ends, n_chunks) - chunk_starts, window_size),
    )


def _compute_minimizers(data: np.ndarray, window_size: int) -> np.ndarray:
    kgram_size = max(window_size // 12, 1) * 8
    kgrams_per_window = window_size - kgram_size + 1
    limbs = uint64_windows(data)
    minimizers = np.empty(max(len(data) - window_size + 1, 0), np.uint64)
    for start in range(0, len(minimizers), _HASH_BATCH_BYTES):
        stop = min(start + _HASH_BATCH_BYTES, len(minimizers))
        limb_hashes = mix64(limbs[start : stop + window_size - 8].copy())
        n_kgrams = stop - start + kgrams_per_window - 1
        hashes = limb_hashes[:n_kgrams]
        for shift in range(8, kgram_size, 8):
            hashes = hashes * GOLDEN_RATIO_64 + limb_hashes[shift : shift + n_kgrams]
        covered = 1
        while covered < kgrams_per_window:
            step = min(covered, kgrams_per_window - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        minimizers[start:stop] = hashes
    return minimizers
