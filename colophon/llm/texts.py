"""Columnar text storage in a single byte buffer, so tasks avoid creating a Python object per word."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from colophon.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slices,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Gathering needs an 8-byte index per byte, so it is batched to limit memory use.
_GATHER_BYTES = 1 << 17


def _make_translation_table(separators: str, lower_case: bool) -> bytes:
    uppercase = string.ascii_uppercase if lower_case else ""
    return bytes.maketrans(
        (separators + uppercase).encode(),
        (" " * len(separators) + uppercase.lower()).encode(),
    )


# Translation tables for tokenization. All map separators to spaces; the last two also lowercase A-Z.
PRESERVE_CASE = _make_translation_table(string.whitespace, lower_case=False)
LOWER_CASE = _make_translation_table(string.whitespace, lower_case=True)
WITHOUT_PUNCTUATION = _make_translation_table(
    string.whitespace + string.punctuation, lower_case=True
)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at every offset, including ``len(data)``, as a zero-padded uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Texts:
    """An array of byte strings, where element ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build from an Arrow string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary())
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.BinaryArray:
        offsets = pa.array(self.offsets).cast(pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.data)]
        )

    def decoded(self) -> list[str]:
        """Decode the texts to Python strings, using replacement characters for invalid UTF-8."""
        return [text.decode(errors="replace") for text in self.to_arrow().to_pylist()]

    def take(self, indices: np.ndarray) -> Self:
        return self.of(self.to_arrow().take(indices))

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> Self:
        """Extract byte ranges from the buffer. Ranges may overlap."""
        lengths = stops - starts
        chunks = [
            self.data[concat_ranges(starts[batch], lengths[batch])]
            for batch in slices(lengths, _GATHER_BYTES)
        ]
        return type(self)(
            np.concatenate([self.data[:0], *chunks]), lengths_to_offsets(lengths)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text that is deterministic across processes."""
        lengths = self.lengths
        limb_counts = np.maximum((lengths + 7) >> 3, 1)
        limb_offsets = lengths_to_offsets(limb_counts)
        byte_offsets = concat_ranges(0, limb_counts) << 3
        limbs = uint64_windows(self.data)[
            np.repeat(self.offsets[:-1], limb_counts) + byte_offsets
        ]
        last_indices = limb_offsets[1:] - 1
        limbs[last_indices] &= _LOW_BYTE_MASKS[lengths - byte_offsets[last_indices]]
        limbs += byte_offsets.view(np.uint64) * GOLDEN_RATIO_64
        sums = np.diff(np.cumsum(mix64(limbs))[last_indices], prepend=np.uint64(0))
        return mix64(sums + lengths.view(np.uint64))

    def words(self, translation_table: bytes) -> "Words":
        """Normalize the texts with ``translation_table`` and split them into words."""
        terminated = self.of(pc.binary_join_element_wise(self.to_arrow(), b"", b" "))
        data = np.frombuffer(
            terminated.data.tobytes().translate(translation_table), np.uint8
        )
        is_extra_space = data == _SPACE
        is_extra_space[1:] &= data[:-1] == _SPACE
        data = data[~is_extra_space]
        text_offsets = terminated.offsets - np.searchsorted(
            np.flatnonzero(is_extra_space), terminated.offsets
        )
        word_offsets = np.append(0, np.flatnonzero(data == _SPACE) + 1)
        return Words(
            Texts(data, word_offsets), np.searchsorted(word_offsets, text_offsets)
        )


@dataclass(frozen=True)
class Words:
    """Word tokens for a batch of texts, each with one trailing space. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    spelled: Texts
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def joined(self) -> Texts:
        """Return each text as the concatenation of its words."""
        return Texts(self.spelled.data, self.spelled.offsets[self.bounds])

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> Texts:
        """Extract word ranges as texts. Ranges may overlap."""
        return self.spelled.cut(
            self.spelled.offsets[starts], self.spelled.offsets[stops]
        )
