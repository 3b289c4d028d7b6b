"""Compute the CRC-32 of every word n-gram using an Aho-Corasick automaton over the distinct words.

Each distinct word is a pattern, delimited on both sides so that it matches only whole words. Its payload is
its CRC and length. A scan emits payloads in text order, and because CRCs are linear, those of adjacent words can
be combined into the CRC of the n-gram. Each word is therefore hashed once, and n-gram strings are never built.
"""

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np

from colophon.llm.arrays import lengths_to_offsets, parent_indices
from colophon.llm.texts import Texts

# Every non-alphanumeric ASCII character is a word delimiter.
_DELIMITERS = bytes(code for code in range(128) if not chr(code).isalnum())
_TRANSLATION_TABLE = bytes.maketrans(
    _DELIMITERS + string.ascii_uppercase.encode(),
    b" " * len(_DELIMITERS) + string.ascii_lowercase.encode(),
)
# The automaton allocates one node per byte and frees nodes recursively, so longer words are hashed directly.
_MAX_PATTERN_BYTES = 1_024


@dataclass(frozen=True)
class Payloads:
    """Per-word ``crcs`` and byte ``lengths``, and per-text word ``counts``, for a batch of texts."""

    crcs: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def runs(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and CRCs of the space-joined n-grams, for each n from 1 to ``max_words``."""
        text_indices = parent_indices(self.counts)
        crcs = self.crcs
        yield text_indices, crcs
        for offset in range(1, max_words):
            prefix_crcs = combine_crcs(
                crcs[:-1], np.uint32(zlib.crc32(b" ")), np.ones_like(crcs[:-1])
            )
            crcs = combine_crcs(prefix_crcs, self.crcs[offset:], self.lengths[offset:])
            within_text = text_indices[offset:] == text_indices[: len(crcs)]
            yield text_indices[offset:][within_text], crcs[within_text]


def scan_words(texts: Texts) -> Payloads:
    """Build an automaton from the ASCII-lowercased words of the texts, and scan the texts with it."""
    words = texts.words(_TRANSLATION_TABLE)
    word_array = words.spelled.to_arrow()
    is_long = words.spelled.lengths > _MAX_PATTERN_BYTES
    automaton = ahocorasick.Automaton()
    # Latin-1 maps each byte to one character. Each word already includes its trailing delimiter.
    for word in word_array.unique().to_pylist():
        if len(word) <= _MAX_PATTERN_BYTES:
            automaton.add_word(" " + word.decode("latin-1"), _encode_payload(word))

    payloads = np.empty(len(word_array), np.int64)
    payloads[is_long] = [
        _encode_payload(word) for word in word_array.filter(is_long).to_pylist()
    ]
    if len(automaton):
        automaton.make_automaton()
        matches = automaton.iter(" " + words.spelled.data.tobytes().decode("latin-1"))
        payloads[~is_long] = np.fromiter(map(itemgetter(1), matches), np.int64)
    lengths = payloads >> 32
    bounds = np.searchsorted(lengths_to_offsets(lengths + 1), words.joined().offsets)
    return Payloads(payloads.astype(np.uint32), lengths, np.diff(bounds))


def combine_crcs(
    left_crcs: np.ndarray, right_crcs: np.ndarray, right_lengths: np.ndarray
) -> np.ndarray:
    """Compute the CRCs of concatenated string pairs from the CRCs of both sides and the right side's length.

    Each left CRC is shifted by the byte length of the right string, in power-of-two steps.
    """
    byte_values = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    table = byte_values >> 8
    table[0] = [zlib.crc32(b"\0", value) ^ zlib.crc32(b"\0") for value in range(256)]
    shifted = left_crcs.copy()
    for bit in range(int(right_lengths.max(initial=0)).bit_length()):
        indices = np.flatnonzero(right_lengths >> bit & 1)
        shifted[indices] = _shift_crcs(table, shifted[indices])
        table = _shift_crcs(table, table)
    return shifted ^ right_crcs


def _shift_crcs(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return (
        table[0][crcs & 0xFF]
        ^ table[1][crcs >> 8 & 0xFF]
        ^ table[2][crcs >> 16 & 0xFF]
        ^ table[3][crcs >> 24]
    )


def _encode_payload(word: bytes) -> int:
    return len(word) - 1 << 32 | zlib.crc32(word[:-1])
