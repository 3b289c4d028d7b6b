"""Tokenize text into sentences and words, normalizing words obfuscated with punctuation or spaces."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from colophon.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from colophon.llm.texts import Texts

MAX_WORD_BYTES = 64
MAX_SENTENCE_WORDS = 32

_TERMINATORS = ".!?"
_SEPARATORS = ' \t\v\f\r,;:/\\|"()[]{}<>='
_IGNORED_PUNCTUATION = "".join(
    sorted(set(string.punctuation) - set(_TERMINATORS + _SEPARATORS))
)
_TRANSLATION_TABLE = bytes.maketrans(
    (_TERMINATORS + _SEPARATORS + _IGNORED_PUNCTUATION).encode(),
    b"." * len(_TERMINATORS)
    + b" " * len(_SEPARATORS)
    + b"-" * len(_IGNORED_PUNCTUATION),
)


@dataclass(frozen=True)
class Sentences:
    """Sentence ``i`` spans words ``word_bounds[i]:word_bounds[i + 1]``; ``text_bounds`` holds sentence offsets."""

    words: Texts
    word_bounds: np.ndarray
    text_bounds: np.ndarray

    def words_of(self, sentence_index: int) -> Texts:
        return self.words.take(
            np.arange(*self.word_bounds[sentence_index : sentence_index + 2])
        )

    def texts_of_words(self) -> np.ndarray:
        return parent_indices(np.diff(self.word_bounds[self.text_bounds]))


def split_sentences(texts: Texts) -> Sentences:
    """Lowercase valid UTF-8 texts and split them into sentences and words.

    A sentence ends at a line feed, or at ``.``, ``!`` or ``?`` followed by a space. ASCII punctuation inside a word
    is removed, and three or more consecutive single letters are merged into one word. Words and sentences that
    exceed the length limits are split into chunks.
    """
    lowercased = pc.utf8_lower(texts.to_arrow().view(pa.string()))
    terminated = Texts.of(pc.binary_join_element_wise(lowercased, "", "\n"))
    data = np.frombuffer(
        terminated.data.tobytes().translate(_TRANSLATION_TABLE).replace(b". ", b"\n "),
        np.uint8,
    )
    is_punctuation = (data == ord(".")) | (data == ord("-"))
    text_starts = terminated.offsets - np.searchsorted(
        np.flatnonzero(is_punctuation), terminated.offsets
    )
    data = data[~is_punctuation]

    is_letter = data > ord(" ")
    starts, stops = np.flatnonzero(np.diff(is_letter, prepend=False)).reshape(-1, 2).T
    line_ends = np.searchsorted(starts, np.flatnonzero(data == ord("\n")))
    line_indices = np.cumsum(np.bincount(line_ends, minlength=len(starts) + 1))[:-1]
    first_tokens = np.flatnonzero(
        ~_continues_spelling(stops - starts == 1, line_indices)
    )
    token_bounds = np.append(first_tokens, len(starts))

    offsets, first_chunks = _split_bounds(
        lengths_to_offsets(stops - starts)[token_bounds], MAX_WORD_BYTES
    )
    word_bounds, _ = _split_bounds(
        first_chunks[run_offsets(line_indices[first_tokens])], MAX_SENTENCE_WORDS
    )
    text_bounds = np.searchsorted(
        word_bounds, first_chunks[np.searchsorted(starts[first_tokens], text_starts)]
    )
    return Sentences(Texts(data[is_letter], offsets), word_bounds, text_bounds)


def _continues_spelling(
    is_single_letter: np.ndarray, line_indices: np.ndarray
) -> np.ndarray:
    """Flag every token except the first in each run of three or more single letters."""
    continues_run = np.zeros(len(is_single_letter) + 2, bool)
    continues_run[2:-1] = (
        is_single_letter[1:]
        & is_single_letter[:-1]
        & (line_indices[1:] == line_indices[:-1])
    )
    return continues_run[1:-1] & (continues_run[:-2] | continues_run[2:])


def _split_bounds(bounds: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Chunk ranges to at most ``max_length``. Return the new bounds and the indices of the original bounds in them."""
    chunk_counts = (np.diff(bounds) + max_length - 1) // max_length
    if chunk_counts.max(initial=1) == 1:
        return bounds, np.arange(len(bounds))
    return np.append(
        np.repeat(bounds[:-1], chunk_counts)
        + concat_ranges(0, chunk_counts) * max_length,
        bounds[-1],
    ), lengths_to_offsets(chunk_counts)
