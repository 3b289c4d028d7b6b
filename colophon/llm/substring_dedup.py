"""Deduplicate word sequences across a corpus using fixed-block anchors.

Each document is split into non-overlapping blocks of half a window, so every window contains a full
block. Only these blocks are indexed, and the index is probed with the block-sized n-gram at every word
position. Block matches are extended word by word in both directions. Extensions of adjacent blocks
overlap and merge into maximal exact repeats.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.llm.anchored_repeats import Anchors, find_repeats
from colophon.llm.arrays import factorize, parent_indices, concat_ranges, rolling_hashes
from colophon.llm.packs import PACK_BYTES, TokenizedTexts, remove_duplicate_spans
from colophon.llm.texts import PRESERVE_CASE, Texts

MAX_WINDOW = 1_000


def remove_duplicate_word_spans(
    docs: DataFrame, window: int = 20, pack_bytes: int = PACK_BYTES
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the input.

    Occurrences are ordered by ``doc_id`` (nulls last), then by word position, so identical rows are not
    deduplicated against each other. Words are split on ASCII whitespace and compared without
    normalization. Null texts have no words, and texts shorter than the window keep all their words.

    Returns one row per input row: ``doc_id``, ``n_words``, ``spans`` (removed word ranges, end
    exclusive) and ``text`` (remaining words joined by single spaces). Texts are never truncated,
    other columns are ignored, and empty input produces no rows.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"A window has 1 to {MAX_WINDOW} words")
    strategy = _BlockAnchors(window)
    deduped_df = remove_duplicate_spans(
        docs, strategy.units, partial(find_repeats, strategy), window, pack_bytes
    )
    text = F.rtrim(F.col("kept").cast("string"))
    return deduped_df.select(
        "doc_id", F.col("n_units").alias("n_words"), "spans", text.alias("text")
    )


@dataclass(frozen=True)
class _BlockAnchors:
    window: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def units(self, texts: Texts) -> TokenizedTexts:
        words = texts.words(PRESERVE_CASE)
        return TokenizedTexts(words.joined(), words.bounds, words.spelled.offsets)

    def anchors(self, tokens: TokenizedTexts) -> Anchors:
        """Return an anchor per ``block``-word n-gram, covering the windows where it would be the first full block."""
        last_window = np.diff(tokens.bounds) - self.window
        counts = np.where(last_window >= 0, last_window + self.block, 0)
        positions = concat_ranges(0, counts)
        starts = concat_ranges(tokens.bounds[:-1], counts)
        anchor_offsets = np.minimum(positions, self.block - 1)
        n_windows = (
            anchor_offsets
            + 1
            - np.maximum(positions - np.repeat(last_window, counts), 0)
        )
        hashes = rolling_hashes(
            Texts(tokens.texts.data, tokens.offsets).hashes(), self.block
        )
        return Anchors(
            hashes[starts],
            positions % self.block == 0,
            starts - anchor_offsets,
            n_windows,
            anchor_offsets,
        )

    def window_classes(
        self, segments: Texts, anchor_ids: np.ndarray, anchor_offsets: np.ndarray
    ) -> np.ndarray:
        """Assign windows to equivalence classes by extending all block matches and splitting where words differ."""
        words = segments.words(PRESERVE_CASE)
        token_ids = factorize(words.spelled.to_arrow())
        hits = words.bounds[:-1] + anchor_offsets

        def extend_matches(offsets: range) -> np.ndarray:
            classes = [anchor_ids]
            for offset in offsets:
                # Classes beyond a segment boundary are arbitrary, but no window reads them.
                classes.append(
                    factorize(
                        classes[-1] << 32 | token_ids.take(hits + offset, mode="clip")
                    )
                )
            return np.array(classes)

        left = extend_matches(range(-1, -self.block, -1))
        right = extend_matches(range(self.window))
        counts = words.counts - self.window + 1
        segment_ids = parent_indices(counts)
        left_lengths = anchor_offsets[segment_ids] - concat_ranges(0, counts)
        extensions = factorize(
            left[left_lengths, segment_ids] << 32
            | right[self.window - left_lengths, segment_ids]
        )
        return extensions * self.block + left_lengths
