"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. All filters use the same hash functions
and are stored transposed, one bit per language in each slot, so that one lookup returns a bitmask
of all languages that contain an n-gram. A text is assigned the language with the most hits, after
correcting for the false positives expected from each filter's fill rate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colophon.errors import RejectedInput
from colophon.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    rolling_hashes,
    to_struct_array,
)
from colophon.llm.frames import (
    broadcast,
    split_batches,
    map_texts,
    text_bytes,
    with_struct_fields,
)
from colophon.llm.scratch import temporary_scratch
from colophon.llm.texts import Texts

UNDETERMINED = "und"
MAX_LANGUAGES = 512
_NGRAM_ORDERS = (1, 3, 5)
_HASH_FUNCTIONS = 3
_SLOTS_PER_NGRAM = 12
# Exclude n-grams that are over this many times more frequent in another language: likely quotations or mislabelled text.
_FOREIGN_RATIO = 4
# Reject a match if the text's hit rate on the longest n-grams falls this far below the expected rate.
# Allow this many standard errors on top of the margin, since a short text can score low by chance.
_FOREIGN_MARGIN = 0.5
_STANDARD_ERRORS = 3
# A text that matches no single language may be multilingual, so it is rechecked in passages of this size.
_PASSAGE_BYTES = 256
_SPACE = ord(" ")
_COUNT_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit ``i % 8`` of ``slices[i // 8, slot]`` stores that slot of the filter for ``languages[i]``.
    ``usual_shares[i]`` is the filter's expected hit rate on the longest n-grams of unseen text in that language.
    """

    languages: tuple[str, ...]
    slices: np.ndarray
    false_positive_rates: np.ndarray
    usual_shares: np.ndarray | float = 0.0

    @classmethod
    def of(
        cls, ngrams: dict[str, np.ndarray], expected_hit_rates: np.ndarray | float = 0.0
    ) -> Self:
        """Build the filters from each language's n-gram hashes."""
        max_ngrams = max([1, *map(len, ngrams.values())])
        num_slots = 1 << math.ceil(math.log2(max_ngrams * _SLOTS_PER_NGRAM))
        slices = np.zeros((math.ceil(len(ngrams) / 8), num_slots), np.uint8)
        fill_rates = []
        for lang_index, hashes in enumerate(ngrams.values()):
            plane = slices[lang_index // 8]
            bit = 1 << lang_index % 8
            for slots in _bloom_slots(hashes, num_slots):
                plane[slots] |= bit
            fill_rates.append(np.count_nonzero(plane & bit) / num_slots)
        return cls(
            tuple(ngrams),
            slices,
            np.array(fill_rates) ** _HASH_FUNCTIONS,
            expected_hit_rates,
        )

    def predict(self, texts: Texts) -> pa.StructArray:
        """Return the predicted language (``lang_pred``) and ``score`` for each text."""
        hit_rates, totals = self._shares(self._tallies(texts))
        # The extra UNDETERMINED column is selected only when there are no n-grams or no languages.
        best_indices = np.column_stack(
            [hit_rates, np.where(totals > 0, -np.inf, np.inf)]
        ).argmax(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(
            lang_pred=labels.take(best_indices),
            score=hit_rates.max(axis=1, initial=0).clip(0, 1),
        )

    def rejections(self, texts: Texts, min_score: float) -> pa.StringArray:
        """Why each text is in no learned language; null if the whole of it fits one, or most of its passages do."""
        is_match, has_letters = self._fits(texts, min_score)
        unmatched = np.flatnonzero(has_letters & ~is_match)
        passage_counts = np.maximum(texts.lengths[unmatched] // _PASSAGE_BYTES, 1)
        text_indices = np.repeat(unmatched, passage_counts)
        repeated_counts = np.repeat(passage_counts, passage_counts)
        starts, stops = (
            texts.offsets[text_indices]
            + concat_ranges(n, passage_counts)
            * texts.lengths[text_indices]
            // repeated_counts
            for n in (0, 1)
        )
        passage_is_match, passage_has_letters = self._fits(
            texts.cut(starts, stops), min_score
        )
        is_match |= 2 * np.bincount(
            text_indices, passage_is_match, len(texts)
        ) > np.bincount(text_indices, passage_has_letters, len(texts))
        return pa.array(
            np.where(has_letters, "no learned language", "no letters"),
            pa.string(),
            mask=is_match,
        )

    def _fits(self, texts: Texts, min_score: float) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: texts meeting their best language's score and long n-gram thresholds, and texts with letters."""
        counts_by_order = self._tallies(texts)
        (hit_rates, totals), (long_hit_rates, long_totals) = self._shares(
            counts_by_order
        ), self._shares(counts_by_order[-1:])
        if not self.languages:
            return np.zeros(len(texts), bool), totals > 0
        thresholds = np.maximum(self.usual_shares - _FOREIGN_MARGIN, 0)
        std_errors = np.sqrt(
            thresholds * (1 - thresholds) / np.maximum(long_totals, 1)[:, None]
        )
        is_match = (hit_rates.clip(0, 1) >= min_score) & (
            long_hit_rates.clip(0, 1) >= thresholds - _STANDARD_ERRORS * std_errors
        )
        return (totals > 0) & is_match[
            np.arange(len(texts)), hit_rates.argmax(axis=1)
        ], totals > 0

    def _tallies(self, texts: Texts) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's per-language hit counts and total n-gram count, for each n-gram order."""
        return [
            (
                self._count_hits(hashes, text_indices, len(texts)),
                np.bincount(text_indices, minlength=len(texts)),
            )
            for hashes, text_indices in _hash_ngrams(texts)
        ]

    def _shares(
        self, counts_by_order: list[tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's false-positive-corrected hit rate per language and its n-gram count over the given orders."""
        hits, totals = map(sum, zip(*counts_by_order))
        fp_rates = self.false_positive_rates
        return (hits / np.maximum(totals, 1)[:, None] - fp_rates) / (
            1 - fp_rates
        ), totals

    def _count_hits(
        self, hashes: np.ndarray, text_indices: np.ndarray, text_count: int
    ) -> np.ndarray:
        slots_by_hash = _bloom_slots(hashes, self.slices.shape[1])
        mask_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        hits = np.zeros((text_count, len(self.slices), 8))
        for plane_index, plane in enumerate(self.slices):
            masks = np.bitwise_and.reduce([plane[slots] for slots in slots_by_hash])
            histogram = np.bincount(
                text_indices * 256 + masks, minlength=text_count * 256
            )
            hits[:, plane_index] = histogram.reshape(text_count, 256) @ mask_bits
        return hits.reshape(text_count, 8 * len(self.slices))[:, : len(self.languages)]


def train_language_filters(
    labelled: DataFrame, sample_bytes: int = 16 << 20, ngrams_per_language: int = 50_000
) -> LanguageFilters:
    """Train the filters on the ``text`` and ``lang`` columns, skipping rows where either is null.

    Languages with more than ``sample_bytes`` of text are downsampled to about that size by text hash.
    Each filter stores up to ``ngrams_per_language`` of the most frequent n-grams in its sample.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels. Returns empty filters
    if the ``lang`` column is missing.
    """
    if "lang" not in labelled.columns:
        return LanguageFilters.of({})
    rows = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select(
        F.col("lang").cast("string"), text_bytes()
    )
    lang_sizes = (
        rows.groupBy("lang")
        .agg(F.sum(F.length("text")).alias("size"))
        .filter("size > 0")
    )
    lang_sizes = lang_sizes.orderBy(F.desc("size"), "lang").take(MAX_LANGUAGES + 1)
    if len(lang_sizes) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    if not lang_sizes:
        return LanguageFilters.of({})

    fractions = F.create_map(
        *(
            F.lit(value)
            for lang, size in lang_sizes
            for value in (lang, sample_bytes / size)
        )
    )
    sample = rows.filter(
        F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
        < fractions[F.col("lang")]
    )
    counts = sample.mapInArrow(
        _count_ngrams, "lang string, ngram long, count long, is_long boolean"
    )
    with temporary_scratch(labelled.sparkSession) as scratch:
        counts = scratch.store(
            counts.groupBy("lang", "ngram", "is_long").agg(
                F.sum("count").alias("count")
            )
        )
        profiles = _select_typical_ngrams(counts, ngrams_per_language).toArrow()
    trained_langs = profiles["lang"].to_pylist()
    profiles = profiles.take(
        pa.array(
            [
                trained_langs.index(lang)
                for lang, _ in lang_sizes
                if lang in trained_langs
            ],
            pa.int64(),
        )
    )
    ngrams = {
        lang.as_py(): hashes.values.to_numpy().view(np.uint64)
        for lang, hashes, _ in zip(*profiles.columns)
    }
    return LanguageFilters.of(ngrams, profiles["usual_share"].to_numpy())


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the estimated fraction of the text's n-grams typical of that language.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the filters are empty.
    Ties go to the language with the most training text. Each row is classified independently, without
    truncation or a shuffle. Other columns are preserved, and empty input returns no rows.
    """
    filters_bc = broadcast(docs.sparkSession, filters)
    return with_struct_fields(
        docs,
        map_texts(
            lambda texts: filters_bc.value.predict(texts),
            "lang_pred string, score double",
        ),
    )


def screen_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.4
) -> DataFrame:
    """Add each text's ``rejection``: 'no letters', 'no learned language', or null if it is in learned languages.

    A text needs a score of ``min_score``. Languages of one script share their letters and many short n-grams, so
    that alone does not tell an unlearned one. A text is also rejected if far fewer of its longest n-grams are known
    than in held-out text of its best language; one of a few words says too little for that. A text that changes
    between learned languages stays.

    Raises ``RejectedInput`` if there are texts with letters but no language was learned, which would reject them all.
    """
    if (
        not filters.languages
        and not docs.filter(F.col("text").rlike(r"\p{L}")).isEmpty()
    ):
        raise RejectedInput(
            "No language was learned, so every text would go; give some rows a lang"
        )
    filters_bc = broadcast(docs.sparkSession, filters)
    return docs.withColumn(
        "rejection",
        map_texts(
            lambda texts: filters_bc.value.rejections(texts, min_score), "string"
        ),
    )


def drop_unidentified(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.4
) -> DataFrame:
    """Return the documents that pass ``screen_languages``, unchanged."""
    screened = screen_languages(
        docs.select(F.struct("*").alias("row"), "text"), filters, min_score
    )
    return screened.filter("rejection IS NULL").select("row.*")


def _select_typical_ngrams(counts: DataFrame, max_ngrams: int) -> DataFrame:
    """Return one row per language with at most ``max_ngrams`` n-grams. No group exceeds one language's sample.

    ``usual_share`` is a leave-one-out estimate of the hit rate on the longest n-grams, so singletons count as misses.
    """
    lang_window = Window.partitionBy("lang")
    stats = counts.withColumn("rate", F.col("count") / F.sum("count").over(lang_window))
    long_total = F.sum(F.when(F.col("is_long"), F.col("count"))).over(lang_window)
    stats = stats.withColumn(
        "share",
        F.when(F.expr("is_long AND count > 1"), F.col("count") / long_total).otherwise(
            0
        ),
    )
    stats = stats.withColumn(
        "place", F.row_number().over(lang_window.orderBy(F.desc("count"), "ngram"))
    )
    top_ngrams = stats.filter(F.col("place") <= max_ngrams).withColumn(
        "top", F.max("rate").over(Window.partitionBy("ngram"))
    )
    typical_ngrams = top_ngrams.filter(F.col("rate") * _FOREIGN_RATIO >= F.col("top"))
    return typical_ngrams.groupBy("lang").agg(
        F.collect_list("ngram"), F.sum("share").alias("usual_share")
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(
        (batch.sort_by("lang") for batch in batches), "text", _COUNT_BATCH_BYTES
    ):
        labels = chunk["lang"].dictionary_encode()
        for lang_index, lang in enumerate(labels.dictionary):
            texts = Texts.of(
                chunk["text"].filter(labels.indices.to_numpy() == lang_index)
            )
            for order, (hashes, _) in zip(_NGRAM_ORDERS, _hash_ngrams(texts)):
                ngrams, counts = np.unique(hashes.view(np.int64), return_counts=True)
                langs = pa.repeat(lang, len(ngrams))
                is_long = pa.repeat(order == _NGRAM_ORDERS[-1], len(ngrams))
                yield pa.record_batch(
                    {
                        "lang": langs,
                        "ngram": ngrams,
                        "count": counts,
                        "is_long": is_long,
                    }
                )


def _bloom_slots(hashes: np.ndarray, num_slots: int) -> list[np.ndarray]:
    """Compute each n-gram's Bloom filter slots using double hashing."""
    base = hashes.view(np.int64)
    step = (hashes >> 32 | 1).view(np.int64)
    return [(base + i * step) & (num_slots - 1) for i in range(_HASH_FUNCTIONS)]


def _hash_ngrams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the hashes and text indices of all n-grams that contain a letter."""
    characters, text_indices = _extract_letters(texts)
    for order in _NGRAM_ORDERS:
        hashes = rolling_hashes(characters, order)
        ngram_text_indices = text_indices[: len(hashes)]
        is_valid = (
            characters != _SPACE
            if order == 1
            else ngram_text_indices == text_indices[order - 1 :]
        )
        yield hashes[is_valid], ngram_text_indices[is_valid]


def _extract_letters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased letters, with one space before and after each word, and each character's text index."""
    padded = [f" {text} " for text in texts.decoded()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    code_point_counts = np.bincount(code_points)
    lowercase_table = np.full(len(code_point_counts), _SPACE, np.uint64)
    for code_point in np.flatnonzero(code_point_counts):
        if chr(code_point).isalpha():
            lowercase_table[code_point] = ord(chr(code_point).lower()[0])
    characters = lowercase_table[code_points]
    lengths = np.array([len(text) for text in padded], np.int64)
    keep_mask = characters != _SPACE
    keep_mask[1:] |= characters[:-1] != _SPACE
    keep_mask[lengths_to_offsets(lengths)[:-1]] = True
    return characters[keep_mask], parent_indices(lengths)[keep_mask]
