"""Score documents with a hidden Markov language model that is trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words followed by an end token. The most frequent words
get dedicated HMM symbols. Every other word is emitted as one of a few hundred word classes, chosen
by its first two bytes, and then drawn from that class by its add-one smoothed frequency. Unseen words
share one pseudocount per class. This keeps the model size fixed while still using every word's count.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only the most frequent words are
broadcast; counts for the rest come from a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    slices,
)
from colophon.llm.frames import broadcast, split_batches, document_id, text_bytes
from colophon.llm.hidden_markov import HiddenMarkovModel
from colophon.llm.scratch import ScratchStore
from colophon.llm.texts import LOWER_CASE, Texts
from colophon.operators.joins import lookup

_END_SYMBOL = 0
_WORD_CLASSES = 509
_FIRST_WORD_SYMBOL = 1 + _WORD_CLASSES
_SYMBOL_DTYPE = np.dtype("<u2")
_MAX_BROADCAST_WORD_LENGTH = 64
_TOKENIZE_BATCH_BYTES = 2 << 20
_CHUNKS_PER_COUNT = 8
_TRAINING_TOKENS = 1 << 17
_SCORING_TOKENS = 1 << 21


@dataclass(frozen=True)
class ModelOptions:
    """Language model settings.

    The top ``word_symbols`` words get dedicated symbols, and the top ``broadcast_words`` are broadcast to avoid a join.
    Training processes ``segment_tokens`` tokens of each text at a time, which affects speed but not the result.
    """

    states: int = 8
    iterations: int = 6
    word_symbols: int = 16_000
    broadcast_words: int = 250_000
    segment_tokens: int = 256
    seed: int = 0

    def __post_init__(self):
        if _FIRST_WORD_SYMBOL + self.word_symbols > np.iinfo(_SYMBOL_DTYPE).max:
            raise ValueError("There are more symbols than 16 bits can number")


@dataclass(frozen=True)
class _Lexicon:
    """The top words and their counts, by descending frequency. The first ``own`` have dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    own: int


def score_documents(
    docs: DataFrame, held_out: Column, options: ModelOptions = ModelOptions()
) -> DataFrame:
    """Train on the rows where ``held_out`` is false, and score all rows.

    Returns one row per input row: ``doc_id``, ``held_out`` (null is treated as true), ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, and two log10 probabilities of the text:
    ``base_score`` under an add-one unigram model, and ``score`` under the hidden Markov model.
    A null or empty text contains only the end token. Duplicate rows are counted separately. Without training
    rows, all tokens are unknown and ``score`` comes from the model's prior. Scaling prevents underflow on
    very long texts. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    scratch = ScratchStore(docs.sparkSession)
    rows = docs.select(
        document_id(), F.coalesce(held_out, F.lit(True)).alias("held_out"), text_bytes()
    )
    partial_counts = (
        rows.filter("NOT held_out")
        .select("text")
        .mapInArrow(_count_words, "word binary, count long")
    )
    vocabulary = scratch.store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )

    lexicon = _build_lexicon(vocabulary, options)
    symbol_counts, symbol_sizes = _count_symbol_tokens(vocabulary, lexicon)
    n_train_tokens = int(symbol_counts.sum())
    n_end_tokens = int(symbol_counts[_END_SYMBOL])
    lexicon_broadcast = broadcast(
        spark, (lexicon, np.log10(symbol_counts + symbol_sizes + 1))
    )
    encoded = rows.mapInArrow(
        lambda batches: _encode(batches, *lexicon_broadcast.value), _ENCODED_SCHEMA
    )
    encoded = scratch.store(encoded.withColumn("row", F.monotonically_increasing_id()))

    model = HiddenMarkovModel.random(symbol_counts, options.states, options.seed)
    for _ in range(options.iterations):
        model = _reestimate(
            model,
            encoded.filter("NOT held_out").select("symbols"),
            options.segment_tokens,
        )

    log_likelihood = _likelihood(broadcast(spark, model)).alias("path")
    scored = encoded.select(
        "row",
        "doc_id",
        "held_out",
        "n_tokens",
        "known",
        "log_counts",
        "log_choices",
        log_likelihood,
    )
    scored = scored.join(
        _aggregate_rare_words(encoded, vocabulary), "row", "left"
    ).fillna(0, ["rare_known", "rare_logs"])
    log_counts = F.col("log_counts") + F.col("rare_logs") + np.log10(n_end_tokens + 1)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.col("rare_known") + int(n_end_tokens > 0)).alias("n_known"),
        F.lit(n_train_tokens).cast("long").alias("train_tokens"),
        (
            log_counts
            - F.col("n_tokens") * np.log10(n_train_tokens + symbol_sizes.sum() + 1)
        ).alias("base_score"),
        (F.col("path") + F.col("log_choices") + F.col("rare_logs")).alias("score"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts. Words include a trailing space, and the empty word represents the end token."""

    def count_per_chunk() -> Iterator[pa.Table]:
        for chunk in split_batches(batches, "text", _TOKENIZE_BATCH_BYTES):
            words, counts = (
                Texts.of(chunk["text"])
                .words(LOWER_CASE)
                .spelled.to_arrow()
                .value_counts()
                .flatten()
            )
            end_token_counts = pa.table({"word": [b""], "count": [len(chunk)]})
            yield pa.concat_tables(
                [pa.table({"word": words, "count": counts}), end_token_counts]
            )

    for tables in batched(count_per_chunk(), _CHUNKS_PER_COUNT):
        totals = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.select(["word", "count_sum"]).rename_columns(
            ["word", "count"]
        ).to_batches()


def _build_lexicon(vocabulary: DataFrame, options: ModelOptions) -> _Lexicon:
    short_words = vocabulary.filter(
        F.length("word").between(1, _MAX_BROADCAST_WORD_LENGTH)
    )
    # Find the minimum qualifying count from a histogram to avoid sorting the whole vocabulary.
    histogram = (
        short_words.groupBy("count")
        .agg(F.count("*"))
        .orderBy(F.desc("count"))
        .limit(options.broadcast_words)
    )
    counts, words = (column.to_numpy() for column in histogram.toArrow().columns)
    min_count = counts[np.cumsum(words) - words < options.broadcast_words].min(
        initial=np.iinfo(np.int64).max
    )
    top_words = (
        short_words.filter(F.col("count") >= int(min_count))
        .orderBy(F.desc("count"), "word")
        .limit(options.broadcast_words)
    )
    words, counts = top_words.toArrow().columns
    return _Lexicon(
        Texts.of(words).to_arrow(),
        counts.to_numpy(),
        min(options.word_symbols, len(counts)),
    )


def _count_symbol_tokens(
    vocabulary: DataFrame, lexicon: _Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct training token counts for each symbol."""
    prefix = F.conv(F.hex(F.substring("word", 1, 2)), 16, 10).cast("int")
    symbol = F.when(F.length("word") == 0, _END_SYMBOL).otherwise(
        1 + prefix % _WORD_CLASSES
    )
    counts, sizes = np.zeros((2, _FIRST_WORD_SYMBOL + lexicon.own), np.int64)
    for symbol_id, count, size in (
        vocabulary.groupBy(symbol).agg(F.sum("count"), F.count("*")).collect()
    ):
        counts[symbol_id], sizes[symbol_id] = count, size
    top_counts = lexicon.counts[: lexicon.own]
    classes = _word_classes(Texts.of(lexicon.words[: lexicon.own]))
    np.subtract.at(counts, classes, top_counts)
    np.subtract.at(sizes, classes, 1)
    counts[_FIRST_WORD_SYMBOL:], sizes[_FIRST_WORD_SYMBOL:] = top_counts, 1
    return counts, sizes


def _word_classes(words: Texts) -> np.ndarray:
    starts = words.offsets[:-1]
    return (
        1
        + (words.data[starts].astype(np.int32) << 8 | words.data[starts + 1])
        % _WORD_CLASSES
    )


_ENCODED_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, known long, log_counts double, log_choices double, "
    "symbols binary, rare_words array<binary>"
)


def _encode(
    batches: Iterator[pa.RecordBatch], lexicon: _Lexicon, log_normalizers: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Encode each text as symbols, with aggregates for lexicon words and a list of out-of-lexicon (rare) words.

    ``log_counts`` sums log10(count + 1), and ``log_choices`` sums the log10 probability of each word given its class.
    """
    log_counts = np.log10(np.append(lexicon.counts, 0) + 1)
    for chunk in split_batches(batches, "text", _TOKENIZE_BATCH_BYTES):
        words = Texts.of(chunk["text"]).words(LOWER_CASE)
        tokens = words.spelled.to_arrow()
        text_indices = parent_indices(words.counts)
        ranks = (
            pc.index_in(tokens, lexicon.words).fill_null(len(lexicon.words)).to_numpy()
        )
        in_class = ranks >= lexicon.own
        is_rare = ranks == len(lexicon.words)
        symbols = np.where(
            in_class, _word_classes(words.spelled), _FIRST_WORD_SYMBOL + ranks
        )
        in_class_log_probs = np.where(
            in_class, log_counts[ranks] - log_normalizers[symbols], 0
        )
        sequences = np.insert(
            symbols.astype(_SYMBOL_DTYPE), words.bounds[1:], _END_SYMBOL
        )
        rare_offsets = lengths_to_offsets(is_rare)[words.bounds]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "n_tokens": words.counts + 1,
                "known": words.counts - np.diff(rare_offsets),
                "log_counts": np.bincount(
                    text_indices, log_counts[ranks], len(chunk)
                ).astype(float),
                "log_choices": np.bincount(
                    text_indices, in_class_log_probs, len(chunk)
                ).astype(float),
                "symbols": Texts(
                    sequences.view(np.uint8),
                    lengths_to_offsets(words.counts + 1) * _SYMBOL_DTYPE.itemsize,
                ).to_arrow(),
                "rare_words": to_list_array(tokens.filter(is_rare), rare_offsets),
            }
        )


def _reestimate(
    model: HiddenMarkovModel, sequences: DataFrame, segment_tokens: int
) -> HiddenMarkovModel:
    """Run one Baum-Welch iteration, summing expected counts per partition and then across partitions in a shuffle."""
    n_states = len(model.initial)
    model_broadcast = broadcast(sequences.sparkSession, model)
    shape = (1 + n_states + len(model.emissions), n_states)
    state_columns = [f"state_{state}" for state in range(n_states)]

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            for part in slices(
                pc.binary_length(batch["symbols"]).to_numpy(),
                _TRAINING_TOKENS * _SYMBOL_DTYPE.itemsize,
            ):
                counts += model_broadcast.value.expected_counts(
                    *_unpack_sequences(batch["symbols"][part]), segment_tokens
                )
        row_indices = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [row_indices, *counts[row_indices].T], ["line", *state_columns]
        )

    partial_counts = sequences.mapInArrow(
        run_e_step,
        ", ".join(["line long", *(f"{name} double" for name in state_columns)]),
    )
    row_indices, *sums = (
        partial_counts.groupBy("line").sum(*state_columns).toArrow().columns
    )
    model_broadcast.destroy()
    counts = np.zeros(shape)
    counts[row_indices.to_numpy()] = np.column_stack(sums)
    return HiddenMarkovModel.from_counts(counts)


def _likelihood(model: Broadcast) -> Column:
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in slices(
                pc.binary_length(batch).to_numpy(),
                _SCORING_TOKENS * _SYMBOL_DTYPE.itemsize,
            ):
                yield pa.array(
                    model.value.log10_likelihoods(*_unpack_sequences(batch[part]))
                )

    return F.arrow_udf(score, "double")("symbols")


def _unpack_sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    packed = Texts.of(column)
    return packed.data.view(_SYMBOL_DTYPE), packed.lengths // _SYMBOL_DTYPE.itemsize


def _aggregate_rare_words(encoded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    known_words = lookup(
        encoded.select("row", F.explode("rare_words").alias("word")),
        vocabulary,
        ["word"],
    )
    log_count_sum = F.sum(F.log10(F.col("count") + 1))
    return known_words.groupBy("row").agg(
        F.count("*").alias("rare_known"), log_count_sum.alias("rare_logs")
    )
