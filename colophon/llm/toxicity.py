"""Score texts for toxicity using a support vector machine (SVM) with a subsequence string kernel.

The kernel between two sentences is the sum of ``string_kernel`` over all word pairs. It is approximated with
Nystroem landmarks: the words most associated with toxic texts, and the non-toxic words most similar to them. A
sentence's margin is therefore a sum over its words, and scoring requires no shuffle.

The SVM is trained on sentences with multiple-instance learning (Andrews et al., 2002): every sentence in a
non-toxic text is non-toxic, and a toxic text has at least one toxic sentence. In each round, tasks select the
highest-margin sentence from every text and the SVM is refitted on them. Toxic sentences are augmented with copies
obfuscated by letter insertion. A logistic regression on a text's top margins then produces the score.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.llm.arrays import mix64, parent_indices, to_struct_array
from colophon.llm.frames import (
    broadcast,
    split_batches,
    document_id,
    map_texts,
    text_bytes,
    with_struct_fields,
)
from colophon.llm.margins import fit_linear, log_loss, sigmoid, squared_hinge
from colophon.llm.scratch import temporary_scratch
from colophon.llm.sentences import Sentences, split_sentences
from colophon.llm.string_kernel import Landmarks, SubsequenceKernel
from colophon.llm.texts import Texts

log = logging.getLogger(__name__)

_TOP_SENTENCE_COUNT = 3
_MEMO_BITS = 21
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters. Up to ``sample_texts`` labelled texts per class are sampled by hash.

    ``cost`` is the SVM's C parameter, which trades off misclassification against margin width. Obfuscated copies
    are weighted by ``disguise_weight``. The SVM is fitted ``rounds`` times, using up to ``landmarks`` words.
    """

    sample_texts: int = 3_000
    landmarks: int = 1_024
    rounds: int = 2
    cost: float = 1.0
    disguise_weight: float = 0.5
    kernel: SubsequenceKernel = SubsequenceKernel()

    def __post_init__(self):
        if min(self.sample_texts, self.rounds) < 1 or not 2 <= self.landmarks <= 8_192:
            raise ValueError(
                "Training needs at least one text of each class, one round, and 2 to 8,192 landmarks"
            )


@dataclass
class SentenceSvm:
    """Sentence-level SVM whose margin is ``bias`` plus a weighted sum of the sentence's landmark kernel values."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float

    def word_margins(self, words: Texts) -> np.ndarray:
        """Return each word's contribution to its sentence's margin."""
        cache_keys, cache_values = self._memo
        hashes = words.hashes()
        slots = (hashes >> 64 - _MEMO_BITS).view(np.int64)
        margins = cache_values[slots]
        misses = np.flatnonzero(cache_keys[slots] != hashes)
        _, unique_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        margins[misses] = self.landmarks.expansion(
            words.take(misses[unique_indices]), self.coefficients
        )[inverse]
        cache_keys[slots[misses]], cache_values[slots[misses]] = (
            hashes[misses],
            margins[misses],
        )
        return margins

    def ranked(self, sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return sentence indices and margins, sorted by text and then by descending margin."""
        margins = np.add.reduceat(
            self.word_margins(sentences.words), sentences.word_bounds[:-1], dtype=float
        )
        order = np.lexsort([-margins, parent_indices(np.diff(sentences.text_bounds))])
        return order, margins[order] + self.bias

    def evidence(self, sentences: Sentences) -> np.ndarray:
        """Return how far each text's top margins exceed -1, below which a sentence is clearly non-toxic."""
        excess = np.append(np.maximum(self.ranked(sentences)[1] + 1, 0), 0)
        top_indices = sentences.text_bounds[:-1, None] + np.arange(_TOP_SENTENCE_COUNT)
        return excess[
            np.where(top_indices < sentences.text_bounds[1:, None], top_indices, -1)
        ]

    @cached_property
    def _memo(self) -> tuple[np.ndarray, np.ndarray]:
        """Fixed-size cache of the hashes and margins of recently seen words."""
        return np.zeros(1 << _MEMO_BITS, np.uint64), np.zeros(
            1 << _MEMO_BITS, np.float32
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level SVM and the logistic calibration that maps a text's top margins to a score."""

    machine: SentenceSvm
    slopes: np.ndarray
    intercept: float

    def scores(self, texts: Texts) -> np.ndarray:
        return sigmoid(
            (self.machine.evidence(split_sentences(texts)) * self.slopes).sum(axis=1)
            + self.intercept
        )


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> DataFrame:
    """Return ``text`` and ``toxic`` for a training sample of labelled documents, without shuffling the corpus.

    Rows of ``labels`` are deduplicated. Those with a null ``doc_id`` or a ``toxic`` other than 0 or 1 are ignored.
    """
    valid_labels = labels.select(document_id(), _label()).dropna().distinct()
    sampled_labels = _limit_per_class(
        valid_labels, F.xxhash64("doc_id"), config.sample_texts
    )
    return (
        docs.select(document_id(), "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )


def train_toxicity_model(
    labelled_df: DataFrame, config: ToxicityTrainingConfig = ToxicityTrainingConfig()
) -> ToxicityModel:
    """Train a model on rows of ``text`` (a sentence or a whole document) and its ``toxic`` label (1 or 0).

    Extra columns and rows with a null or invalid label are ignored. Rows are deduplicated, and null text is treated
    as empty. Both classes are weighted equally. If either class has no text containing a word, as with an empty
    input, a warning is logged and the returned model scores every text as 0.
    """
    spark = labelled_df.sparkSession
    with temporary_scratch(spark) as scratch:
        df = labelled_df.select(_valid_utf8_text(), _label()).withColumn(
            "key", F.xxhash64("text", "toxic")
        )
        df = scratch.store(df.filter("toxic IS NOT NULL"))
        sampled_keys = _limit_per_class(
            df.select("key", "toxic").distinct(), F.col("key"), config.sample_texts
        )
        selected_df = df.join(F.broadcast(sampled_keys.select("key")), "key")
        sample = scratch.store(
            selected_df.dropDuplicates(["key"]).repartition(
                spark.sparkContext.defaultParallelism
            )
        )
        word_counts = scratch.store(_word_counts(sample))
        if not all(
            totals := word_counts.agg(F.sum("toxic"), F.sum("harmless")).first()
        ):
            log.warning(
                "No text will count as toxic: training needs a toxic and a harmless text that each have a word"
            )
            empty_landmarks = Landmarks(
                Texts.of(pa.array([], pa.binary())), config.kernel
            )
            return ToxicityModel(
                SentenceSvm(empty_landmarks, np.empty(0), -1.0),
                np.zeros(_TOP_SENTENCE_COUNT),
                -np.inf,
            )
        machine = _fit_svm(sample, _init_svm(word_counts, *totals, config), config)
        return _calibrate(sample, machine, config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and a ``predicted`` label (1 if the score is at least 0.5, else 0).

    Only ``text`` is read, and it is never truncated; invalid UTF-8 is treated as a replacement character. Null or
    empty text scores the same as clearly non-toxic text. Duplicate rows and other columns are preserved, except that
    existing ``score`` and ``predicted`` columns are overwritten. An empty input gives an empty output.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    def predict(texts: Texts) -> pa.Array:
        scores = broadcast_model.value.scores(texts)
        return to_struct_array(score=scores, predicted=(scores >= 0.5).astype(np.int32))

    prediction = map_texts(
        predict,
        "struct<score: double, predicted: int>",
        _CHUNK_BYTES,
        _valid_utf8_text(),
    )
    return with_struct_fields(docs, prediction)


def _label() -> Column:
    label = F.col("toxic").try_cast("double")
    return F.when(label.isin(0, 1), label == 1).alias("toxic")


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_bytes().cast("string")).cast("binary").alias("text")


def _limit_per_class(df: DataFrame, order_by: Column, count: int) -> DataFrame:
    toxic, non_toxic = (
        df.filter(F.col("toxic") == label).orderBy(order_by).limit(count)
        for label in (True, False)
    )
    return toxic.union(non_toxic)


def _word_counts(sample: DataFrame) -> DataFrame:
    """Return the document frequency of each ``word`` in the ``toxic`` and ``harmless`` classes."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", 4 * _CHUNK_BYTES):
            sentences = split_sentences(Texts.of(batch["text"]))
            words = sentences.words.to_arrow().dictionary_encode()
            packed_pairs = pa.array(
                sentences.texts_of_words() << 32 | words.indices.to_numpy()
            )
            text_indices, word_ids = np.divmod(
                packed_pairs.unique().to_numpy(), 1 << 32
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
            counts = (
                np.bincount(word_ids[mask], minlength=len(words.dictionary))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                [words.dictionary, *counts], ["word", "toxic", "harmless"]
            )

    counts = sample.mapInArrow(
        count_words, "word binary, toxic long, harmless long"
    ).groupBy("word")
    return counts.agg(
        F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless")
    )


def _init_svm(
    word_counts: DataFrame,
    toxic_total: int,
    non_toxic_total: int,
    config: ToxicityTrainingConfig,
) -> SentenceSvm:
    """Select the landmarks and the initial weights used to pick a training sentence from each toxic text."""
    # Subtract the standard error from the log odds ratio so that a few chance occurrences don't select a word.
    toxic = F.col("toxic") + 0.5
    non_toxic = F.col("harmless") + 0.5 * non_toxic_total / toxic_total
    score = (
        F.ln(toxic / toxic_total)
        - F.ln(non_toxic / non_toxic_total)
        - F.sqrt(1 / toxic + 1 / (non_toxic + 1))
    )
    scored_words = word_counts.filter("toxic > 0").withColumn("lean", score)
    top_toxic = (
        scored_words.orderBy(F.desc("lean"), "word")
        .limit(max(config.landmarks * 3 // 8, 1))
        .toArrow()
    )
    initial_weights = np.exp(
        top_toxic["lean"].to_numpy() - top_toxic["lean"][0].as_py()
    )
    broadcast_landmarks = broadcast(
        word_counts.sparkSession, Landmarks(Texts.of(top_toxic["word"]), config.kernel)
    )

    def compute_similarity(words: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_landmarks.value.expansion(Texts.of(words), initial_weights)
        )

    top_toxic_df = F.broadcast(
        word_counts.sparkSession.createDataFrame(top_toxic.select(["word"]))
    )
    negatives = word_counts.filter("harmless > 0").join(
        top_toxic_df, "word", "left_anti"
    )
    negatives = negatives.withColumn(
        "harm",
        F.arrow_udf(compute_similarity, "double")("word") ** 2 * F.col("harmless"),
    )
    hard_negatives = (
        negatives.orderBy(F.desc("harm"), "word")
        .limit(config.landmarks - len(top_toxic))
        .toArrow()
    )
    words = Texts.of(
        pa.concat_tables([top_toxic.select(["word"]), hard_negatives.select(["word"])])[
            "word"
        ]
    )
    return SentenceSvm(
        Landmarks(words, config.kernel),
        np.append(initial_weights, np.zeros(len(hard_negatives))),
        0.0,
    )


def _fit_svm(
    sample: DataFrame, machine: SentenceSvm, config: ToxicityTrainingConfig
) -> SentenceSvm:
    """Fit the SVM iteratively, reselecting the toxic sentences and accumulating hard negatives in each round."""
    projection = machine.landmarks.projection()
    # Landmarks are correlated, so solve for coefficients that make each one's margin equal its initial weight.
    machine = SentenceSvm(
        machine.landmarks, projection @ (machine.coefficients @ projection), 0.0
    )
    non_toxic = np.empty((0, len(projection)), np.float16)
    for _ in range(config.rounds):
        toxic, obfuscated, hard_negatives = _build_feature_matrices(
            sample, machine, _top_sentence_kernels
        )
        non_toxic = np.concatenate([non_toxic, hard_negatives])
        sizes = [len(toxic), len(obfuscated), len(non_toxic)]
        features = np.concatenate(
            [toxic, obfuscated, non_toxic], dtype=np.float32
        ) @ projection.astype(np.float32)
        costs = config.cost * np.repeat([1, config.disguise_weight, 1], sizes)
        weights, bias = fit_linear(
            features, np.repeat([1, 1, -1], sizes), costs, squared_hinge
        )
        machine = SentenceSvm(machine.landmarks, projection @ weights, bias)
    return machine


def _calibrate(
    sample: DataFrame, machine: SentenceSvm, config: ToxicityTrainingConfig
) -> ToxicityModel:
    matrices = _build_feature_matrices(sample, machine, SentenceSvm.evidence)
    sizes = list(map(len, matrices))
    obfuscated_weight = config.disguise_weight
    costs = np.repeat(
        [1, obfuscated_weight, (1 + obfuscated_weight) * sizes[0] / sizes[2]], sizes
    )
    features = np.concatenate(matrices, dtype=float)
    return ToxicityModel(
        machine, *fit_linear(features, np.repeat([1, 1, -1], sizes), costs, log_loss)
    )


def _build_feature_matrices(
    sample: DataFrame,
    machine: SentenceSvm,
    featurize: Callable[[SentenceSvm, Sentences], np.ndarray],
) -> list[np.ndarray]:
    """Return the toxic, obfuscated toxic and non-toxic feature matrices, with one row per text containing a word."""
    broadcast_svm = broadcast(sample.sparkSession, machine)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _CHUNK_BYTES):
            keys = batch["key"].to_numpy()
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            sentences = split_sentences(Texts.of(batch["text"]))
            original = featurize(broadcast_svm.value, sentences)
            obfuscated = featurize(
                broadcast_svm.value,
                _obfuscate_toxic_words(broadcast_svm.value, sentences, keys),
            )
            for kind, (matrix, mask) in enumerate(
                [(original, is_toxic), (obfuscated, is_toxic), (original, ~is_toxic)]
            ):
                mask = mask & (np.diff(sentences.text_bounds) > 0)
                values = pa.array(
                    map(bytes, matrix[mask].astype(np.float16)), pa.binary()
                )
                yield pa.record_batch(
                    {
                        "key": keys[mask],
                        "kind": np.full(len(values), kind),
                        "values": values,
                    }
                )

    feature_table = (
        sample.mapInArrow(extract_features, "key long, kind long, values binary")
        .toArrow()
        .sort_by("key")
    )
    matrix = (
        Texts.of(feature_table["values"])
        .data.view(np.float16)
        .reshape(len(feature_table), -1)
    )
    return [matrix[feature_table["kind"].to_numpy() == kind] for kind in range(3)]


def _top_sentence_kernels(machine: SentenceSvm, sentences: Sentences) -> np.ndarray:
    order, _ = machine.ranked(sentences)
    kernels = np.zeros(
        (len(sentences.text_bounds) - 1, len(machine.landmarks)), np.float16
    )
    for text_idx in np.flatnonzero(np.diff(sentences.text_bounds)):
        kernels[text_idx] = machine.landmarks.summed_kernels(
            sentences.words_of(order[sentences.text_bounds[text_idx]])
        )
    return kernels


def _obfuscate_toxic_words(
    machine: SentenceSvm, sentences: Sentences, seeds: np.ndarray
) -> Sentences:
    """Insert a random letter into each word whose margin is positive and more than half the maximum in its text."""
    margins = machine.word_margins(sentences.words)
    text_indices = sentences.texts_of_words()
    max_margins = np.zeros(len(seeds), margins.dtype)
    np.maximum.at(max_margins, text_indices, margins)
    mask = margins > max_margins[text_indices] / 2
    selected = sentences.words.take(np.flatnonzero(mask))
    obfuscated = []
    for word, rand in zip(
        selected.decoded(),
        mix64(selected.hashes() + seeds[text_indices[mask]].view(np.uint64)).tolist(),
    ):
        position = 1 + (rand >> 32) % max(len(word) - 1, 1)
        obfuscated.append(
            word[:position] + ascii_lowercase[rand % 26] + word[position:]
        )
    words = pc.replace_with_mask(
        sentences.words.to_arrow(), pa.array(mask), pa.array(obfuscated, pa.binary())
    )
    return replace(sentences, words=Texts.of(words))
