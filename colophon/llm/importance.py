"""Sample documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Both corpora are modelled as bags of hashed word n-grams. A document's weight is its mean log ratio under the
two models. Adding Gumbel noise to the weights and taking the top scores samples without replacement.

The texts are scanned once, by ``word_automaton``, and each is reduced to a histogram of bucket counts. The
histograms are materialized, aggregated into the corpus model and reread to compute the weights. Only the
bucket totals are collected to the driver, and only a few numbers per document are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.llm.arrays import to_list_array, lengths_to_offsets, to_struct_array
from colophon.llm.frames import broadcast, document_id, map_texts
from colophon.llm.ranking import with_group_positions
from colophon.llm.scratch import ScratchStore, temporary_scratch
from colophon.llm.texts import Texts
from colophon.llm.word_automaton import scan_words
from colophon.operators.joins import split_by_keys

# Store logarithms as fixed-point integers (thousandths) so that sums don't depend on evaluation order.
_SCALE = 1_000
_MAX_BUCKETS = 1 << 22
# Build one automaton per chunk of this size. A corpus-wide automaton would grow without bound.
_DICTIONARY_BYTES = 1 << 20
_HISTOGRAM_SCHEMA = "struct<n_words: long, buckets: array<int>, counts: array<int>>"


@dataclass(frozen=True)
class ResamplingOptions:
    """Feature hashing and sampling options.

    Features are n-grams of up to ``max_run_words`` words, hashed into ``buckets`` with CRC-32. The sample takes
    ``percent`` percent of the documents with at least ``min_words`` words. ``seed`` makes the noise reproducible.
    """

    max_run_words: int = 2
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 0

    def __post_init__(self):
        if (
            self.max_run_words < 1
            or not 1 <= self.buckets <= _MAX_BUCKETS
            or not 0 <= self.percent <= 100
        ):
            raise ValueError(
                f"Give runs of at least one word, 1 to {_MAX_BUCKETS} buckets and 0 to 100 percent"
            )


def resample_documents(
    docs: DataFrame, target: DataFrame, options: ResamplingOptions = ResamplingOptions()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_features``, ``weight``, ``score`` and, if sampled, its 1-based ``rank``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A bucket's log ratio
    compares its add-one smoothed frequencies in the ``text`` of ``target`` and ``docs``. The weight is the mean
    log ratio of a document's features, and the score adds noise derived from its id. All three are in
    thousandths, rounded down.

    Null or empty texts have no features and weight 0; long texts are not truncated. Ties go to the smaller
    ``doc_id``. A null id yields null noise and a null score, so it is never sampled. Duplicate rows are counted and
    sampled separately. Other columns are ignored. An empty target is treated as uniform; empty input returns no rows.
    """
    spark = docs.sparkSession
    with temporary_scratch(spark) as scratch:
        histograms = scratch.store(
            docs.select(document_id(), _feature_histogram(options))
        )
        log_ratios = _compute_log_ratios(
            _sum_bucket_counts(target.select(_feature_histogram(options)), options),
            _sum_bucket_counts(histograms, options),
        )
        log_ratios_bc = broadcast(spark, log_ratios)

        def compute_batch_weights(buckets: pa.Array, counts: pa.Array) -> pa.Array:
            return _compute_weights(buckets, counts, log_ratios_bc.value)

        weight_struct = F.arrow_udf(
            compute_batch_weights, "struct<n_features: long, weight: long>"
        )("histogram.buckets", "histogram.counts")
        scored = (
            histograms.select(
                "doc_id", "histogram.n_words", weight_struct.alias("weighed")
            )
            .select("doc_id", "n_words", "weighed.*")
            .withColumn("score", F.col("weight") + _gumbel_noise(options.seed))
            .withColumn(
                "eligible",
                (F.col("n_words") >= options.min_words) & F.isnotnull("doc_id"),
            )
        )
        ranked = with_group_positions(
            scored,
            "eligible",
            [F.desc("score"), "doc_id", "n_features"],
            ScratchStore(spark),
        )
    rank_expr = f"IF(eligible AND position < size * {options.percent} div 100, position + 1, NULL) AS rank"
    return ranked.selectExpr("doc_id", "n_features", "weight", "score", rank_expr)


def select_sampled_documents(
    docs: DataFrame, target: DataFrame, options: ResamplingOptions = ResamplingOptions()
) -> DataFrame:
    """Return the rows sampled by ``resample_documents``, unchanged. Rows sharing a ``doc_id`` are selected together."""
    sampled_ids = (
        resample_documents(docs, target, options)
        .filter("rank IS NOT NULL")
        .select("doc_id")
    )
    return split_by_keys(
        docs.select(document_id(), F.struct("*").alias("row")), sampled_ids
    )[0].select("row.*")


def _feature_histogram(options: ResamplingOptions) -> Column:
    def count_features(texts: Texts) -> pa.Array:
        words = scan_words(texts)
        keys = [
            text_indices << 32 | crcs % options.buckets
            for text_indices, crcs in words.runs(options.max_run_words)
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        offsets = np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
        buckets, counts = (
            to_list_array(values.astype(np.int32), offsets) for values in (keys, counts)
        )
        return to_struct_array(n_words=words.counts, buckets=buckets, counts=counts)

    return map_texts(count_features, _HISTOGRAM_SCHEMA, _DICTIONARY_BYTES).alias(
        "histogram"
    )


def _sum_bucket_counts(histograms: DataFrame, options: ResamplingOptions) -> list[int]:
    """Return the total feature count per bucket, pre-aggregating so that each task emits a bucket at most once."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(options.buckets, np.int64)
        for batch in batches:
            buckets, counts = (column.flatten().to_numpy() for column in batch.columns)
            np.add.at(totals, buckets, counts.astype(np.int64))
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "total": totals[totals > 0]}
        )

    partial_sums = histograms.select(
        "histogram.buckets", "histogram.counts"
    ).mapInArrow(sum_partition, "bucket long, total long")
    bucket_totals = dict(partial_sums.groupBy("bucket").sum("total").collect())
    return [bucket_totals.get(bucket, 0) for bucket in range(options.buckets)]


def _compute_log_ratios(
    target_counts: list[int], source_counts: list[int]
) -> np.ndarray:
    target_total, source_total = (
        float(sum(counts) + len(counts)) for counts in (target_counts, source_counts)
    )
    ratios = (
        (target + 1) * source_total / ((source + 1) * target_total)
        for target, source in zip(target_counts, source_counts)
    )
    return np.array([math.floor(_SCALE * math.log(ratio)) for ratio in ratios])


def _compute_weights(
    buckets: pa.ListArray, counts: pa.ListArray, log_ratios: np.ndarray
) -> pa.Array:
    offsets = lengths_to_offsets(counts.value_lengths().to_numpy())
    flat_counts = counts.flatten().to_numpy()
    feature_counts = np.diff(lengths_to_offsets(flat_counts)[offsets])
    log_ratio_sums = np.diff(
        lengths_to_offsets(flat_counts * log_ratios[buckets.flatten().to_numpy()])[
            offsets
        ]
    )
    return to_struct_array(
        n_features=feature_counts,
        weight=log_ratio_sums // np.maximum(feature_counts, 1),
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_SCALE * F.ln(-F.ln(uniform)))
