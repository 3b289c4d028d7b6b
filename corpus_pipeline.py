"""Corpus preprocessing pipeline: language filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``benchmark`` tables. Every stage but the last filters rows and leaves the columns unchanged.
The first stage drops null texts and texts without letters, and the second drops duplicate rows.
Texts are never truncated, extra columns may have any name, and empty input produces empty output.

Two stages raise ``RejectedInput`` to avoid accidentally dropping the whole corpus: the first if no text has a
``lang`` label to train on, and the fourth if a benchmark item is a common phrase.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.llm.byte_bpe import encode_and_decode
from colophon.llm.decontamination import drop_contaminated
from colophon.llm.exact_dedup import drop_exact_duplicates
from colophon.llm.frames import text_bytes
from colophon.llm.language_id import drop_unidentified, train_language_filters
from colophon.llm.near_dedup import drop_near_duplicates
from colophon.llm.plans import read_table, load_standard_tokenizer
from colophon.llm.scratch import ScratchStore, temporary_scratch

log = logging.getLogger(__name__)


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on rows with a ``lang`` label, and drop documents that match none of them."""
    return drop_unidentified(docs, train_language_filters(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest ``doc_id`` per group."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts that share 80% of their five-word shingles, keeping one row with the smallest ``doc_id`` per cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item with at most 20% of its words edited."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and ``token_ids``, and whether the tokens decode to the original text."""
    texts_df = docs.select(
        "doc_id", "text", F.sha2(text_bytes(), 256).alias("text_sha256")
    )
    return encode_and_decode(texts_df, load_standard_tokenizer()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.sha2("decoded", 256) == F.col("text_sha256")).alias("round_trips"),
    )


STAGES = [
    ("language_id", filter_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated_documents),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet in the shared directory.

    Only the final output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, tokenize_stage) = STAGES
    with temporary_scratch(spark) as scratch:
        input_count = docs.count()
        for name, stage in filter_stages:
            docs, output_count = scratch.store_and_sum(stage(spark, docs, sf_dir))
            log.info(
                "Stage %s has dropped %d of %d documents",
                name,
                input_count - output_count,
                input_count,
            )
            input_count = output_count
        return ScratchStore(spark).store(tokenize_stage(spark, docs, sf_dir))
