"""Query plans that run each operator on the full ``documents`` or ``pages`` table of a dataset directory.

Texts and token lists are reported as SHA-256 digests, so that the results of two runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.llm.byte_bpe import Tokenizer, encode_and_decode
from colophon.llm.decontamination import find_benchmark_items
from colophon.llm.exact_dedup import find_exact_duplicates
from colophon.llm.importance import ResamplingOptions, resample_documents
from colophon.llm.language_id import identify_languages, train_language_filters
from colophon.llm.language_model import score_documents
from colophon.llm.near_dedup import SimilarityOptions, find_near_duplicates
from colophon.llm.secret_scan import STRONG_KINDS, find_secrets
from colophon.llm.substring_dedup import remove_duplicate_word_spans
from colophon.llm.suffix_dedup import remove_duplicate_byte_spans
from colophon.llm.toxicity import (
    sample_labelled_docs,
    score_toxicity,
    train_toxicity_model,
)
from colophon.llm.warc import read_archives, write_archives
from colophon.sources.workspace import Workspace

RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_standard_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the ``RANK_FILE`` vocabulary from ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Tokenizer.from_rank_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on four of five folds."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_id(5) == 0
    )
    filters = train_language_filters(docs.filter("NOT held_out"))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word spans that occur earlier in the corpus and summarize each document's remaining text."""
    deduplicated = remove_duplicate_word_spans(
        read_table(spark, data_dir, "documents"), window=20
    )
    return deduplicated.select(
        "doc_id", "n_words", _removed_count(), F.sha2("text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under models trained on six of seven folds."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=_fold_id(7) == 2
    )


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to token IDs and decode them back to text."""
    tokenized = encode_and_decode(
        read_table(spark, data_dir, "documents"), load_standard_tokenizer()
    )
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain items from the ``benchmark`` table and list the matching item IDs."""
    annotated = find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    match_count = F.size("matches").cast("long")
    return annotated.select(
        "doc_id",
        (match_count > 0).alias("contaminated"),
        match_count.alias("n_items"),
        F.col("matches.item_id").alias("item_ids"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group and identify the document to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's strong findings, and list all its findings as ``kind:start:end``.

    A strong finding spans the whole match of its pattern, so an assignment runs from its key to the end of its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        F.sha2(format_findings(filter_by_kind(*STRONG_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("secrets")).alias("spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to new WARC archives and read back each page's record."""
    archive_dir = Workspace(spark).folder("archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarize each document's remaining text."""
    deduplicated = remove_duplicate_byte_spans(
        read_table(spark, data_dir, "documents"), window=50
    )
    span_count = F.size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        _removed_count(),
        span_count,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose four-word shingles have a Jaccard similarity of at least 80%."""
    similarity = SimilarityOptions(shingle_words=4, percent=80)
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), similarity
    ).drop("text_hash")


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's unigram importance weight against ``benchmark`` and its rank in a 10% sample."""
    options = ResamplingOptions(
        max_run_words=1, buckets=10_000, min_words=20, percent=10, seed=2024
    )
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return resample_documents(docs, target, options)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on the ``labels`` from four of five folds."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_id(5) == 0
    )
    model = train_toxicity_model(
        sample_labelled_docs(
            docs, read_table(spark, data_dir, "labels").filter(_fold_id(5) != 0)
        )
    )
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _removed_count() -> Column:
    return F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
    )
