"""Test recovery from executor loss, where tasks fail partway through and are retried."""

import random

import pytest
from pyspark import TaskContext

from colophon.llm.exact_dedup import find_exact_duplicates
from colophon.llm.importance import resample_documents
from colophon.llm.merkle import write_manifest
from colophon.llm.substring_dedup import remove_duplicate_word_spans
from colophon.llm.suffix_dedup import remove_duplicate_byte_spans
from colophon.llm.warc import ArchiveOptions, read_archives, write_archives
from tests.llm import merkle_by_hand
from tests.llm.corpora import collect_row_counts, make_documents_df, make_random_text


@pytest.fixture
def docs(spark):
    rng = random.Random(0)
    passages = [make_random_text(rng, 30) for _ in range(12)]
    return make_documents_df(
        spark, [(doc_id, " ".join(rng.choices(passages, k=2))) for doc_id in range(90)]
    )


@pytest.fixture
def interrupted(docs, configure):
    """Return the documents through tasks whose first attempt fails after emitting some rows."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 4 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up executor loss")
            yield batch

    return docs.mapInArrow(fail_first_attempt, docs.schema)


def test_retried_tasks_spill_each_record_once(docs, interrupted):
    assert collect_row_counts(find_exact_duplicates(interrupted)) == collect_row_counts(
        find_exact_duplicates(docs)
    )


def test_retried_tasks_archive_each_page_once(spark, tmp_path, docs, interrupted):
    pages_df = interrupted.selectExpr("doc_id AS page_id", "'' AS url", "text AS html")
    write_archives(
        pages_df, str(tmp_path / "archives"), ArchiveOptions(archive_bytes=4_000)
    )
    assert collect_row_counts(
        read_archives(spark, str(tmp_path / "archives")), "page_id"
    ) == collect_row_counts(docs, "doc_id")


def test_span_dedup_is_deterministic_when_packs_are_recomputed(docs, interrupted):
    reordered_df = interrupted.sortWithinPartitions("text")
    assert collect_row_counts(
        remove_duplicate_word_spans(reordered_df), "doc_id", "text"
    ) == collect_row_counts(remove_duplicate_word_spans(docs), "doc_id", "text")
    assert collect_row_counts(
        remove_duplicate_byte_spans(reordered_df), "doc_id", "kept"
    ) == collect_row_counts(remove_duplicate_byte_spans(docs), "doc_id", "kept")


def test_retried_tasks_assign_each_merkle_leaf_one_position(
    tmp_path, docs, interrupted
):
    columns = "doc_id", "string(doc_id % 2) AS source", "text"
    manifest = write_manifest(
        interrupted.selectExpr(*columns),
        str(tmp_path),
        fields=("doc_id", "source", "text"),
    )
    assert (
        manifest.root
        == merkle_by_hand.manifest(docs.selectExpr(*columns).collect(), 3)[0]
    )


def test_retried_tasks_count_each_feature_once(docs, interrupted):
    target_df = docs.filter("doc_id < 5")
    assert collect_row_counts(
        resample_documents(interrupted, target_df)
    ) == collect_row_counts(resample_documents(docs, target_df))
