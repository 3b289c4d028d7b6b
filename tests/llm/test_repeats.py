import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from colophon.llm import plans, suffix_dedup
from colophon.llm.anchored_repeats import FREQUENT_ANCHOR_THRESHOLD
from colophon.llm.substring_dedup import remove_duplicate_word_spans
from colophon.llm.suffix_dedup import remove_duplicate_byte_spans
from colophon.llm.suffix_sort import suffix_arrays
from colophon.llm.texts import Texts
from tests.llm.corpora import (
    Rows,
    collect_row_counts,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
    words,
)


def brute_force_remove_repeats(rows: list[tuple], window: int, within_documents: bool):
    """Index every window, then yield each row's ID, token count, removed spans and remaining tokens (words or bytes)."""

    def iter_windows(doc_id, tokens):
        for start in range(len(tokens) - window + 1):
            yield start, tokens[start : start + window], (
                doc_id is None,
                doc_id or 0,
                start * within_documents,
            )

    first_occurrence = {}
    for row in rows:
        for _, content, position in iter_windows(*row):
            first_occurrence[content] = min(
                first_occurrence.get(content, position), position
            )
    for doc_id, tokens in rows:
        removed_mask = [False] * len(tokens)
        for start, content, position in iter_windows(doc_id, tokens):
            if first_occurrence[content] < position:
                removed_mask[start : start + window] = [True] * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed_mask.__getitem__)
            if is_removed
        ]
        remaining = [
            token for token, is_removed in zip(tokens, removed_mask) if not is_removed
        ]
        yield doc_id, len(tokens), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), remaining


def expected_words(rows: Rows, window: int) -> Counter:
    results = brute_force_remove_repeats(
        [(doc_id, tuple(words(text))) for doc_id, text in rows], window, True
    )
    return Counter(
        (doc_id, count, spans, " ".join(remaining))
        for doc_id, count, spans, remaining in results
    )


def expected_bytes(rows: Rows, window: int) -> Counter:
    results = brute_force_remove_repeats(
        [(doc_id, (text or "").encode()) for doc_id, text in rows], window, False
    )
    return Counter(
        (doc_id, count, spans, bytes(remaining))
        for doc_id, count, spans, remaining in results
    )


def collect_cleaned_rows(cleaned_df) -> Counter:
    return Counter(
        (row[0], row[1], tuple(map(tuple, row[2])), row[3])
        for row in cleaned_df.collect()
    )


def make_rows_with_shared_passages(seed: int) -> Rows:
    """Build rows from shared passages and a boilerplate line that recurs in many different contexts."""
    rng = random.Random(seed)
    passages = [make_random_text(rng, 70).split() for _ in range(6)]
    boilerplate, rows = make_random_text(rng, 17), []
    for doc_id in rng.sample(range(10**6), 4 * FREQUENT_ANCHOR_THRESHOLD):
        start = rng.randrange(40)
        passage = " ".join(rng.choice(passages)[start : start + rng.randrange(15, 60)])
        parts = [
            make_random_text(rng, rng.randrange(12)),
            apply_random_edits(rng, passage, rng.randrange(2)),
        ]
        parts += [
            make_random_text(rng, 4, vocabulary=3),
            boilerplate,
            make_random_text(rng, 30, vocabulary=2),
        ]
        rows.append((doc_id, " ".join(parts[: rng.choice([2, 5])])))
    return rows


@settings(max_examples=300)
@given(
    st.lists(
        st.binary(max_size=20) | st.text("ab", max_size=60).map(str.encode), max_size=6
    )
)
def test_lyndon_grouping_sorts_suffixes(values):
    strings = Texts.of(pa.array(values, pa.binary()))
    expected = [
        offset + start
        for value, offset in zip(values, strings.offsets)
        for start in sorted(range(len(value)), key=lambda start: value[start:])
    ]
    assert suffix_arrays(strings).tolist() == expected


def test_lyndon_grouping_sorts_suffixes_with_three_byte_ranks():
    rng = random.Random(0)
    values = [
        bytes(rng.choices(b"abc", k=70_000)),
        b"ab" * 300 + b"a" * 300 + b"ab" * 400,
    ]
    strings = Texts.of(pa.array(values, pa.binary()))
    expected = [
        offset + start
        for value, offset in zip(values, strings.offsets)
        for start in sorted(
            range(len(value)), key=lambda start: value[start : start + 2_000]
        )
    ]
    assert suffix_arrays(strings).tolist() == expected


@pytest.mark.parametrize("window", [1, 7, 20])
def test_word_span_dedup_matches_brute_force(spark, window):
    rows = make_rows_with_shared_passages(window) + make_edge_case_rows()
    docs = with_clashing_columns(make_documents_df(spark, rows))
    assert collect_cleaned_rows(
        remove_duplicate_word_spans(docs, window, pack_bytes=8_000)
    ) == expected_words(rows, window)


@pytest.mark.parametrize("window", [8, 33, 50])
def test_byte_span_dedup_matches_brute_force(spark, window):
    rows = make_rows_with_shared_passages(window) + make_edge_case_rows()
    docs = with_clashing_columns(make_documents_df(spark, rows))
    assert collect_cleaned_rows(
        remove_duplicate_byte_spans(docs, window, pack_bytes=8_000)
    ) == expected_bytes(rows, window)


def test_byte_span_dedup_removes_only_suffix_array_matches(spark, monkeypatch):
    def report_no_duplicates(texts, shards, window):
        return np.arange((texts.lengths - window + 1).sum())

    monkeypatch.setattr(suffix_dedup, "earliest_windows", report_no_duplicates)
    duplicate_rows = [
        (-doc_id, make_random_text(random.Random(0), 40))
        for doc_id in range(1, 3 * suffix_dedup.LEAF_OCCURRENCES)
    ]
    assert (
        remove_duplicate_byte_spans(
            make_documents_df(spark, make_rows_with_shared_passages(0) + duplicate_rows)
        )
        .filter("size(spans) > 0")
        .count()
        == 0
    )


def test_duplicates_and_frequent_phrases_do_not_skew_shards(spark, monkeypatch):
    def sort_with_size_limit(strings):
        if strings.lengths.max() > 8_000:
            raise MemoryError("popular text met in one shard")
        return suffix_arrays(strings)

    monkeypatch.setattr(suffix_dedup, "suffix_arrays", sort_with_size_limit)
    monkeypatch.setattr(suffix_dedup, "LEAF_OCCURRENCES", 8)
    monkeypatch.setattr(suffix_dedup, "LEVELS_PER_ROUND", 3)
    rng = random.Random(3)
    duplicate_text = make_random_text(rng, 30)
    phrase = make_random_text(rng, 14)
    texts = [duplicate_text] * 1_500 + [
        f"{make_random_text(rng, 6)} {phrase} {make_random_text(rng, 6)}"
        for _ in range(1_500)
    ]
    rows = list(zip(rng.sample(range(2, 10**6), len(texts)), texts))
    # Identical windows with the same ID, within and across packs, are marked as duplicates only near the root, if at all.
    rows += [
        (doc_id, f"{i} {'xy' * 900}{'z' * 1_800}")
        for doc_id in (1, None)
        for i in range(4)
    ]
    rows += [(0, "z" * 50)]
    assert collect_cleaned_rows(
        remove_duplicate_byte_spans(make_documents_df(spark, rows), pack_bytes=50_000)
    ) == expected_bytes(rows, 50)


def test_very_long_and_periodic_texts(spark):
    sentence = make_random_text(random.Random(1), 33) + " "
    rows = [
        (1, "a" * 60),
        (2, "b" * 200_000),
        (3, "ab " * 70_000 + "a" * 90_000),
        (4, sentence[:120]),
    ]
    rows += [
        (5, sentence * 2_000),
        (6, make_random_text(random.Random(2), 50_000) + " " + sentence * 3),
    ]
    docs = make_documents_df(spark, rows)
    assert collect_cleaned_rows(remove_duplicate_word_spans(docs)) == expected_words(
        rows, 20
    )
    assert collect_cleaned_rows(remove_duplicate_byte_spans(docs)) == expected_bytes(
        rows, 50
    )


@pytest.mark.parametrize(
    "remove", [remove_duplicate_word_spans, remove_duplicate_byte_spans]
)
def test_empty_table_null_text_and_invalid_window(spark, remove):
    assert remove(make_documents_df(spark, [])).collect() == []
    assert [
        tuple(row)[:3]
        for row in remove(make_documents_df(spark, [(1, None)])).collect()
    ] == [(1, 0, [])]
    with pytest.raises(ValueError):
        remove(make_documents_df(spark, []), window=0)


@pytest.mark.parametrize(
    "remove", [remove_duplicate_word_spans, remove_duplicate_byte_spans]
)
def test_documents_are_shuffled_once_for_all_three_passes(spark, data_dir, remove):
    cleaned_df = remove(plans.read_table(spark, data_dir, "documents"))
    cleaned_df.collect()
    final_plan = (
        cleaned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 2)
    # Every shuffle derives its partition count from the input size rather than the session default.
    assert "ENSURE_REQUIREMENTS" not in final_plan


def test_plans_match_brute_force_on_dataset(spark, data_dir, stored_rows):
    def sum_span_lengths(spans):
        return sum(end - start for start, end in spans)

    assert collect_row_counts(plans.substring_dedup(spark, data_dir)) == Counter(
        (doc_id, count, sum_span_lengths(spans), sha256(remaining.encode()).hexdigest())
        for doc_id, count, spans, remaining in expected_words(stored_rows, 20)
    )
    assert collect_row_counts(plans.suffix_array_dedup(spark, data_dir)) == Counter(
        (
            doc_id,
            count,
            sum_span_lengths(spans),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc_id, count, spans, remaining in expected_bytes(stored_rows, 50)
    )
