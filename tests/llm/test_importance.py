import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from colophon.llm.importance import (
    ResamplingOptions,
    select_sampled_documents,
    resample_documents,
)
from colophon.llm.word_automaton import combine_crcs, scan_words
from tests.llm.corpora import (
    Rows,
    collect_row_counts,
    make_documents_df,
    lower,
    make_edge_case_rows,
    make_random_text,
    texts,
    with_clashing_columns,
)


def reference_ngram_crcs(text: str | None, max_words: int) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    ngrams = (
        words[start : start + size]
        for size in range(1, max_words + 1)
        for start in range(len(words) - size + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) for ngram in ngrams]


def reference_resample(
    rows: Rows, target_rows: Rows, options: ResamplingOptions
) -> Counter:
    def hash_to_buckets(text: str | None) -> list[int]:
        return [
            crc % options.buckets
            for crc in reference_ngram_crcs(text, options.max_run_words)
        ]

    source_counts, target_counts = (
        Counter(bucket for _, text in corpus for bucket in hash_to_buckets(text))
        for corpus in (rows, target_rows)
    )
    source_total = source_counts.total() + options.buckets
    target_total = target_counts.total() + options.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    eligible, ineligible = [], []
    for doc_id, text in rows:
        doc_log_ratios = [log_ratios[bucket] for bucket in hash_to_buckets(text)]
        weight = sum(doc_log_ratios) // max(len(doc_log_ratios), 1)
        hash_prefix = sha256(f"{options.seed}:{doc_id}".encode()).hexdigest()[:8]
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(hash_prefix, 16) + 0.5) / 2**32))
        )
        group = (
            eligible
            if doc_id is not None
            and len(reference_ngram_crcs(text, 1)) >= options.min_words
            else ineligible
        )
        group.append(
            (
                doc_id,
                len(doc_log_ratios),
                weight,
                None if doc_id is None else weight + gumbel_noise,
            )
        )
    eligible.sort(key=lambda row: (-row[3], row[0]))
    sample_size = options.percent * len(eligible) // 100
    return Counter(
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(eligible + ineligible, 1)
    )


@settings(max_examples=100)
@given(st.lists(st.tuples(st.binary(), st.binary(), st.integers(0, 700)), min_size=1))
def test_combined_crcs_match_crc_of_concatenated_bytes(cases):
    pairs = [(first, second * repeats) for first, second, repeats in cases]
    first_crcs, second_crcs = (
        np.array([zlib.crc32(pair[i]) for pair in pairs], np.uint32) for i in (0, 1)
    )
    combined = combine_crcs(
        first_crcs, second_crcs, np.array([len(pair[1]) for pair in pairs])
    )
    assert combined.tolist() == [zlib.crc32(b"".join(pair)) for pair in pairs]


@settings(max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAb9é😀 _\n\x00\x7f", "ab", "x" * 1_023])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_automaton_emits_all_whole_words_and_no_partial_words(values):
    actual = [[] for _ in values]
    for text_indices, crcs in scan_words(texts(values)).runs(3):
        for text_index, crc in zip(text_indices, crcs):
            actual[text_index].append(crc)
    assert actual == [reference_ngram_crcs(value, 3) for value in values]


def test_matches_reference_for_edge_case_rows_and_tied_scores(spark):
    rng = random.Random(0)
    rows = [
        *make_edge_case_rows(),
        (10, make_random_text(rng, 300_000)),
        (11, "y" * 2_000_000),
    ]
    rows += [
        (doc_id, "Equal weights, so equal_noise ties.") for doc_id in range(100, 400)
    ]
    target_rows = [(1, None), (2, rows[6][1]), (2, rows[6][1]), (None, "EQUAL weights")]
    options = ResamplingOptions(
        max_run_words=3, buckets=997, min_words=3, percent=70, seed=5
    )

    actual = collect_row_counts(
        resample_documents(
            with_clashing_columns(make_documents_df(spark, rows)),
            make_documents_df(spark, target_rows),
            options,
        )
    )
    assert actual == reference_resample(rows, target_rows, options)
    sampled_scores = [
        score for doc_id, _, _, score, rank in actual if rank and doc_id >= 100
    ]
    assert len(set(sampled_scores)) < len(sampled_scores)


def test_sampling_favors_documents_similar_to_target(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, make_random_text(rng, 60, 20 if doc_id < 30 else 5_000))
        for doc_id in range(600)
    ]
    target_df = make_documents_df(
        spark,
        [(target_id, make_random_text(rng, 2_000, 20)) for target_id in range(50)],
    )
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    sampled_rows = select_sampled_documents(
        docs_df, target_df, ResamplingOptions(percent=4)
    ).collect()
    assert set(sampled_rows) <= set(docs_df.collect())
    assert (
        len(sampled_rows) == 24 and sum(row.doc_id < 30 for row in sampled_rows) >= 17
    )


def test_handles_empty_inputs(spark):
    rows = [(1, "some words here"), (2, "some")]
    options = ResamplingOptions(min_words=1, percent=100)
    assert resample_documents(
        make_documents_df(spark, []), make_documents_df(spark, rows)
    ).isEmpty()
    resampled_df = resample_documents(
        make_documents_df(spark, rows), make_documents_df(spark, []), options
    )
    assert collect_row_counts(resampled_df) == reference_resample(rows, [], options)


@pytest.mark.parametrize(
    "options", [{"max_run_words": 0}, {"buckets": 0}, {"percent": 101}]
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        ResamplingOptions(**options)
