import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from colophon.llm import plans
from colophon.llm.hidden_markov import HiddenMarkovModel
from colophon.llm.language_model import ModelOptions, score_documents
from tests.llm.corpora import (
    Rows,
    make_documents_df,
    lower,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
    words,
)

SMALL_MODEL_OPTIONS = ModelOptions(
    states=3, iterations=2, word_symbols=5, broadcast_words=20
)
_SEQUENCES = [[0, 2, 1, 1], [3], [1, 0, 3, 2, 2], [2, 2]]


def enumerate_state_paths(model: HiddenMarkovModel, sequence: list[int]):
    """Yield every hidden state path and its joint probability with the observed sequence."""
    for states in product(range(len(model.initial)), repeat=len(sequence)):
        transition_prob = math.prod(
            model.transitions[pair] for pair in pairwise(states)
        )
        yield states, model.initial[states[0]] * transition_prob * model.emissions[
            sequence, states
        ].prod()


def flatten_sequences(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sequences), np.array(
        [len(sequence) for sequence in sequences]
    )


def assert_base_columns(scored_rows, rows: Rows, is_held_out) -> None:
    tokens = [[*words(lower(text)), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), doc_tokens in zip(rows, tokens)
        if not is_held_out(doc_id)
        for token in doc_tokens
    )
    total = counts.total()
    smoothed_total = counts.total() + len(counts) + 1
    expected = sorted(
        (
            str(doc_id),
            is_held_out(doc_id),
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
        )
        + (
            sum(
                math.log10((counts[token] + 1) / smoothed_total) for token in doc_tokens
            ),
        )
        for (doc_id, _), doc_tokens in zip(rows, tokens)
    )
    actual = sorted((str(row[0]), *row[1:]) for row in scored_rows)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9, abs=1e-9
    )
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_forward_backward_matches_sum_over_all_state_paths():
    model = HiddenMarkovModel.from_counts(
        np.random.default_rng(0).random((8, 3)) * 5_000
    )
    likelihoods, counts = [], np.zeros((8, 3))
    for sequence in _SEQUENCES:
        likelihoods.append(
            sum(
                probability for _, probability in enumerate_state_paths(model, sequence)
            )
        )
        for states, probability in enumerate_state_paths(model, sequence):
            row_indices = [
                0,
                *(1 + state for state in states[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(
                counts, (row_indices, [*states, *states]), probability / likelihoods[-1]
            )
    assert model.log10_likelihoods(*flatten_sequences(_SEQUENCES)) == pytest.approx(
        np.log10(likelihoods)
    )
    for segment_tokens in (1, 2, 3, 256):
        assert model.expected_counts(
            *flatten_sequences(_SEQUENCES), segment_tokens
        ) == pytest.approx(counts)


def test_expected_counts_for_long_sequences_are_independent_of_segment_size():
    rng = np.random.default_rng(0)
    model = HiddenMarkovModel.random(rng.integers(1, 10**9, 50) ** 2, states=4, seed=0)
    sequences = [rng.integers(50, size=size) for size in (140_000, 1, 257, 4_000)]
    long_segment_counts, short_segment_counts = (
        model.expected_counts(*flatten_sequences(sequences), segment_tokens)
        for segment_tokens in (4_001, 100)
    )
    assert short_segment_counts == pytest.approx(long_segment_counts, rel=1e-9)
    assert (
        short_segment_counts[0].sum(),
        short_segment_counts[:5].sum(),
    ) == pytest.approx((4, sum(map(len, sequences))))


def test_scores_match_model_trained_by_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["aa", "aab", "aac", "b", "bb", "bbc", "cd"]
    texts = [
        rng.choices(vocabulary, range(7, 0, -1), k=rng.randrange(6)) for _ in range(40)
    ]
    texts += [["aaz", "zz", "aa"]]
    counts = Counter(word for text in texts[:30] for word in text)
    top_words = sorted(counts, key=lambda word: (-counts[word], f"{word} "))[:2]

    def get_symbol(word: str) -> int:
        return (
            510 + top_words.index(word)
            if word in top_words
            else 1 + int.from_bytes(f"{word} ".encode()[:2]) % 509
        )

    def word_prob_given_symbol(word: str) -> float:
        symbol_total = 1 + sum(
            count + 1
            for other_word, count in counts.items()
            if get_symbol(other_word) == get_symbol(word)
        )
        return 1 if word in top_words else (counts[word] + 1) / symbol_total

    sequences = [[*map(get_symbol, text), 0] for text in texts]
    model = HiddenMarkovModel.random(
        np.bincount(np.concatenate(sequences[:30])), states=2, seed=0
    )
    for _ in range(2):
        expected_counts = np.zeros((3 + 512, 2))
        for sequence in sequences[:30]:
            likelihood = sum(
                probability for _, probability in enumerate_state_paths(model, sequence)
            )
            for states, probability in enumerate_state_paths(model, sequence):
                row_indices = [
                    0,
                    *(1 + state for state in states[:-1]),
                    *(3 + symbol for symbol in sequence),
                ]
                np.add.at(
                    expected_counts,
                    (row_indices, [*states, *states]),
                    probability / likelihood,
                )
        model = HiddenMarkovModel.from_counts(expected_counts)

    options = ModelOptions(
        states=2, iterations=2, word_symbols=2, broadcast_words=4, segment_tokens=2
    )
    scored_df = score_documents(
        make_documents_df(spark, list(enumerate(map(" ".join, texts)))),
        F.col("doc_id") >= 30,
        options,
    )
    doc_likelihoods = (
        sum(p for _, p in enumerate_state_paths(model, s))
        * math.prod(map(word_prob_given_symbol, text))
        for s, text in zip(sequences, texts)
    )
    assert [
        row.score for row in scored_df.orderBy("doc_id").collect()
    ] == pytest.approx(list(map(math.log10, doc_likelihoods)))


def test_handles_edge_case_rows_and_very_long_text(spark):
    rows = make_edge_case_rows() + [
        (30, make_random_text(random.Random(1), 60_000, 300)),
        (32, "x" * 100 + " w1"),
        (33, "x" * 100),
    ]
    scored_df = score_documents(
        with_clashing_columns(make_documents_df(spark, rows)),
        F.col("doc_id") % 2 != 0,
        SMALL_MODEL_OPTIONS,
    )
    assert_base_columns(
        scored_df.collect(), rows, lambda doc_id: doc_id is None or doc_id % 2 != 0
    )


def test_scores_are_independent_of_partitioning_and_broadcast_size(spark):
    rng = random.Random(2)
    rows = [(doc_id, make_random_text(rng, 40, 60)) for doc_id in range(60)]
    scores = []
    for partitions, broadcast_words in ((1, 1_000), (5, 8)):
        options = ModelOptions(
            states=3, iterations=2, word_symbols=5, broadcast_words=broadcast_words
        )
        scored_df = score_documents(
            make_documents_df(spark, rows, partitions), F.col("doc_id") < 10, options
        )
        scores.append([row.score for row in scored_df.orderBy("doc_id").collect()])
    assert scores[0] == pytest.approx(scores[1], rel=1e-9)


def test_handles_empty_training_set(spark):
    assert (
        score_documents(
            make_documents_df(spark, []), F.lit(False), SMALL_MODEL_OPTIONS
        ).collect()
        == []
    )
    rows = [(1, "only held out"), (2, None)]
    assert_base_columns(
        score_documents(
            make_documents_df(spark, rows), F.lit(True), SMALL_MODEL_OPTIONS
        ).collect(),
        rows,
        lambda _: True,
    )


def test_hmm_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir, stored_rows
):
    scored_rows = plans.language_model_scores(spark, data_dir).collect()
    assert_base_columns(
        scored_rows,
        stored_rows,
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2,
    )
    per_token_gains = [
        (row.score - row.base_score) / row.n_tokens
        for row in scored_rows
        if row.held_out
    ]
    assert np.median(per_token_gains) > 0.2
