"""All sentences and insults in this module are synthetic test data."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from colophon.llm import plans
from colophon.llm.margins import fit_linear, squared_hinge
from colophon.llm.sentences import split_sentences
from colophon.llm.string_kernel import Landmarks, SubsequenceKernel
from colophon.llm.toxicity import (
    ToxicityTrainingConfig,
    sample_labelled_docs,
    score_toxicity,
    train_toxicity_model,
)
from tests.builders import make_df
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_rows,
    texts,
    with_clashing_columns,
)

INSULTS = ["nitwit", "blockhead", "numbskull", "dimwit", "buffoon"]
HARMLESS_WORDS = "you are such a the kind helpful neighbour with block number skull head buffet dimmer witty friend".split()


def reference_kernel(
    left_word: str, right_word: str, kernel: SubsequenceKernel
) -> float:
    def extract_features(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), kernel.length):
            if (
                gaps := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights["".join(padded[i] for i in indices)] += kernel.decay**gaps
        return weights

    left = extract_features(left_word)
    right = extract_features(right_word)
    norm_product = math.hypot(*left.values()) * math.hypot(*right.values())
    return (
        sum(weight * right[key] for key, weight in left.items()) / (norm_product or 1)
    ) ** kernel.degree


def make_sentence(rng: random.Random, *extra_words: str) -> str:
    words = [*rng.choices(HARMLESS_WORDS, k=rng.randint(3, 9)), *extra_words]
    return " ".join(rng.sample(words, len(words))).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(make_sentence(rng, insult), 1) for insult in INSULTS * 60]
    rows += [(make_sentence(rng), 0) for _ in range(400)] + [
        (None, 0),
        ("", 1),
        ("friend", None),
        ("friend", 7),
    ]
    return train_toxicity_model(
        with_clashing_columns(make_df(spark, "text string, toxic int", rows * 2))
    )


@settings(max_examples=150)
@given(
    st.lists(st.text("abcé😀", min_size=1, max_size=9), min_size=1, max_size=6),
    st.lists(st.text("abcé😀", min_size=1, max_size=9), min_size=1, max_size=6),
    st.builds(
        SubsequenceKernel,
        st.integers(1, 4),
        st.integers(0, 9),
        st.floats(0.3, 1),
        st.integers(1, 3),
    ),
)
def test_kernel_matches_sum_over_all_subsequences(words, landmark_words, kernel):
    expected = np.array(
        [
            [reference_kernel(word, landmark, kernel) for landmark in landmark_words]
            for word in words
        ]
    )
    landmarks = Landmarks(texts(landmark_words), kernel)
    coefficients = np.arange(len(landmark_words)) - 1.5
    assert landmarks.summed_kernels(texts(words)) == pytest.approx(expected.sum(axis=0))
    assert landmarks.expansion(texts(words), coefficients) == pytest.approx(
        expected @ coefficients
    )


def test_nystrom_map_is_exact_between_landmark_and_any_word():
    kernel = SubsequenceKernel()
    landmarks = Landmarks(texts(INSULTS + HARMLESS_WORDS), kernel)
    landmark_features, word_features = (
        landmarks.summed_kernels(texts([word])) @ landmarks.projection()
        for word in ("nitwit", "nitwiit")
    )
    assert landmark_features @ word_features == pytest.approx(
        reference_kernel("nitwit", "nitwiit", kernel)
    )


def test_svm_satisfies_optimality_condition():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 6))
    costs = rng.uniform(0.5, 2, 300)
    labels = np.sign(features[:, 0] + rng.normal(0.3, 0.4, 300))
    weights, bias = fit_linear(features, labels, costs, squared_hinge)
    multipliers = 2 * costs * np.maximum(1 - labels * (features @ weights + bias), 0)
    assert weights == pytest.approx(multipliers * labels @ features, abs=0.02)


def test_splits_sentences_and_normalizes_obfuscated_words():
    cases = {
        "One, two. THRÉE!? four\nf.i-v*e": [
            ["one", "two"],
            ["thrée"],
            ["four"],
            ["five"],
        ],
        "": [],
        "am I a d i m w i t\nx y": [["am", "iadimwit"], ["x", "y"]],
        "... !": [],
        "z" * 70 + " ab" * 31: [["z" * 64, "z" * 6, *["ab"] * 30], ["ab"]],
    }
    tokenized = split_sentences(texts(cases))
    sentences = [
        tokenized.words_of(i).decoded() for i in range(tokenized.text_bounds[-1])
    ]
    assert [
        sentences[start:stop] for start, stop in pairwise(tokenized.text_bounds)
    ] == list(cases.values())


def test_sentence_margin_matches_kernel_expansion(model):
    svm = model.machine
    words = ["such", "a", "nitwiit", "neighbour", "nitwiit"]
    terms = zip(svm.landmarks.words.decoded(), svm.coefficients)
    expected = sum(
        weight * reference_kernel(word, landmark, SubsequenceKernel())
        for landmark, weight in terms
        for word in words
    )
    for _ in ("computed", "remembered"):
        assert svm.ranked(split_sentences(texts([" ".join(words)])))[
            1
        ] == pytest.approx([expected + svm.bias])


def test_flags_obfuscated_insults_but_not_similar_harmless_words(model):
    rng = random.Random(1)
    insertion_variants = [
        word[:i] + rng.choice("aeqxz19") + word[i:]
        for word in INSULTS
        for i in range(1, len(word))
    ]
    separator_variants = [
        separator.join(word.upper())
        for word in INSULTS
        for separator in ("", " ", ".", "-", "*")
    ]
    assert (
        np.mean(
            model.scores(texts(make_sentence(rng, word) for word in insertion_variants))
            >= 0.5
        )
        >= 0.9
    )
    assert (
        model.scores(
            texts(f"You are the {word} here." for word in separator_variants)
        ).min()
        >= 0.5
    )
    assert model.scores(texts(make_sentence(rng) for _ in range(300))).max() < 0.5


def test_scores_edge_cases_and_flags_insult_at_end_of_long_text(spark, model):
    rng = random.Random(2)
    long_text = " ".join([make_sentence(rng) for _ in range(50)] * 1_000)
    rows = [*make_edge_case_rows(), (20, long_text), (21, f"{long_text} You numbskull")]
    scored_df = score_toxicity(
        with_clashing_columns(make_documents_df(spark, rows)), model
    )
    assert collect_row_counts(scored_df, "doc_id", "predicted") == Counter(
        (doc_id, int(doc_id == 21)) for doc_id, _ in rows
    )
    assert scored_df.filter("score BETWEEN 0 AND 1 AND key = 'mine'").count() == len(
        rows
    )
    assert (
        score_toxicity(spark.sql("SELECT string(X'FF') || ' nitwit' AS text"), model)
        .first()
        .predicted
        == 1
    )
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()
    assert model.scores(texts([None, ""])).max() < 0.5


def test_sample_is_bounded_and_model_predicts_non_toxic_when_a_class_is_missing(
    spark, caplog
):
    docs = make_documents_df(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(50)]
    )
    labels_df = make_df(
        spark,
        "doc_id bigint, toxic int",
        [(None, 1), (1, None), *((n, 0) for n in range(50))] * 2,
    )
    sample_df = sample_labelled_docs(
        docs, labels_df, ToxicityTrainingConfig(sample_texts=7)
    )
    assert collect_row_counts(sample_df, "toxic") == {(False,): 7}
    for training_df in (sample_df, sample_df.limit(0)):
        assert collect_row_counts(
            score_toxicity(docs, train_toxicity_model(training_df)),
            "score",
            "predicted",
        ) == {(0.0, 0): 50}
    assert caplog.text.count("needs a toxic and a harmless text") == 2


def test_plan_is_accurate_on_held_out_data_and_does_not_shuffle(
    spark, large_data_dir, capsys
):
    scored_df = plans.toxicity(spark, large_data_dir)
    scored_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    held_out_df = scored_df.filter("held_out").join(
        plans.read_table(spark, large_data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.85 and positive_rate_by_label[0] <= 0.03
