import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from colophon.errors import RejectedInput
from colophon.llm import plans
from colophon.llm.language_id import (
    LanguageFilters,
    drop_unidentified,
    identify_languages,
    screen_languages,
    train_language_filters,
)
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_rows,
    texts,
    with_clashing_columns,
)

# Use ten synthetic languages so that the bitmasks span more than one byte.
_SYLLABLES = {
    f"l{lang_index}": [
        "".join(random.Random(100 * lang_index + n).choices("abcdefghiklmnoéßж", k=3))
        for n in range(12)
    ]
    for lang_index in range(10)
}


def generate_text(rng: random.Random, lang: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def filters(spark) -> LanguageFilters:
    rng = random.Random(0)
    rows = [
        (lang, generate_text(rng, lang, 150)) for lang in _SYLLABLES for _ in range(30)
    ]
    rows += [
        ("l0", generate_text(rng, "l1", 150)),
        (None, "unlabelled"),
        ("l2", None),
        ("digits", "123"),
    ]
    return train_language_filters(
        spark.createDataFrame(rows, "lang string, text string"), sample_bytes=25_000
    )


def test_identifies_language_of_unseen_texts(spark, filters):
    rng = random.Random(1)
    langs = list(_SYLLABLES) * 10
    rows = [
        (doc_id, generate_text(rng, lang, 12).title())
        for doc_id, lang in enumerate(langs)
    ]
    predictions = (
        identify_languages(make_documents_df(spark, rows), filters)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == langs
    assert min(row.score for row in predictions) > 0.7


def extract_ngrams(text: str) -> list[str]:
    normalized = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
    ngrams = (
        normalized[start : start + n]
        for n in (1, 3, 5)
        for start in range(len(normalized) - n + 1)
    )
    return [ngram for ngram in ngrams if ngram != " "]


def test_filter_predictions_match_exact_ngram_sets(spark):
    rng = random.Random(4)
    rows = [(lang, generate_text(rng, lang, 400)) for lang in _SYLLABLES]
    counts_by_lang = {lang: Counter(extract_ngrams(text)) for lang, text in rows}
    freqs_by_lang = {
        lang: {
            ngram: count / lang_counts.total() for ngram, count in lang_counts.items()
        }
        for lang, lang_counts in counts_by_lang.items()
    }
    ngram_profiles = {
        lang: {
            ngram
            for ngram, freq in freqs.items()
            if all(
                4 * freq >= other_freqs.get(ngram, 0)
                for other_freqs in freqs_by_lang.values()
            )
        }
        for lang, freqs in freqs_by_lang.items()
    }
    mixed_texts = [
        f"{generate_text(rng, lang, 60)}, 7: {generate_text(rng, 'l0', 25).upper()}"
        for lang in _SYLLABLES
    ]
    trained_filters = train_language_filters(
        spark.createDataFrame(rows, "lang string, text string")
    )
    for text, prediction in zip(
        mixed_texts, trained_filters.predict(texts(mixed_texts)).to_pylist()
    ):
        score, lang = max(
            (np.mean([ngram in profile for ngram in extract_ngrams(text)]), lang)
            for lang, profile in ngram_profiles.items()
        )
        # Allow a tolerance because the correction subtracts expected false positives, not actual ones.
        assert prediction == {
            "lang_pred": lang,
            "score": pytest.approx(score, abs=0.025),
        }


def test_tie_break_prefers_language_with_more_training_text(spark):
    labelled_df = spark.createDataFrame(
        [("a", "same"), ("b", "same same same"), ("c", "same same")], ["lang", "text"]
    )
    assert (
        train_language_filters(labelled_df)
        .predict(texts(["same"]))[0]["lang_pred"]
        .as_py()
        == "b"
    )


def test_prediction_does_not_truncate_long_text(filters):
    rng = random.Random(2)
    text = generate_text(rng, "l3", 40_000) + " " + generate_text(rng, "l9", 80_000)
    assert filters.predict(texts([text]))[0]["lang_pred"].as_py() == "l9"


def test_score_is_corrected_for_false_positives():
    half_full_bits = np.random.default_rng(0).integers(
        256, size=(1, 1 << 16), dtype=np.uint8
    )
    noise = "".join(
        random.Random(0).choices([chr(0x4E00 + n) for n in range(20_000)], k=30_000)
    )
    assert (
        LanguageFilters(("noise",), half_full_bits, np.array([0.125]))
        .predict(texts([noise]))[0]["score"]
        .as_py()
        < 0.01
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, filters):
    rows = make_edge_case_rows() + [(20, "12 + 3 = 15 ² 😀")]
    predictions = identify_languages(
        with_clashing_columns(make_documents_df(spark, rows)), filters
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (_SYLLABLES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter
        assert row["_"] == row.key == "mine"


def test_drops_texts_with_unidentified_language(spark, filters):
    rows = [
        (1, generate_text(random.Random(3), "l4", 30)),
        (2, None),
        (3, "404"),
        (4, "zzyx qqw vvut"),
        (5, "你好 世界"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    assert (
        drop_unidentified(docs_df, filters).collect()
        == docs_df.filter("doc_id = 1").collect()
    )
    reasons = [
        row.rejection
        for row in screen_languages(docs_df, filters).orderBy("doc_id").collect()
    ]
    assert reasons == [
        None,
        "no letters",
        "no letters",
        "no learned language",
        "no learned language",
    ]


def test_keeps_text_mixing_known_languages(filters):
    rng = random.Random(5)
    mixed_text = " ".join(generate_text(rng, lang, 150) for lang in _SYLLABLES)
    assert filters.rejections(texts([mixed_text]), 0.4).to_pylist() == [None]


@pytest.mark.parametrize("left_out", ["en", "es"])
def test_drops_unknown_language_in_same_script_but_keeps_short_texts(
    spark, data_dir, left_out
):
    docs_df = plans.read_table(spark, data_dir, "documents")
    trained_filters = train_language_filters(
        docs_df.filter(f"lang != '{left_out}' AND doc_id % 2 = 0")
    )
    held_out_rows = docs_df.filter("doc_id % 2 = 1").collect()
    groups = [
        [row.text for row in held_out_rows if row.lang == left_out],
        [row.text for row in held_out_rows if row.lang != left_out],
        [
            " ".join(row.text.split()[:4])
            for row in held_out_rows
            if row.lang != left_out
        ],
    ]
    rows = [(group_id, text) for group_id, group in enumerate(groups) for text in group]
    # Only use texts that meet the score threshold, so none is dropped for a low score.
    scores = (
        trained_filters.predict(texts(text for _, text in rows))
        .field("score")
        .to_pylist()
    )
    candidates_df = make_documents_df(
        spark, [row for row, score in zip(rows, scores) if score >= 0.4]
    )
    counts_before = collect_row_counts(candidates_df, "doc_id")
    counts_after = collect_row_counts(
        drop_unidentified(candidates_df, trained_filters), "doc_id"
    )
    unknown_retention, full_retention, short_retention = (
        counts_after[group_id,] / counts_before[group_id,] for group_id in range(3)
    )
    assert (
        unknown_retention <= 0.05 and full_retention >= 0.99 and short_retention >= 0.98
    ), (unknown_retention, full_retention, short_retention)


def test_handles_empty_input_and_unusable_training_data(spark, filters):
    empty_df = make_documents_df(spark, []).withColumn("lang", F.lit("l0"))
    assert identify_languages(empty_df, filters).collect() == []
    for labelled_df in (
        empty_df,
        make_documents_df(spark, [(1, "42")]).withColumn("lang", F.lit("l0")),
    ):
        predictions_df = identify_languages(
            make_documents_df(spark, [(1, "words")]),
            train_language_filters(labelled_df),
        )
        assert collect_row_counts(predictions_df, "lang_pred", "score") == {
            ("und", 0.0): 1
        }


def test_unlabelled_corpus_raises_instead_of_dropping_all_rows(spark):
    docs_df = make_documents_df(spark, [(1, "words"), (2, None)])
    for unlabelled_df in (
        docs_df,
        docs_df.withColumn("lang", F.lit(None).cast("string")),
    ):
        with pytest.raises(RejectedInput, match="No language was learned"):
            drop_unidentified(unlabelled_df, train_language_filters(unlabelled_df))
    assert drop_unidentified(
        docs_df.filter("doc_id = 2"), train_language_filters(docs_df)
    ).isEmpty()


def test_held_out_accuracy_on_dataset(spark, data_dir):
    predictions_df = plans.language_id(spark, data_dir).join(
        plans.read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        >= 0.98
    )
