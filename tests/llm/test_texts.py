import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from colophon.llm.texts import PRESERVE_CASE, LOWER_CASE, Texts
from tests.llm.corpora import lower, make_string_array, texts, words

_TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x0c\r\x00\x1c aAbÉ😀", max_size=30), max_size=8
)


@settings(max_examples=200)
@given(_TEXTS)
def test_word_tokenization_matches_reference_regex(values):
    for case_folding, fold_case in (
        (PRESERVE_CASE, lambda text: text),
        (LOWER_CASE, lower),
    ):
        tokenized = texts(values).words(case_folding)
        assert tokenized.joined().decoded() == [
            "".join(f"{word} " for word in words(fold_case(text))) for text in values
        ]
        assert tokenized.counts.tolist() == [len(words(text)) for text in values]


@settings(max_examples=200)
@given(_TEXTS)
def test_hash_depends_only_on_text(values):
    hashes = texts(values).hashes()
    assert hashes.tolist() == [texts([value]).hashes()[0] for value in values]
    assert len(set(hashes)) == len({value or "" for value in values})


def test_extracts_substrings_from_sliced_arrow_array():
    sliced = Texts.of(make_string_array(["left out", "abc", None, "def"])[1:])
    assert sliced.decoded() == ["abc", "", "def"]
    assert sliced.cut(np.array([2, 0]), np.array([5, 3])).decoded() == ["cde", "abc"]
