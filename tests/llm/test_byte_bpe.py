import base64
import os
import random
from collections import Counter
from hashlib import sha256
from itertools import batched, product

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from colophon.llm import plans
from colophon.llm.byte_bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_rows,
    texts,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return plans.load_standard_tokenizer()


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], plans.RANK_FILE), "rb"
    ) as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_tokenizer_matches_library(
    tokenizer: Tokenizer, library: tiktoken.Encoding, values: list[str]
) -> None:
    encoded = tokenizer.encode(texts(values))
    assert encoded.to_pylist() == [library.encode_ordinary(value) for value in values]
    assert tokenizer.decode(encoded).to_pylist() == [value.encode() for value in values]


@settings(max_examples=100)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs"]))
        | st.text("a's\n \x1c\x85 1é!")
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(tokenizer, library, values):
    assert_tokenizer_matches_library(tokenizer, library, values)


@pytest.mark.parametrize("plane", range(17))
def test_pretokenization_matches_tiktoken_for_every_code_point(
    tokenizer, library, plane
):
    characters = [
        chr(code_point)
        for code_point in range(plane << 16, plane + 1 << 16)
        if not 0xD800 <= code_point < 0xE000
    ]
    cases = [
        f"{character}'s  {character}1" if plane < 2 else f"{character}'s"
        for character in characters
    ]
    assert_tokenizer_matches_library(
        tokenizer, library, ["\n".join(batch) for batch in batched(cases, 64)]
    )


def test_encoding_matches_tiktoken_for_very_long_pretokens(tokenizer, library):
    rng = random.Random(0)
    letters = "".join(rng.choices("etaoinshr", k=20_000))
    assert_tokenizer_matches_library(
        tokenizer,
        library,
        ["a" * 30_001, "ab" * 9_000, " " * 5_000 + "x", "=" * 513, "=" * 512, letters],
    )


def test_encoding_matches_tiktoken_for_random_merge_ranks():
    rng = random.Random(1)
    tokens = [
        bytes(letters)
        for length in (2, 3, 4, 5)
        for letters in product(b"ab", repeat=length)
    ]
    for _ in range(10):
        vocabulary = [bytes([byte]) for byte in range(256)] + rng.sample(tokens, 40)
        ranks = {token: rank for rank, token in enumerate(vocabulary)}
        library = tiktoken.Encoding(
            "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        assert_tokenizer_matches_library(
            Tokenizer(ranks),
            library,
            ["".join(rng.choices("ab", k=size)) for size in (3, 5, 40, 700, 900)],
        )


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    rows = make_edge_case_rows() + [(20, "<|endoftext|>")]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    decoded_rows = decode_tokens(encode_texts(docs_df, tokenizer), tokenizer).collect()
    assert Counter((row.doc_id, row.text) for row in decoded_rows) == Counter(rows)
    for row in decoded_rows:
        assert (row.token_ids, row.decoded) == (
            library.encode_ordinary(row.text or ""),
            (row.text or "").encode(),
        )
    assert encode_and_decode(make_documents_df(spark, []), tokenizer).collect() == []


def test_decode_rejects_unknown_token_ids(tokenizer):
    assert tokenizer.decode(pa.array([None, []], pa.list_(pa.int32()))).to_pylist() == [
        b"",
        b"",
    ]
    for invalid_id in (-1, None, 10**6):
        with pytest.raises(ValueError):
            tokenizer.decode(pa.array([[invalid_id]], pa.list_(pa.int32())))


def test_plan_matches_tiktoken_on_dataset(spark, data_dir, stored_rows, library):
    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    encoded = [
        (doc_id, text, library.encode_ordinary(text)) for doc_id, text in stored_rows
    ]
    expected = [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    ]
    assert collect_row_counts(plans.byte_bpe(spark, data_dir)) == Counter(expected)
