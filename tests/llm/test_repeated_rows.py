"""Test that a table dominated by copies of one row, including its ID, does not cause task skew."""

import random
from collections import Counter

import pytest

from colophon.llm import packs
from colophon.llm.exact_dedup import drop_exact_duplicates
from colophon.llm.near_dedup import drop_near_duplicates
from colophon.llm.substring_dedup import remove_duplicate_word_spans
from colophon.llm.suffix_dedup import remove_duplicate_byte_spans
from colophon.operators.joins import HotKeys
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    make_random_text,
    with_clashing_columns,
)

NUM_DUPLICATES = 6_001
TEXT, OTHER = (make_random_text(random.Random(seed), 40) for seed in (0, 1))


@pytest.mark.parametrize(
    "remove, kept",
    [(remove_duplicate_word_spans, "text"), (remove_duplicate_byte_spans, "kept")],
)
def test_pack_stores_duplicate_rows_once(spark, monkeypatch, remove, kept):
    def run_dedup(rows) -> Counter:
        return collect_row_counts(
            remove(make_documents_df(spark, rows), pack_bytes=200_000).selectExpr(
                "doc_id", f"string({kept}) AS kept"
            )
        )

    class SizeLimitedPack(packs.Pack):
        def __init__(self, rows, *args):
            if len(rows) > 4:
                raise MemoryError("the copies met in one pack")
            super().__init__(rows, *args)

    monkeypatch.setattr(packs, "Pack", SizeLimitedPack)
    rows = [(1, TEXT), (2, None), (None, f"{TEXT} {OTHER}")]
    expected = {row: NUM_DUPLICATES if row[0] is None else 1 for row in run_dedup(rows)}
    assert run_dedup(rows + rows[-1:] * (NUM_DUPLICATES - 1)) == expected


@pytest.mark.parametrize(
    "drop, kept_ids, text_joins",
    [(drop_exact_duplicates, [2, 3, 4], 1), (drop_near_duplicates, [1, 4], 2)],
)
def test_every_text_join_salts_duplicate_rows(
    spark, monkeypatch, drop, kept_ids, text_joins
):
    max_bucket_sizes = []
    original_spread = HotKeys.spread

    def spread_spy(hot_keys, df, salt_col):
        salted_df = original_spread(hot_keys, df, salt_col)
        if hot_keys.keys == ("key",):
            max_bucket_sizes.append(
                max(collect_row_counts(salted_df, "key", salt_col).values())
            )
        return salted_df

    monkeypatch.setattr(HotKeys, "spread", spread_spy)
    docs = with_clashing_columns(
        make_documents_df(
            spark,
            [(1, TEXT)] * NUM_DUPLICATES + [(2, TEXT), (3, f"{TEXT} x"), (4, OTHER)],
            24,
        )
    )
    assert collect_row_counts(drop(docs)) == collect_row_counts(
        docs.filter(docs.doc_id.isin(kept_ids)).distinct()
    )
    assert (
        len(max_bucket_sizes) == text_joins
        and max(max_bucket_sizes) < NUM_DUPLICATES / 4
    )
