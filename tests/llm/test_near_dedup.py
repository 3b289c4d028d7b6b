import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from colophon.llm import near_dedup, plans, prefix_filter
from colophon.llm.near_dedup import (
    SimilarityOptions,
    drop_near_duplicates,
    find_near_duplicates,
)
from colophon.llm.shingles import ShingleSets, compute_overlap_sizes
from colophon.llm.texts import LOWER_CASE
from tests.llm.corpora import (
    Rows,
    collect_row_counts,
    make_documents_df,
    apply_random_edits,
    lower,
    make_edge_case_rows,
    make_random_text,
    texts,
    with_clashing_columns,
    words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")
_SHORT_TEXT = st.lists(st.sampled_from(["a", "A", "b", "ab"]), max_size=12).map(
    " ".join
)


def extract_shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words(lower(text))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_near_dedup(rows: Rows, width: int) -> Counter:
    """Compute the expected near-duplicate components by comparing all pairs that share a shingle."""
    shingle_sets = [extract_shingles(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    components = [{i} for i in range(len(rows))]
    for i, shingles in enumerate(shingle_sets):
        for j, overlap in Counter(
            j for shingle in shingles for j in inverted_index[shingle]
        ).items():
            if (
                100 * overlap >= 80 * (len(shingles) + len(shingle_sets[j]) - overlap)
                and j not in components[i]
            ):
                for member in (merged := components[i] | components[j]):
                    components[member] = merged
        for shingle in shingles:
            inverted_index[shingle].append(i)
    min_ids = [
        min((rows[n][0] for n in component if rows[n][0] is not None), default=None)
        for component in components
    ]
    return Counter(
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


@settings(max_examples=200)
@given(st.lists(st.tuples(_SHORT_TEXT, _SHORT_TEXT), min_size=1), st.integers(1, 5))
def test_set_sizes_and_overlaps_are_exact(pairs, width):
    values = [text for side in zip(*pairs) for text in side]
    tokenized = texts(values).words(LOWER_CASE)
    set_pairs = [
        (extract_shingles(left, width), extract_shingles(right, width))
        for left, right in pairs
    ]
    assert list(zip(*compute_overlap_sizes(tokenized, width))) == [
        (len(left & right), len(left | right)) for left, right in set_pairs
    ]
    assert ShingleSets.of(tokenized, width).sizes.tolist() == [
        len(extract_shingles(text, width)) for text in values
    ]


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    values = [
        " ".join(f"w{n}" for n in range(start, start + 300)) for start in (0, 100)
    ]
    left, right = ShingleSets.of(texts(values).words(LOWER_CASE), 1).signatures(
        permutations=4_000, seed=0
    )
    assert (left == right).reshape(2, -1).mean(axis=1) == pytest.approx(
        [0.5, 0.5], abs=0.03
    )


def test_chains_clusters_and_edge_cases_match_brute_force(spark):
    rng = random.Random(0)
    chain = [make_random_text(rng, 150)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    # Exclude each cluster's base text so that the cluster has no central member.
    base_texts = [make_random_text(rng, 100) for _ in range(5)]
    cluster_texts = [
        apply_random_edits(rng, base_text, rng.randint(1, 4))
        for base_text in base_texts
        for _ in range(60)
    ]
    prefix_texts = [
        " ".join(f"n{n}" for n in range(length)) for length in (103, 83, 66)
    ]
    values = chain + cluster_texts + prefix_texts + ["two words", "TWO  words", "two"]
    rows = make_edge_case_rows() + list(
        zip(rng.sample(range(100, 10**6), len(values)), values)
    )
    result_df = find_near_duplicates(
        with_clashing_columns(make_documents_df(spark, rows)),
        SimilarityOptions(shingle_words=4),
    )
    assert collect_row_counts(result_df, *COLUMNS) == brute_force_near_dedup(rows, 4)


def test_comparison_count_is_linear_for_large_groups(spark, monkeypatch):
    rng = random.Random(1)
    pair_counts = []
    original_confirm = near_dedup._Linker._confirm

    def confirm_spy(linker, pairs, texts):
        pair_counts.append(pairs.distinct().count())
        return original_confirm(linker, pairs, texts)

    monkeypatch.setattr(near_dedup._Linker, "_confirm", confirm_spy)
    base_text = make_random_text(rng, 120)
    passage = make_random_text(rng, 60)
    values = [apply_random_edits(rng, base_text, 1) for _ in range(3_000)]
    values += [f"{passage} {make_random_text(rng, 20)}" for _ in range(3_000)] + [
        "one exact copy"
    ] * 3_000
    result_df = find_near_duplicates(make_documents_df(spark, list(enumerate(values))))
    assert {row.doc_id for row in result_df.filter("kept").collect()} == {
        0,
        *range(3_000, 6_001),
    }
    assert sum(pair_counts) < 10 * len(values)


def test_templated_documents_avoid_all_pairs_join_without_missing_matches(
    spark, monkeypatch
):
    join_row_counts = []
    original_join_many = prefix_filter.join_many

    def join_many_spy(*args):
        join_row_counts.append((joined_df := original_join_many(*args)).count())
        return joined_df

    monkeypatch.setattr(prefix_filter, "join_many", join_many_spy)
    template = [f"t{position}" for position in range(400)]
    for num_docs in (500, 2_000):
        # The template has 16 slots with 20 possible values each. Documents that match in at least 8 are near duplicates.
        slots = np.random.default_rng(num_docs).integers(20, size=(num_docs, 16))
        for i in range(0, 200, 2):
            matching_slots = random.Random(i).sample(range(16), 7 + i % 4 // 2)
            slots[i + 1, matching_slots] = slots[i, matching_slots]
        rows = []
        for doc_id, values in enumerate(slots):
            template[12::25] = (f"s{slot}v{value}" for slot, value in enumerate(values))
            rows.append((doc_id, " ".join(template)))
        adjacency = (slots[:, None] == slots).sum(axis=2) >= 8
        component_ids = np.arange(num_docs)
        for _ in range(5):
            component_ids = np.where(adjacency, component_ids, num_docs).min(axis=1)
        result_rows = (
            find_near_duplicates(make_documents_df(spark, rows))
            .orderBy("doc_id")
            .collect()
        )
        assert [row.component_id for row in result_rows] == component_ids.tolist()
        assert join_row_counts[-1] < sum(row.n_shingles for row in result_rows)
    assert (
        join_row_counts[1] < 12 * join_row_counts[0]
        and join_row_counts[1] < 2_000**2 / 8
    )


def test_keeps_exactly_one_unchanged_row_per_component(spark):
    rng = random.Random(2)
    text = make_random_text(rng, 200)
    other_text = make_random_text(rng, 200)
    rows = [
        (5, text),
        (3, text + " a"),
        (3, text + " a"),
        (3, text + " b"),
        (None, other_text),
        (8, None),
        (9, ""),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and collect_row_counts(
        deduplicated_df
    ) <= collect_row_counts(docs)
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        [(3,), (None,), (8,), (9,)]
    )


def test_empty_table(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_plan_matches_brute_force_on_dataset(spark, data_dir, stored_rows):
    assert collect_row_counts(
        plans.near_dedup(spark, data_dir)
    ) == brute_force_near_dedup(stored_rows, 4)
