import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from colophon.errors import RejectedInput
from colophon.llm import plans
from colophon.llm.arrays import lengths_to_offsets
from colophon.llm.cgk import Sequences, min_edit_distances
from colophon.llm.decontamination import (
    SearchOptions,
    drop_contaminated,
    find_benchmark_items,
)
from colophon.llm.piece_filter import SegmentFilter
from colophon.llm.scratch import ScratchStore
from tests.llm.corpora import (
    Rows,
    collect_row_counts,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
)


def min_substring_edit_distance(item: list, text: list) -> int:
    """Return the minimum edit distance between the item and any substring of the text, using dynamic programming."""
    costs = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_costs, costs = costs, [i]
        for j, text_word in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (item_word != text_word),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def make_benchmark_df(spark, rows: Rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def make_sequences(values: list[list[int]]) -> Sequences:
    lengths = np.array([len(value) for value in values])
    words = np.array([word for value in values for word in value], np.uint64)
    return Sequences(words, lengths_to_offsets(lengths)[:-1], lengths)


@settings(max_examples=200)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(1, 3), min_size=1), st.lists(st.integers(1, 3))),
        min_size=1,
    )
)
def test_edit_distances_are_exact(pairs):
    items, regions = zip(*pairs)
    expected = [min_substring_edit_distance(*pair) for pair in pairs]
    assert (
        min_edit_distances(make_sequences(items), make_sequences(regions)).tolist()
        == expected
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 2_500])
def test_recall_against_brute_force(spark, block_bytes, monkeypatch):
    stored_dfs = []
    original_store = ScratchStore.store
    monkeypatch.setattr(
        ScratchStore,
        "store",
        lambda *args: stored_dfs.append(original_store(*args)) or stored_dfs[-1],
    )
    rng = random.Random(0)
    items = [make_random_text(rng, rng.randint(5, 70)) for _ in range(30)]
    rows, expected = [], {}
    for doc_id in range(600):
        item = items[doc_id % len(items)]
        max_edits = len(item.split()) // 5
        edited_item = apply_random_edits(
            rng, item, rng.choice([0, 1, max_edits, max_edits, max_edits + 3])
        )
        text = " ".join(
            [
                make_random_text(rng, rng.randrange(30)),
                edited_item,
                make_random_text(rng, rng.randrange(30)),
            ]
        )
        rows.append((doc_id, text))
        if (
            distance := min_substring_edit_distance(item.split(), text.split())
        ) <= max_edits:
            expected[doc_id, doc_id % len(items)] = distance

    options = SearchOptions(block_bytes=block_bytes)
    matches_df = find_benchmark_items(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, list(enumerate(items))),
        options,
    )
    actual = {
        (row.doc_id, item_id): edits
        for row in matches_df.collect()
        for item_id, edits in row.matches
    }
    assert actual.items() <= expected.items()
    assert len(actual) >= options.target_recall * len(expected)
    assert all(pair in actual for pair, distance in expected.items() if distance == 0)
    assert sum(df.count() for df in stored_dfs) <= len(actual)


def test_recall_across_deletion_patterns_and_match_positions(spark):
    rng = random.Random(4)
    items = [make_random_text(rng, length).split() for length in [*range(5, 65)] * 3]
    deletion_patterns = (
        lambda pos, length: pos < length // 5,
        lambda pos, length: pos >= length - length // 5,
        lambda pos, length: 0 <= pos - length // 3 < length // 5,
        lambda pos, length: pos % 5 == 4,
    )
    cases = [
        (is_deleted, prefix_len, suffix_len)
        for is_deleted in deletion_patterns
        for prefix_len in (0, 9)
        for suffix_len in (0, 9)
    ]
    rows = []
    for case_id, (is_deleted, prefix_len, suffix_len) in enumerate(cases):
        for item in items:
            remaining_words = [
                word for pos, word in enumerate(item) if not is_deleted(pos, len(item))
            ]
            rows.append(
                (
                    case_id,
                    " ".join(
                        [
                            make_random_text(rng, prefix_len),
                            *remaining_words,
                            make_random_text(rng, suffix_len),
                        ]
                    ),
                )
            )
    matches_df = find_benchmark_items(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, list(enumerate(map(" ".join, items)))),
    )
    recalls = (
        matches_df.selectExpr("doc_id", "size(matches) AS found")
        .groupBy("doc_id")
        .avg("found")
        .collect()
    )
    assert min(recall for _, recall in recalls) >= 0.98


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(1, 4), min_size=1, max_size=12), min_size=1, max_size=4
    ),
    st.lists(st.lists(st.integers(1, 4), max_size=20), min_size=1, max_size=4),
    st.sampled_from([0, 0.2, 0.49]),
)
def test_segment_filter_has_no_false_negatives(items, texts, edit_ratio):
    max_edits = np.array([int(edit_ratio * len(item)) for item in items])
    batches = SegmentFilter(make_sequences(items), max_edits).places(
        make_sequences(texts)
    )
    candidates = {
        pair
        for text_indices, item_indices, _ in batches
        for pair in zip(text_indices, item_indices)
    }
    for (text_index, text), (item_index, item) in product(
        enumerate(texts), enumerate(items)
    ):
        assert (text_index, item_index) in candidates or min_substring_edit_distance(
            item, text
        ) > max_edits[item_index]


def test_segment_filter_is_selective_for_large_benchmark_with_shared_vocabulary():
    rng = np.random.default_rng(0)
    items, texts = (
        make_sequences(rng.zipf(1.15, size).tolist())
        for size in ((14_000, 40), (200, 500))
    )
    assert (
        sum(
            len(text_indices)
            for text_indices, _, _ in SegmentFilter(items, np.full(14_000, 8)).places(
                texts
            )
        )
        < 100
    )


def test_rejects_benchmark_item_matching_too_many_documents(spark):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, f"{'the' if doc_id < 60 else 'one'} text {doc_id}")
            for doc_id in range(100)
        ],
    )
    benchmark_df = make_benchmark_df(spark, [(1, "The"), (2, "text 99")])
    with pytest.raises(RejectedInput, match=r"max_share: 1 \(60 documents\)$"):
        drop_contaminated(docs_df, benchmark_df)
    assert drop_contaminated(docs_df, benchmark_df, max_share=1).count() == 39


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    rng = random.Random(1)
    item = make_random_text(rng, 20)
    null_id_item = make_random_text(rng, 12)
    benchmark_df = make_benchmark_df(
        spark,
        [(1, item), (1, item), (None, null_id_item), (3, None), (4, ""), (5, "a")],
    )
    halves = " ".join(item.split()[:10]), " ".join(item.split()[10:])
    clean_rows = make_edge_case_rows() + [(20, halves[0]), (21, halves[1])]
    contaminated_rows = [
        (22, f"«{null_id_item}"),
        (None, item.upper().replace(" ", ",\n")),
        (24, f"{make_random_text(rng, 400_000)} {item}"),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, clean_rows + contaminated_rows, partitions=1)
    )
    matched_rows = (
        find_benchmark_items(docs_df, benchmark_df)
        .filter("size(matches) > 0")
        .select("doc_id", "matches")
        .collect()
    )
    expected = {4: [(5, 0)], 5: [(5, 0)], 22: [(None, 0)], None: [(1, 0)], 24: [(1, 0)]}
    assert {row.doc_id: row.matches for row in matched_rows} == expected
    clean_rows = [row for row in clean_rows if row[1] not in ("a", "A")]
    assert collect_row_counts(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_row_counts(with_clashing_columns(make_documents_df(spark, clean_rows)))


def test_matches_short_items_and_scripts_without_spaces(spark):
    # These benchmark questions are synthetic.
    items = [
        (1, "Which moss grows fastest?"),
        (2, "哪一种苔藓在寒冷的石头上长得最快"),
        (3, "コケの色"),
        (4, "Name a lichen"),
    ]
    cases = {
        "Quiz: WHICH moss\ngrows fastest, and name a lichen. Name a lichen!": [
            (1, 0),
            (4, 0),
        ],
        "They asked “which moss grows fastest”": [(1, 0)],
        "which fern grows fastest; rename a lichen; which moss": [],
        "grows fastest": [],
        "请问哪一种苔藓在寒冷的石头上长得最快呢？": [(2, 0)],
        "请问哪一种苔藓在寒冷的木头上长得最快呢？": [(2, 1)],
        "このコケの色は緑です": [(3, 0)],
        "このコケの形は丸い": [],
    }
    docs_df = spark.createDataFrame(
        list(enumerate(cases)), "doc_id long, text string"
    ).coalesce(1)
    matches_df = find_benchmark_items(docs_df, make_benchmark_df(spark, items))
    assert {row.text: row.matches for row in matches_df.collect()} == cases


def test_long_item_requires_full_length_match(spark):
    rng = random.Random(3)
    item = make_random_text(rng, 2_000).split()
    every_fifth_changed = " ".join(
        "changed" if pos % 5 == 2 else word for pos, word in enumerate(item)
    )
    rows = [
        (1, f"{make_random_text(rng, 3_333)} {every_fifth_changed}"),
        (2, " ".join(item[:1_500] + ["other"] * 600)),
    ]
    matches_df = find_benchmark_items(
        make_documents_df(spark, rows), make_benchmark_df(spark, [(7, " ".join(item))])
    )
    assert {row.doc_id: row.matches for row in matches_df.collect()} == {
        1: [(7, 400)],
        2: [],
    }


def test_handles_empty_inputs(spark):
    rows = [(1, make_random_text(random.Random(2), 30))]
    assert (
        find_benchmark_items(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    for items in ([], [(1, None)]):
        assert (
            find_benchmark_items(
                make_documents_df(spark, rows), make_benchmark_df(spark, items)
            )
            .first()
            .matches
            == []
        )
    assert (
        find_benchmark_items(
            make_documents_df(spark, [(1, None)]), make_benchmark_df(spark, rows)
        )
        .first()
        .matches
        == []
    )


def test_plan_finds_every_verbatim_item_in_dataset(spark, data_dir, stored_rows):
    items = plans.read_table(spark, data_dir, "benchmark").collect()
    verbatim_matches = {
        (doc_id, item.item_id)
        for doc_id, text in stored_rows
        for item in items
        if item.text in text
    }
    actual = {
        (row.doc_id, item_id)
        for row in plans.decontamination(spark, data_dir).collect()
        for item_id in row.item_ids
    }
    assert verbatim_matches and verbatim_matches <= actual
    assert len(actual) < 0.05 * len(stored_rows)
