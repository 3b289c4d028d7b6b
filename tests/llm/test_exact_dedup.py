import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa

from colophon.llm import exact_dedup, plans
from colophon.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_representatives,
)
from tests.llm.corpora import (
    Rows,
    collect_row_counts,
    make_documents_df,
    lower,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_exact_dedup(rows: Rows) -> Counter:
    ids_by_text, result = defaultdict(list), Counter()
    for doc_id, text in rows:
        ids_by_text[lower(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        result.update(
            (
                member_id,
                keep_id,
                len(ids),
                member_id == keep_id,
                sha256(text.encode()).hexdigest(),
            )
            for member_id in ids
        )
    return result


def test_hash_table_compares_contents_when_all_hashes_collide():
    contents = [b"a", b"b", b"", b"a", b"ab", b"b", b""]
    representatives = find_representatives(
        pa.array(contents), np.full(len(contents), 15, np.uint64)
    )
    assert [contents[index] for index in representatives] == contents
    assert len(set(representatives)) == len(set(contents))


def test_handles_edge_case_rows_and_very_long_texts(spark):
    rows = make_edge_case_rows() + [
        (20, "É"),
        (21, "é"),
        (22, "x" * 3_000_000),
        (23, "X" * 3_000_000),
        (24, "x" * 2_999_999),
    ]
    assert collect_row_counts(
        find_exact_duplicates(with_clashing_columns(make_documents_df(spark, rows))),
        *COLUMNS,
    ) == brute_force_exact_dedup(rows)


def test_oversized_buckets_are_repartitioned_recursively(spark, monkeypatch):
    rng = random.Random(0)
    levels = []
    original_resolve = exact_dedup._resolve

    def resolve_spy(records, spills, capacity, level):
        levels.append(level)
        return original_resolve(records, spills, capacity, level)

    monkeypatch.setattr(exact_dedup, "_resolve", resolve_spy)
    texts = [make_random_text(rng, 10) for _ in range(300)]
    rows = [
        (doc_id, "popular " * 15 if doc_id % 3 == 0 else rng.choice(texts))
        for doc_id in range(1_500)
    ]
    assert collect_row_counts(
        find_exact_duplicates(make_documents_df(spark, rows), bucket_bytes=1_500),
        *COLUMNS,
    ) == brute_force_exact_dedup(rows)
    assert max(levels) >= 2


def test_keeps_exactly_one_unmodified_row_per_duplicate_group(spark):
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, make_edge_case_rows() + [(30, "twice"), (30, "twice"), (30, "TWICE")]
        )
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_row_counts(
        deduplicated_df
    ) <= collect_row_counts(docs_df)
    expected = {
        (row[1], row[4])
        for row in brute_force_exact_dedup(
            [(row.doc_id, row.text) for row in docs_df.collect()]
        )
    }
    actual = [
        (row.doc_id, sha256(lower(row.text).encode()).hexdigest())
        for row in deduplicated_df.collect()
    ]
    assert Counter(actual) == Counter(expected)


def test_deduplication_does_not_shuffle_after_join(spark, data_dir, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    drop_exact_duplicates(plans.read_table(spark, data_dir, "documents")).explain()
    assert "Exchange" not in capsys.readouterr().out.partition("SortMergeJoin")[0]


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_plan_matches_brute_force_on_dataset(spark, data_dir, stored_rows):
    assert collect_row_counts(
        plans.exact_dedup(spark, data_dir)
    ) == brute_force_exact_dedup(stored_rows)
