import random

import pytest

from colophon.llm.merkle import (
    TreeShape,
    extract_proofs,
    read_manifest,
    verify_documents,
    write_manifest,
)
from tests.builders import make_df
from tests.llm import merkle_by_hand as by_hand
from tests.llm.corpora import make_edge_case_rows, with_clashing_columns

CORPUS_SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string"


def make_corpus_rows(source_sizes: dict[str | None, int]) -> list[tuple]:
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    ids = random.Random(0).sample(range(-500, 5_000), len(sources))
    return [
        (doc_id, source, "en", 5, f"té {doc_id}")
        for doc_id, source in zip(ids, sources)
    ]


@pytest.mark.parametrize("shape", [TreeShape(3, 2), TreeShape(2, 3)], ids=str)
def test_proofs_match_reference_for_uneven_tree_sizes(spark, tmp_path, shape):
    source_sizes = {f"s{size}": size for size in (*range(1, 12), 27, 28, 64, 65, 82)}
    rows = make_corpus_rows(source_sizes | {None: 2, "": 3, "😀": 1, "￮": 1})
    root, expected = by_hand.manifest(rows, shape.arity)
    write_manifest(
        make_df(spark, CORPUS_SCHEMA, rows).repartition(3), str(tmp_path), shape
    )

    manifest = read_manifest(spark, str(tmp_path))
    assert manifest.root == root
    assert sorted(map(tuple, extract_proofs(manifest).collect())) == sorted(expected)
    level_dfs = [
        level_df.filter("tree = '/s82'") for level_df in manifest.sources.levels
    ]
    node_counts = [
        level_df.selectExpr("sum(size(nodes))").first()[0] for level_df in level_dfs
    ]
    assert node_counts == [-(-82 // shape.tile_nodes**level) for level in range(3)]


def test_verification_passes_edge_case_rows_and_fails_tampered_or_unknown_rows(
    spark, tmp_path
):
    rows = [
        (doc_id, "ab"[i % 2], None, None, text)
        for i, (doc_id, text) in enumerate(make_edge_case_rows())
    ]
    rows += [(20, None, "en", 1, "long " * 400_000), *[(21, "a", "en", 4, "same")] * 50]
    root, reference_entries = by_hand.manifest(rows, 3)
    manifest = write_manifest(
        with_clashing_columns(make_df(spark, CORPUS_SCHEMA, rows)), str(tmp_path)
    )

    # Simulate tampering: replace a null text with an empty one, change a source, and add rows not in the manifest.
    tampered_rows = [(1, "a", None, None, ""), (4, "c", None, None, "a")]
    unknown_rows = [(99, "a", None, None, "new"), (None, "a", None, None, "new")]
    docs_df = with_clashing_columns(
        make_df(spark, CORPUS_SCHEMA, rows + tampered_rows + unknown_rows)
    )
    by_leaf, by_id = (
        {entry[key]: entry for entry in reversed(reference_entries)} for key in (1, 0)
    )
    expected = [(*by_leaf[by_hand.hash_leaf(row)], root, True) for row in rows]
    expected += [
        (
            *by_id[row[0]],
            by_hand.compute_root_from_proof(by_hand.hash_leaf(row), by_id[row[0]][3]),
            False,
        )
        for row in tampered_rows
    ]
    expected += [(row[0], None, None, None, None, False) for row in unknown_rows]

    def sort_key(row: tuple) -> str:
        return str((row[0], row[1], row[4]))

    assert sorted(
        map(tuple, verify_documents(docs_df, manifest).collect()), key=sort_key
    ) == sorted(expected, key=sort_key)


def test_root_is_leaf_for_single_document_and_none_for_empty_corpus(spark, tmp_path):
    rows = make_corpus_rows({"a": 1})
    single_doc_manifest = write_manifest(
        make_df(spark, CORPUS_SCHEMA, rows), f"{tmp_path}/lone"
    )
    assert [tuple(row) for row in extract_proofs(single_doc_manifest).collect()] == [
        (rows[0][0], single_doc_manifest.root, single_doc_manifest.root, [])
    ]
    assert verify_documents(
        make_df(spark, CORPUS_SCHEMA, []), single_doc_manifest
    ).isEmpty()

    empty_manifest = write_manifest(
        make_df(spark, CORPUS_SCHEMA, []), f"{tmp_path}/empty"
    )
    assert empty_manifest.root is None
    assert (
        not verify_documents(make_df(spark, CORPUS_SCHEMA, rows), empty_manifest)
        .first()
        .verified
    )


@pytest.mark.parametrize(("arity", "stride"), [(1, 4), (3, 0), (3, 9)])
def test_rejects_invalid_tree_shapes(arity, stride):
    with pytest.raises(ValueError):
        TreeShape(arity, stride)
