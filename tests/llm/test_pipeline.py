import random

from pyspark.sql import functions as F

import corpus_pipeline
from colophon.llm.plans import read_table
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    apply_random_edits,
    with_clashing_columns,
)


def run_stages(spark, docs, data_dir, output_dir):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        yield docs


def test_each_stage_drops_expected_documents(spark, data_dir, tmp_path):
    rng = random.Random(0)
    benchmark_text = read_table(spark, data_dir, "benchmark").first().text
    # Build a synthetic language from six syllables.
    vocabulary = [
        "".join(rng.choices(["ka", "lo", "mi", "ne", "ru", "sa"], k=3))
        for _ in range(200)
    ]
    text_a, text_b, text_c, text_d, long_text = (
        " ".join(rng.choices(vocabulary, k=k)) for k in (300, 300, 300, 300, 90_000)
    )
    rows = [
        (1, text_a),
        (2, text_a.upper()),
        (3, text_b),
        (3, text_b),
        (4, apply_random_edits(rng, text_b, 2)),
        (5, f"{text_c} {benchmark_text}"),
    ]
    rows += [(6, None), (7, ""), (8, "404 :-("), (None, text_d), (10, long_text)]
    docs = with_clashing_columns(make_documents_df(spark, rows)).withColumn(
        "lang", F.when(F.col("doc_id") != 2, "ka")
    )

    *filtered_dfs, tokens_df = run_stages(spark, docs, data_dir, tmp_path)
    assert all(
        collect_row_counts(df) <= collect_row_counts(docs) for df in filtered_dfs
    )
    assert [sorted(row.doc_id or 0 for row in df.collect()) for df in filtered_dfs] == [
        [0, 1, 2, 3, 3, 4, 5, 10],
        [0, 2, 3, 4, 5, 10],
        [0, 2, 3, 5, 10],
        [0, 2, 3, 10],
    ]
    assert set(collect_row_counts(tokens_df, "doc_id", "round_trips")) == {
        (None, True),
        (2, True),
        (3, True),
        (10, True),
    }


def test_empty_table_stays_empty(spark, data_dir, tmp_path):
    docs = read_table(spark, data_dir, "documents").limit(0)
    assert [df.count() for df in run_stages(spark, docs, data_dir, tmp_path)] == [0] * 5


def test_pipeline_retains_most_documents(spark, data_dir, stored_rows):
    result_rows = (
        corpus_pipeline.run(spark, data_dir).select("doc_id", "round_trips").collect()
    )
    assert (
        0.75 * len(stored_rows)
        < len({row.doc_id for row in result_rows})
        == len(result_rows)
        < len(stored_rows)
    )
    assert all(row.round_trips for row in result_rows)
