"""Test that approximate reports match exact results within their stated error bounds."""

import numpy as np

from colophon.analytics.registry_citations import find_most_cited_dois
from colophon.analytics.research_output import (
    build_author_sketches,
    estimate_distinct_authors,
)
from colophon.models.evaluation import COUNT_FEATURES, feature_quantiles
from colophon.operators.features import FEATURES
from colophon.plans import (
    citations,
    citations_sql,
    modelling,
    modelling_sql,
    reports,
    reports_sql,
)
from tests.builders import collect_sorted_rows
from tests.comparison import run_sql


def query_exact_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_distinct_authors(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in query_exact_rows(reports_sql.EXACT_DISTINCT_AUTHORS, data_dir)
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(reports.approx_distinct_authors(spark, data_dir))
    }
    assert estimates.keys() == exact.keys()
    for key, (work_count, author_count) in exact.items():
        assert estimates[key][0] == work_count and abs(
            estimates[key][1] - author_count
        ) <= max(2, 0.05 * author_count)


def test_distinct_authors_at_high_cardinality(spark):
    works = spark.range(300_000).selectExpr(
        "true AS is_research",
        "IF(id = 0, 'anonymous', 'large') AS source_id",
        "int(id % 3) AS publication_year",
        "array(IF(id = 0, NULL, string(id % 100000))) AS author_ids",
    )
    anonymous_row, large_row = collect_sorted_rows(
        estimate_distinct_authors(build_author_sketches(works)).where(
            "publication_year IS NULL"
        )
    )
    assert anonymous_row == ("anonymous", None, 1, 0)
    assert large_row[2] == 299_999 and abs(large_row[3] - 100_000) <= 5_000


def test_most_cited(spark, large_data_dir):
    exact = dict(query_exact_rows(citations_sql.EXACT_MENTIONS, large_data_dir))
    total = sum(exact.values())
    estimates = collect_sorted_rows(citations.approx_most_cited(spark, large_data_dir))
    assert {doi for doi, _, _ in estimates} >= {
        doi for doi, mentions in exact.items() if mentions >= 0.001 * total
    }
    for doi, mentions, total_mentions in estimates:
        assert total_mentions == total and exact[doi] >= 0.0005 * total >= abs(
            mentions - exact[doi]
        )


def test_most_cited_when_distinct_dois_exceed_sketch_capacity(spark):
    doi_expr = "CASE WHEN id % 1000 = 0 THEN 'Often' WHEN id % 2500 = 1 THEN 'seldom' ELSE string(id) END"
    works = spark.range(500_000).selectExpr(
        f"array(named_struct('doi', {doi_expr})) AS reference"
    )
    ((cited_doi, mentions, total),) = collect_sorted_rows(find_most_cited_dois(works))
    assert (cited_doi, total) == ("often", 500_000) and abs(mentions - 500) <= 250


def test_feature_quantiles(spark, data_dir):
    works = run_sql(modelling_sql.WORKS_WITH_VERDICTS, data_dir).to_pandas()
    quantiles = collect_sorted_rows(modelling.approx_feature_quantiles(spark, data_dir))
    assert len(quantiles) == 2 * 6 * 6
    for is_research, feature, percentile, count, value in quantiles:
        sorted_values = np.sort(
            np.stack(works[works.is_research == is_research].features)[
                :, FEATURES.index(feature)
            ]
        )
        ranks = np.flatnonzero(sorted_values == value) + 1
        assert (
            count == len(sorted_values)
            and np.abs(ranks - percentile * count / 100).min() <= 0.001 * count + 1
        )


def test_feature_quantiles_with_many_large_integers(spark):
    start, count = 2**62, 200_000
    works = spark.range(start, start + count).selectExpr(
        "true AS is_research", *(f"id AS {f}" for f in COUNT_FEATURES)
    )
    for percentile, value in collect_sorted_rows(
        feature_quantiles(works), "percentile", "feature_value"
    ):
        assert abs(value - start + 1 - percentile * count / 100) <= 0.001 * count + 1
