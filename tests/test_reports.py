"""Test reports on small synthetic datasets against manually calculated results."""

from datetime import date

import pytest

from colophon.analytics import (
    combined,
    index_citations,
    publishers,
    registry_citations,
    research_output,
)
from colophon.models import evaluation
from tests.builders import make_df, collect_sorted_rows

INSTITUTIONS_SCHEMA = (
    "author_institutions array<array<struct<id: string, country_code: string>>>"
)


def make_author_institutions(*institution_ids: str) -> list[list[dict]]:
    return [
        [{"id": institution_id, "country_code": institution_id[0]}]
        for institution_id in institution_ids
    ]


def test_h_index_with_and_without_editorial_content(spark):
    rows = [
        (["a", "a", "b"], 10, True),
        *[(["a"], 3, False)] * 2,
        (["a", None], 1, True),
        (["c"], None, True),
    ]
    works = make_df(
        spark,
        "author_ids array<string>, cited_by_count bigint, is_research boolean",
        rows,
    )
    assert collect_sorted_rows(research_output.compute_h_indexes(works)) == [
        ("a", 4, 3, 2, 1),
        ("b", 1, 1, 1, 1),
        ("c", 1, 0, 1, 0),
    ]


def test_citation_counts_are_normalized_by_research_cohort_mean(spark):
    values_by_work = {
        "a": (None, True),
        "b": (2, True),
        "c": (2, True),
        "d": (12, True),
        "editorial": (99, False),
    }
    schema = "work_id string, field_name string, publication_year int, cited_by_count bigint, is_research boolean"
    works = make_df(
        spark,
        schema,
        [
            (work_id, "moss", 2020, *values)
            for work_id, values in values_by_work.items()
        ],
    )
    assert collect_sorted_rows(
        research_output.normalize_citation_counts(works).drop(
            "field_name", "publication_year"
        )
    ) == [
        ("a", 0, 4, 0.0, 0.0, False),
        ("b", 2, 4, 0.5, 0.25, False),
        ("c", 2, 4, 0.5, 0.25, False),
        ("d", 12, 4, 3.0, 0.75, True),
    ]


def test_countries_and_institutions_receive_fractional_credit(spark):
    rows = [
        (make_author_institutions("X1", "X2", "Y1"), True, True),
        (make_author_institutions("X1", "X2"), None, True),
        (make_author_institutions("X1", "Y1"), True, False),
    ]
    works = make_df(
        spark, f"{INSTITUTIONS_SCHEMA}, is_oa boolean, is_research boolean", rows
    )
    works = works.selectExpr("*", "2020 AS publication_year")
    countries = research_output.compute_open_access_by_country(works)
    assert collect_sorted_rows(countries) == [
        ("X", 2020, 2, 1, 0.5, 1.5),
        ("Y", 2020, 1, 1, 1, 0.5),
    ]
    network = research_output.build_collaboration_network(works).drop(
        "first_year", "last_year"
    )
    assert collect_sorted_rows(network) == [
        ("X1", "X2", 2, 1.5),
        ("X1", "Y1", 1, 0.5),
        ("X2", "Y1", 1, 0.5),
    ]


def test_two_year_impact_counts_only_the_two_following_years(spark):
    schema = "work_id string, source_id string, publication_year int, citable boolean, referenced_works array<string>"
    rows = [
        ("a", "J", 2020, True, []),
        ("b", "J", 2020, True, ["a"]),
        ("c", "J", 2021, False, ["a", "a", "b"]),
    ]
    rows += [("d", "K", 2021, False, ["a", "c"]), ("e", "K", 2023, False, ["a"])]
    assert collect_sorted_rows(
        index_citations.compute_two_year_impact(make_df(spark, schema, rows))
    ) == [
        ("J", 2021, 2, 3, 2, 1.5),
        ("J", 2022, 2, 0, 0, 0.0),
    ]


def test_co_citations_rank_by_count_and_then_by_id(spark, monkeypatch):
    monkeypatch.setattr(index_citations, "_ARTICLES_PER_BLOCK", 2)
    rows = [
        ("a", True, ["a", "b"]),
        ("b", True, None),
        ("c", True, []),
        ("d", True, []),
    ]
    rows += [("x", False, ["a", "b", "c", "d", "y"]), ("y", False, ["a", "d", "d"])]
    works = make_df(
        spark,
        "work_id string, is_article boolean, referenced_works array<string>",
        rows,
    )
    assert collect_sorted_rows(
        index_citations.find_top_co_cited(works, limit=2).filter(
            "work_id IN ('a', 'c')"
        )
    ) == [
        ("a", 1, "d", 2, 1.0),
        ("a", 2, "b", 1, 0.5),
        ("c", 1, "a", 1, pytest.approx(0.5**0.5)),
        ("c", 2, "b", 1, pytest.approx(0.5**0.5)),
    ]


def test_merged_citations_flag_presence_in_each_source(spark):
    registry_rows = [
        ("a", [{"doi": doi} for doi in ("B", "b", "z", "a", "")]),
        ("b", None),
    ]
    index_rows = [
        ("W1", "A", ["W2", "W3", "W4"]),
        ("W2", "b", ["W1"]),
        ("W3", "b", ["W2"]),
        ("W4", "", ["W1"]),
    ]
    merged = registry_citations.merge_citations(
        make_df(
            spark, "doi string, reference array<struct<doi: string>>", registry_rows
        ),
        make_df(
            spark,
            "work_id string, doi string, referenced_works array<string>",
            index_rows,
        ),
    )
    assert collect_sorted_rows(merged) == [
        ("a", "b", True, True, True),
        ("a", "z", True, False, False),
        ("b", "a", False, True, True),
    ]


def test_acceptance_delays_exclude_negative_values(spark):
    accepted = date(2020, 1, 11)
    rows = [
        (1, accepted, date(2020, 1, day), date(2020, 1, 31)) for day in (1, 11, 21)
    ] + [(1, accepted, None, None)]
    works = make_df(
        spark,
        "member bigint, accepted date, published_online date, published_print date",
        rows,
    )
    assert collect_sorted_rows(publishers.compute_acceptance_delays(works)) == [
        (1, 2, 1, 5.0, 9.0)
    ]


def test_license_uptake_uses_earliest_open_license(spark):
    def make_licensed_work(*licenses: tuple[str, int | None]) -> tuple:
        entries = [
            {"url": url, "content_version": "vor", "delay_in_days": delay}
            for url, delay in licenses
        ]
        return 1, "journal-article", date(2020, 1, 1), entries

    license_type = (
        "array<struct<url: string, content_version: string, delay_in_days: bigint>>"
    )
    rows = [
        make_licensed_work(("OPEN", 0), ("open", 9)),
        make_licensed_work(("open", 9), ("paid", 0)),
    ]
    rows += [make_licensed_work(("open", None)), make_licensed_work()]
    works = make_df(
        spark, f"member bigint, type string, issued date, license {license_type}", rows
    )
    assert collect_sorted_rows(publishers.compute_license_uptake(works, "open")) == [
        (1, 2020, 4, 1, 1, 1, 0.25)
    ]


def test_issns_are_grouped_transitively_into_journals(spark):
    works = make_df(
        spark, "issn string", [("2,3x",), ("1, 2",), ("3X",), ("9",), (None,)]
    )
    assert collect_sorted_rows(publishers.group_issns(works)) == [
        ("1", "1", 3, 1, 3),
        ("2", "1", 3, 2, 3),
        ("3X", "1", 3, 2, 3),
        ("9", "9", 1, 1, 1),
    ]


def test_publishers_with_equal_counts_share_a_rank(spark):
    rows = [(1, "B", "W1", True), (1, "B", "W2", False), (1, "A", None, None)]
    rows += [(2, "C", "W3", True), (3, None, None, None)]
    works = make_df(
        spark,
        "member bigint, publisher string, work_id string, is_research boolean",
        rows,
    )
    ranking = combined.rank_publishers(
        works.selectExpr("*", "'journal-article' AS type", "DATE '2020' AS issued")
    )
    assert collect_sorted_rows(ranking) == [
        (1, "B", 3, 2, 1, 0.5, 1),
        (2, "C", 1, 1, 1, 1.0, 1),
        (3, None, 1, 0, 0, None, 3),
    ]


def test_funder_metrics_deduplicate_funders_per_work(spark):
    duplicate_funders = [
        {"doi": "F", "award": ["a1", " A1"]},
        {"doi": "f", "award": ["b2"]},
    ]
    funder_schema = "funder array<struct<doi: string, award: array<string>>>"
    schema = f"{funder_schema}, is_research boolean, is_referenced_by_count bigint"
    works = make_df(
        spark,
        schema,
        [(duplicate_funders, True, 5), ([{"doi": "f", "award": None}], None, 2)],
    )
    assert collect_sorted_rows(combined.aggregate_funder_metrics(works)) == [
        ("f", 2, 1, 7, 2)
    ]


def test_confusion_counts_and_calibration(spark):
    rows = [
        (0.75, 0.75, True),
        (0.75, 0.0, False),
        (0.25, 0.25, True),
        (0.25, 0.25, False),
        (0.9, 0.9, None),
    ]
    works = make_df(spark, "model_proba double, proba double, verdict boolean", rows)
    assert collect_sorted_rows(evaluation.confusion_by_threshold(works, [50])) == [
        (False, 50, 1, 1, 1, 1, 0.5, 0.5, 0.5),
        (True, 50, 1, 0, 1, 2, 1.0, 0.5, 2 / 3),
    ]
    assert collect_sorted_rows(evaluation.calibration(works)) == [
        (3, 2, 0.25, 0.5, 0.3125),
        (8, 2, 0.75, 0.5, 0.3125),
    ]


def test_agreement_uses_latest_label_per_curator(spark):
    rows = [(1, "ann", False), (2, "ann", True), (3, "bo", True), (4, "cy", False)]
    labels = make_df(
        spark, "label_id bigint, curator string, is_research boolean", rows
    )
    agreement = evaluation.agreement_by_curator(
        labels.selectExpr("*", "'W1' AS work_id", "label_id AS labeled_at")
    )
    assert collect_sorted_rows(agreement) == [
        ("ann", 1, 2, 1, 0.5),
        ("bo", 1, 2, 1, 0.5),
        ("cy", 1, 2, 0, 0.0),
    ]
