"""The names, identifiers and citations in these tests are synthetic."""

import random
from collections import Counter
from datetime import date
from math import comb

from pyspark.sql import functions as F

from colophon.matching import authors, references
from colophon.matching.affiliations import AFFILIATION_FIELDS, match_organisations
from colophon.matching.authors import AUTHOR_FIELDS, author_persons
from colophon.matching.references import UNSTRUCTURED_FIELDS, match_by_text
from colophon.matching.titles import match_by_title
from colophon.operators import joins
from colophon.operators.registry_works import get_deduplicated_works
from colophon.plans.dataset import Dataset
from colophon.schemas import works_schema
from colophon.sources.workspace import materialize
from tests.builders import (
    SHARDS_SCHEMA,
    make_date_parts,
    make_df,
    make_shard_json,
    collect_sorted_rows,
)


def make_works_df(spark, items: list[dict], fields: tuple[str, ...]):
    return get_deduplicated_works(
        make_df(spark, SHARDS_SCHEMA, [("1.json", make_shard_json(*items))]),
        works_schema("doi", "indexed", *fields),
    )


def test_title_matching_agrees_with_brute_force_search(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 5)
    rng = random.Random(4)
    base_titles = [
        rng.sample([f"w{n}" for n in range(size + 30)], size)
        for size in (4, 5, 6, 9, 10, 15, 21, 44, 55, 900)
    ]

    def make_variant(n: int) -> tuple[str, list[str], int]:
        if n % 3 == 0:
            return str(n), ["a", "very", "common", "title"], 2020
        tokens = [word for word in rng.choice(base_titles) if rng.random() > 0.1]
        return (
            str(n),
            tokens + rng.sample(["a", "b"], rng.randint(0, 1)),
            rng.randint(2018, 2021),
        )

    index_works = [make_variant(n) for n in range(150)]
    registry_works = [make_variant(n) for n in range(180)]
    expected = [
        (work_id, doi, similarity)
        for work_id, a, year in index_works
        for doi, b, issued in registry_works
        if min(len(a), len(b)) >= 4 and abs(year - issued) <= 1
        if (similarity := len({*a} & {*b}) / len({*a, *b})) >= 0.8
    ]
    ineligible_rows = [
        ("has doi", "10.1/x", "a very common title", 2020),
        ("no year", "", "a very common title", None),
    ]
    index_rows = [
        (work_id, None, ", ".join(title * 2).upper(), year)
        for work_id, title, year in index_works
    ]
    matches_df = match_by_title(
        make_df(
            spark,
            "work_id string, doi string, title string, publication_year int",
            index_rows + ineligible_rows,
        ),
        make_df(
            spark,
            "doi string, title string, issued date",
            [
                *(
                    (doi, " ".join(title), date(year, 1, 1))
                    for doi, title, year in registry_works
                ),
                ("untitled", None, None),
            ],
        ),
    )
    assert any(similarity == 0.8 for _, _, similarity in expected)
    assert collect_sorted_rows(matches_df) == sorted(expected)


def test_free_text_matching_handles_multiple_citation_styles(spark):
    def make_article(doi: str, title: str, family: str, year: int) -> dict:
        journal_fields = {
            "container-title": ["Annals of Moss"],
            "volume": str(year - 2000),
            "page": "10-20",
        }
        return {
            "DOI": doi,
            "title": [title],
            "author": [{"family": family}],
            "issued": make_date_parts(year),
            **journal_fields,
        }

    cases = {
        "Velm (2019) Slow growth on cold stones. Annals of Moss 19": "10.1/a",
        "VELM, K.: Slow growth on cold sto... Ann. Moss, vol. 19, 2019a.": "10.1/a",
        "Anon (2020) Slow growth on cold stones. Annals of Moss 20": "10.1/b",
        "Velm (2019) An unrelated book about kites. Kite Press": None,
        "Orr (2019) Editorial. Annals of Moss 19": None,
        "Personal communication": None,
        "K. Velm, Ann. Moss 19, 10 (2019).": None,
        "P. Tarn, Ann. Moss 20, 10 (2020).": "10.1/b",
        "Senn (2019) Comment on slow growth on cold stones. Annals of Moss 19": "10.1/e",
        "Velm (2019) Slow growth on cold stones II. Annals of Moss 19": None,
        "Tarn (2018) A census of lichens in city parks with notes on dogs. Annals of Moss 18": None,
    }
    reference_entries = [{"unstructured": text} for text in cases] + [
        {"DOI": "10.1/a", "unstructured": "known"},
        None,
        {},
    ]
    items = [
        make_article("10.1/a", "Slow growth on cold stones", "Velm", 2019),
        make_article("10.1/b", "Slow growth on cold stones", "Tarn", 2020),
        make_article("10.1/c", "Editorial", "Orr", 2019),
        make_article("10.1/d", "Editorial", "Orr", 2019),
        make_article("10.1/e", "Comment on slow growth on cold stones", "Senn", 2019),
        make_article("10.1/f", "Spores in the wind", "Velm", 2019),
        make_article(
            "10.1/g",
            "A census of lichens on sea cliffs between two long northern fjords",
            "Tarn",
            2018,
        ),
        {"DOI": "10.1/citing", "reference": reference_entries},
    ]
    matches_df = match_by_text(make_works_df(spark, items, UNSTRUCTURED_FIELDS))
    assert [
        doi for _, doi in collect_sorted_rows(matches_df, "reference_no", "matched_doi")
    ] == list(cases.values())


def test_finds_matches_and_ties_when_other_works_have_the_rarest_blocking_keys(spark):
    def make_article(doi: str, title: str, family: str, **fields) -> dict:
        return {
            "DOI": doi,
            "title": [title],
            "author": [{"family": family}],
            "container-title": ["Moss"],
            **fields,
        }

    cases = {
        "Velm (2019) Slow growth on cold stones. Moss 19": "10.1/no-volume",
        "Tarn (2020) Spores carried by northern winds. Moss 20": "10.1/no-date",
        "Orr (2018) Lichens of old city parks. Moss 18": None,
    }
    coauthors = [{"family": "Senn"}, {"family": "Orr"}]
    items = [
        make_article(
            "10.1/no-volume",
            "Slow growth on cold stones",
            "Velm",
            issued=make_date_parts(2019),
        ),
        make_article(
            "10.1/sequel",
            "Slow growth on cold stones II",
            "Velm",
            issued=make_date_parts(2019),
            volume="19",
        ),
        make_article(
            "10.1/no-date", "Spores carried by northern winds", "Tarn", volume="20"
        ),
        make_article(
            "10.1/comment",
            "Comment on spores carried by northern winds",
            "Senn",
            issued=make_date_parts(2020),
            volume="20",
        ),
        # tie-a has the rarest blocking keys. It loses two points on first author, and tie-b loses two on year.
        make_article(
            "10.1/tie-a",
            "Lichens of old city parks",
            "Senn",
            issued=make_date_parts(2018),
            volume="18",
            author=coauthors,
        ),
        make_article("10.1/tie-b", "Lichens of old city parks", "Orr", volume="18"),
        {"DOI": "10.1/citing", "reference": [{"unstructured": text} for text in cases]},
    ]
    matches_df = match_by_text(make_works_df(spark, items, UNSTRUCTURED_FIELDS))
    assert [
        doi for _, doi in collect_sorted_rows(matches_df, "reference_no", "matched_doi")
    ] == list(cases.values())


def test_common_title_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    def make_article(n: int) -> dict:
        # A few citations have a truncated title and no year or volume, so the common phrase is their only blocking key.
        citation_suffix = (
            f"{n}moss on {n}stones. Annals {n % 40} (2019)"
            if n % 3
            else f"{n}mos. Ann."
        )
        work = {
            "DOI": f"10.1/{n}",
            "title": [f"A study of {n}moss on {n}stones"],
            "author": [{"family": f"{n}velm"}],
        }
        journal_fields = {
            "container-title": ["Annals"],
            "volume": str(n % 40),
            "issued": make_date_parts(2019),
        }
        return (
            work
            | journal_fields
            | {
                "reference": [
                    {"unstructured": f"{n}velm: A study of {citation_suffix}"}
                ]
                * (n % 3 or n < 30)
            }
        )

    join_row_counts = []
    works_df = materialize(
        make_works_df(spark, list(map(make_article, range(600))), UNSTRUCTURED_FIELDS)
    )

    def spy_join_many(*args):
        join_row_counts.append((joined_df := joins.join_many(*args)).count())
        return joined_df

    monkeypatch.setattr(references, "join_many", spy_join_many)
    matches = collect_sorted_rows(match_by_text(works_df))
    assert all(citing_doi == matched_doi for citing_doi, _, matched_doi, _ in matches)
    assert sum(join_row_counts) < 20 * len(matches)

    monkeypatch.setattr(references, "_CROWD", 10**9)
    assert collect_sorted_rows(match_by_text(works_df)) == matches
    assert join_row_counts[-1] > 600 * len(matches)


def test_free_text_matching_avoids_broadcast_joins(spark, configure, monkeypatch):
    def make_article(n: int) -> dict:
        work = {
            "DOI": f"10.1/{n}",
            "title": [f"A study of {n}moss on {n}stones"],
            "author": [{"family": f"{n}velm"}],
        }
        citation = f"{n}velm: A study of {n}moss on {n}stones. Annals (2019)"
        return work | {
            "container-title": ["Annals"],
            "issued": make_date_parts(2019),
            "reference": [{"unstructured": citation}],
        }

    # Put every table under the auto-broadcast threshold and make any broadcast fail.
    configure("spark.sql.autoBroadcastJoinThreshold", "1g")
    configure("spark.sql.maxBroadcastTableSize", 1)
    monkeypatch.setattr(references, "_CROWD", 0)
    matches_df = match_by_text(
        make_works_df(spark, list(map(make_article, range(40))), UNSTRUCTURED_FIELDS)
    )
    assert collect_sorted_rows(matches_df, "citing_doi", "matched_doi") == sorted(
        (f"10.1/{n}", f"10.1/{n}") for n in range(40)
    )


def test_unmatched_phrases_are_not_combined_with_numeric_tokens(spark, monkeypatch):
    notes = " ".join(
        f"{letter}note {number}"
        for number, letter in enumerate("abcdefghijklmnopqrst", 30)
    )
    citations = [
        "Velm (2019) Slow growth on cold stones",
        f"Velm (2019) Slow growth on cold stones. {notes}",
    ]
    cited_work = {
        "DOI": "10.1/a",
        "title": ["Slow growth on cold stones"],
        "author": [{"family": "Velm"}],
    }
    citing_work = {
        "DOI": "10.1/citing",
        "reference": [{"unstructured": text} for text in citations],
    }
    lookup_row_counts = []

    def spy_lookup(df, *args):
        lookup_row_counts.append(df.count())
        return joins.lookup(df, *args)

    monkeypatch.setattr(references, "lookup", spy_lookup)
    matches_df = match_by_text(
        make_works_df(
            spark,
            [cited_work | {"issued": make_date_parts(2019)}, citing_work],
            UNSTRUCTURED_FIELDS,
        )
    )
    assert collect_sorted_rows(matches_df, "reference_no", "matched_doi") == [
        (1, "10.1/a"),
        (2, None),
    ]
    assert sum(lookup_row_counts) < 6 * len(" ".join(citations).split())


def test_truncated_citations_match_their_source_works(spark, large_data_dir):
    works_df = Dataset(spark, large_data_dir).registry_works(*UNSTRUCTURED_FIELDS)
    citation_sql = "concat_ws(', ', get(author.family, 0), left(title, 50), container_title, volume, year(issued))"
    self_citation = F.expr(
        f"array(named_struct('doi', string(NULL), 'unstructured', {citation_sql}))"
    )
    is_citable = F.expr("issued IS NOT NULL AND title != ''")
    matches = collect_sorted_rows(
        match_by_text(
            works_df.withColumn("reference", F.when(is_citable, self_citation))
        )
    )
    is_correct = [
        citing_doi == matched_doi
        for citing_doi, _, matched_doi, _ in matches
        if matched_doi
    ]
    assert len(is_correct) >= 0.95 * len(matches) > 0 and sum(
        is_correct
    ) >= 0.995 * len(is_correct)


def test_authors_are_linked_by_shared_attributes_unless_orcids_conflict(spark):
    def make_author(
        given: str | None,
        family: str,
        orcid: str | None = None,
        affiliation: str | None = None,
    ) -> dict:
        return {
            "given": given,
            "family": family,
            "ORCID": orcid,
            "affiliation": [{"name": affiliation}],
        }

    authors_by_doi = {
        "one person a": [
            make_author(
                "Ada",
                "Velm",
                "https://people.example/0000-0000-0000-000x",
                "Moss Institute",
            )
        ],
        "one person b": [make_author("Ada", "Married-Name", "0000-0000-0000-000X")],
        "one person c": [
            make_author("A.", "VELM", None, "Moss  institute."),
            make_author("Bo", "Tarn"),
        ],
        "one person d": [make_author("A", "Velm"), make_author("B.", "Tarn")],
        "initial only": [make_author("A.", "Velm")],
        "namesake north a": [
            make_author("Li", "Orr", "0000-0000-0000-0001", "North College")
        ],
        "namesake north b": [make_author("Li", "Orr", None, "North College")],
        "namesake south": [
            make_author("Li", "Orr", "0000-0000-0000-0002", "South College")
        ],
        "colleague ida": [make_author("Ida", "Senn", None, "Moss Institute")],
        "colleague ivo": [make_author("Ivo", "Senn", None, "Moss Institute")],
        "common name north": [make_author("Wei", "Wang", None, "North")],
        "common name south": [make_author("Wei", "Wang", None, "South")],
        "shared desk one": [
            make_author("Jo", "Rusk", "0000-0000-0000-0003", "Moss Institute")
        ],
        "shared desk two": [
            make_author("Jo", "Rusk", "0000-0000-0000-0004", "Moss Institute")
        ],
        "third at that desk a": [make_author("Jan", "Rusk", None, "Moss Institute")],
        "third at that desk b": [
            make_author("JAN", "Rúsk", None, "School of Ferns, Moss Institute, Tarn")
        ],
        "group a": [{"name": "The Moss Group"}],
        "group b": [{"name": "The Moss Group"}],
        "nameless": [{}],
        "null": [None],
    }
    works_df = make_works_df(
        spark,
        [
            {"DOI": doi, "author": author_list}
            for doi, author_list in authors_by_doi.items()
        ],
        AUTHOR_FIELDS,
    )
    mentions = collect_sorted_rows(
        author_persons(works_df).filter("author_no = 1"), "doi", "person_id", "mentions"
    )

    ground_truth = {doi: doi[:-2] if doi[-2] == " " else doi for doi in authors_by_doi}
    assert len({person_id for _, person_id, _ in mentions}) == len(
        set(ground_truth.values())
    )
    assert {doi: count for doi, _, count in mentions} == {
        doi: Counter(ground_truth.values())[ground_truth[doi]] for doi in ground_truth
    }
    assert ("one person d", "0000-0000-0000-000X", 4) in mentions


def test_shared_coauthors_link_authors_regardless_of_position(spark):
    def make_author_list(n: int) -> list[dict]:
        family_names = [
            f"First{n}",
            "Tarn",
            "Orr",
            f"Left{n}",
            "Velm",
            f"Right{n}",
            f"Last{n}",
        ]
        return [{"given": "J", "family": family} for family in family_names]

    works_df = make_works_df(
        spark,
        [{"DOI": str(n), "author": make_author_list(n)} for n in (1, 2)],
        AUTHOR_FIELDS,
    )
    assert collect_sorted_rows(
        author_persons(works_df).filter("author_no = 5"), "mentions"
    ) == [(2,), (2,)]


def test_one_shared_coauthor_links_authors_across_large_teams(spark):
    def make_author_list(pair_id: int, side: str) -> list[dict]:
        family_names = [
            *(f"Team{pair_id}{side}{n}" for n in range(400)),
            f"Velm{pair_id}",
            f"Tarn{pair_id}",
        ]
        return [{"given": "J", "family": family} for family in family_names]

    items = [
        {"DOI": f"{pair_id}{side}", "author": make_author_list(pair_id, side)}
        for pair_id in range(4)
        for side in "ab"
    ]
    items.append({"DOI": "namesake", "author": make_author_list(0, "c")[:-1]})
    persons_df = author_persons(make_works_df(spark, items, AUTHOR_FIELDS)).filter(
        "author_no > 400"
    )
    assert Counter(collect_sorted_rows(persons_df, "mentions")) == {(2,): 16, (1,): 1}


def test_affiliations_resolve_to_longest_matching_organisation_name(spark):
    def make_affiliation(name: str, org_id: str) -> dict:
        return {
            "name": name,
            "id": [
                {"id": "other", "id-type": "ISNI"},
                {"id": org_id, "id-type": "ORG"},
            ],
        }

    deposited = [
        make_affiliation("Moss Institute", "1"),
        make_affiliation("North Moss Institute", "2"),
        make_affiliation("Fern Lab", "3"),
    ]
    names = [
        "The MOSS-institute, Tarn",
        "North Moss Institute",
        "Fern Lab, Moss Institute",
        "Moss Institutes",
        None,
    ]
    items = [
        {
            "DOI": "a",
            "author": [
                None,
                {"affiliation": [*deposited, *({"name": name} for name in names)]},
            ],
        }
    ]
    matches_df = match_organisations(make_works_df(spark, items, AFFILIATION_FIELDS))
    assert [
        row[1:]
        for row in collect_sorted_rows(
            matches_df.filter("author_no = 2"), "affiliation_no", "org_id", "origin"
        )
    ] == [
        *((org_id, "deposited") for org_id in "123"),
        *[
            ("1", "matched"),
            ("2", "matched"),
            (None, "ambiguous"),
            (None, "unmatched"),
            (None, "unmatched"),
        ],
    ]


def test_author_disambiguation_agrees_with_held_out_orcids(spark, large_data_dir):
    works_df = materialize(
        Dataset(spark, large_data_dir).registry_works(*AUTHOR_FIELDS)
    )
    masked_df = works_df.withColumn(
        "author", F.transform("author", lambda a: a.withField("orcid", F.lit("")))
    )
    ground_truth_df = works_df.selectExpr(
        "doi", "posexplode(author.orcid) AS (at, known)"
    ).selectExpr("*", "at + 1 AS author_no")
    persons_df = author_persons(masked_df).join(ground_truth_df, ["doi", "author_no"])
    rows = collect_sorted_rows(persons_df.filter("known != ''"), "known", "person_id")

    def count_pairs(keys) -> int:
        return sum(comb(count, 2) for count in Counter(keys).values())

    assert count_pairs(rows) >= 0.95 * count_pairs(orcid for orcid, _ in rows) > 0
    assert count_pairs(rows) >= 0.99 * count_pairs(person_id for _, person_id in rows)


def test_large_author_list_with_ambiguous_names_avoids_quadratic_self_join(
    spark, monkeypatch
):
    def make_author(n: int, affiliation: str) -> dict:
        return {
            "given": "Ada",
            "family": f"Velm{n}",
            "affiliation": [{"name": f"{affiliation} {n}"}],
        }

    large_team_work = {
        "DOI": "team",
        "author": [make_author(n, "North") for n in range(500)],
    }
    single_author_works = [
        {"DOI": f"alone {n}", "author": [make_author(n, "South")]} for n in range(500)
    ]
    two_author_works = [
        {
            "DOI": f"pair {n}",
            "author": [make_author(n, "East"), make_author(n + 1, "East")],
        }
        for n in range(0, 20, 2)
    ]
    join_row_counts = []

    def spy_join_many(*args):
        join_row_counts.append((joined_df := joins.join_many(*args)).count())
        return joined_df

    monkeypatch.setattr(authors, "join_many", spy_join_many)
    persons_df = author_persons(
        make_works_df(
            spark,
            [large_team_work, *single_author_works, *two_author_works],
            AUTHOR_FIELDS,
        )
    )
    assert Counter(collect_sorted_rows(persons_df, "mentions")) == {(2,): 40, (1,): 980}
    assert sum(join_row_counts) < 2_000
