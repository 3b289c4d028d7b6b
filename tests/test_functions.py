import json
import re
from collections import Counter
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType

from colophon.functions.conversions import from_text_sql
from colophon.functions.expressions import quote_literal, utc_date, value_counts
from colophon.functions.json_text import (
    is_json_sql,
    parse_object_sql,
    quote_numbers_sql,
)
from colophon.functions.pages import page_count, page_range
from colophon.functions.registry_fields import VALUE_RULES, snapshot_from_path
from colophon.functions.registry_records import make_shard_normalizer
from colophon.functions.text import strip_doi_prefix, word_count
from colophon.operators.classify import is_research, override_rule
from colophon.schemas import from_ddl
from tests.builders import evaluate_expression, make_df


def assert_expression_results(spark, expression, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases)))) == cases
    )


def batch_strategy(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(elements, min_size=100, max_size=100)


def test_page_count(spark):
    cases = {
        "e1010.e87-e1019.e87": 10,
        "101-102": 2,
        "110-101": 10,
        "1234-56": 1179,
        "1-2-3": 5,
        "1--5": 7,
        "1---5": 5,
        **dict.fromkeys(["S12-S15", "12e3-15e4", "12.5-15.9"], 4),
        **dict.fromkeys(["iv-5", "00-5"], 6),
        **dict.fromkeys(
            ["007-010", "iv-ix", "5-", "7-7", "12–15", "１４-２１", "57", "-", None], 1
        ),
        "9223372036854775807-1": 2**63 - 1,
        "9223372036854775808-1": 1,
        "99999999999999999999-99999999999999999998": 2,
        "7" * 50 + "-1": 1,
    }
    assert_expression_results(spark, page_count(F.col("text")), cases)


def reference_page_count(text: str) -> int:
    cleaned = text
    for pattern in (r"\.e\d*", r"\.\d*", r"(?<=\d)e\d*", r"[^\d-]"):
        cleaned = re.sub(pattern, "", cleaned)
    if "-" not in text or not re.fullmatch(
        r"-*(0+|[1-9][0-9]*)(-+(0+|[1-9][0-9]*))*", cleaned
    ):
        return 1
    return 1 + abs(
        sum(
            (-1) ** len(signs) * int(digits)
            for signs, digits in re.findall(r"(-*)(\d+)", cleaned)
        )
    )


@given(batch_strategy(st.text("0112359--.eS ٣", max_size=10)))
def test_page_count_matches_reference_implementation(spark, texts):
    assert evaluate_expression(spark, page_count(F.col("text")), texts) == list(
        map(reference_page_count, texts)
    )


def test_page_range(spark):
    cases = [
        (None, "9", None),
        ("", "9", None),
        ("5", None, "5"),
        ("5", "", "5"),
        (" 5", "9 p.", " 5-9 p."),
    ]
    pages_df = make_df(spark, "first string, last string, expected string", cases)
    assert pages_df.filter(
        ~page_range(F.col("first"), F.col("last")).eqNullSafe(F.col("expected"))
    ).isEmpty()


@given(
    batch_strategy(
        st.text(
            "ab𝛼 \t\n\x1c\x1f\x85\xa0\u180e\u2003\u200b\u2028\u3000\ufeff", max_size=8
        )
    )
)
def test_word_count_matches_python_split(spark, texts):
    assert evaluate_expression(spark, word_count(F.col("text")), [*texts, None]) == [
        *(len(t.split()) for t in texts),
        0,
    ]


def test_strip_doi_prefix_treats_prefix_as_character_set(spark):
    cases = {
        **dict.fromkeys(
            ["https://doi.org/10.1/x", "http://doi.org/10.1/x", "doi:10.1/x", "10.1/x"],
            "10.1/x",
        ),
        "https://dx.doi.org/10.1/x": "x.doi.org/10.1/x",
        "HTTPS://DOI.ORG/10.1/X": "HTTPS://DOI.ORG/10.1/X",
        "": "",
        None: None,
    }
    assert_expression_results(spark, strip_doi_prefix(F.col("text")), cases)


def test_label_threshold(spark):
    assert_expression_results(
        spark,
        is_research(F.col("text").cast("double")),
        {"0.93": True, "0.5": True, "0.34": False, "NaN": False},
    )


def test_override_rule_precedence(spark):
    issues = {
        "Suppl 1": "supplement",
        "MEETING abstracts": "meeting",
        "Meeting suppl": "supplement",
        "S1": None,
    }
    assert_expression_results(
        spark,
        override_rule(F.lit(None).cast("boolean"), F.col("text")),
        {**issues, None: None},
    )
    assert_expression_results(
        spark,
        override_rule(F.lit(True), F.col("text")),
        dict.fromkeys(issues, "paratext"),
    )


def parts(entries: str) -> str:
    return f'{{"date-parts": {entries}, "date-time": "ignored"}}'


INVALID_DATE_PARTS = """[[null]] [[2020,null]] [[999]] [["0999"]] [[20201,1]] [[2021,2,29]] [[2020,13]] [[2020,0]] [[2020,"005"]]
    [[2020,1,2,3]] [["2020-05"]] [[2020,-1]] [["２０２０"]] [[[2020]]] [2020] ["2020"] [] [[]] null "2020" {}"""

RULE_CASES = {
    "title": {
        '["A", "B"]': "A",
        '"A"': "A",
        '"[\\"A\\"]"': '["A"]',
        "[]": None,
        '[null, "B"]': None,
        "null": None,
    },
    "ISSN": {
        '["b", "a", null, "b"]': "a,b",
        '["𝛼", "ａ"]': "ａ,𝛼",
        "[]": "",
        '"1234-5678"': "1234-5678",
        "null": None,
    },
    "abstract": {'"text"': True, '" "': True, '""': False, "null": False},
    "issued": {
        parts("[[2020, 2, 29]]"): date(2020, 2, 29),
        parts("[[1582, 10, 10]]"): date(1582, 10, 10),
        parts("[[1000]]"): date(1000, 1, 1),
        **dict.fromkeys(
            map(parts, ["[[2020, 5]]", '[["2020", "05"]]']), date(2020, 5, 1)
        ),
        **dict.fromkeys(map(parts, ["[[2020]]", "[[2020], [2021]]"]), date(2020, 1, 1)),
        **dict.fromkeys(
            [
                *map(parts, INVALID_DATE_PARTS.split()),
                '"2020-05-01"',
                "{}",
                "null",
                '{"date_parts": [[2020]]}',
            ]
        ),
    },
}


@pytest.mark.parametrize("key", RULE_CASES)
def test_value_rule_for_tables(spark, key):
    assert_expression_results(
        spark, VALUE_RULES[key]("parse_json(text)"), {**RULE_CASES[key], None: None}
    )


@pytest.mark.parametrize("key", RULE_CASES)
def test_value_rule_for_exports(key):
    items = ", ".join(f'{{"{key}": {raw}}}' for raw in RULE_CASES[key])
    records = make_shard_normalizer()(f'{{"items": [{items}]}}'.encode()).values()
    expected = [
        value.isoformat() if isinstance(value, date) else value
        for value in RULE_CASES[key].values()
    ]
    assert list(map(json.loads, records)) == [
        {key.lower(): value} for value in expected
    ]


def test_snapshot_from_path(spark):
    invalid_paths = [
        "incoming/1.json.gz",
        "2025/13/1.json.gz",
        "2025/1/1.json.gz",
        "x/2025/01/1.json.gz",
        "2025/01",
    ]
    assert_expression_results(
        spark,
        snapshot_from_path(F.col("text")),
        {"2025/01/a/1.json.gz": "2025/01", **dict.fromkeys(invalid_paths)},
    )


@pytest.mark.parametrize(
    ("target", "accepted", "refused"),
    [
        (
            LongType(),
            {"-7": -7, "007": 7, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "+1", " 1", "1\n", "1.0", "٣"],
        ),
        (
            DoubleType(),
            {"1.5": 1.5, "-2": -2.0, "1E-2": 0.01},
            ["NaN", "Infinity", "1d", "0x10", "1 ", "e3"],
        ),
        (
            DateType(),
            {"2020-02-29": date(2020, 2, 29)},
            ["2021-02-29", "2020-2-3", "2020", "0000-01-01"],
        ),
        (BooleanType(), {"TRUE": True, "fAlse": False}, ["yes", "1", "t", " true"]),
    ],
    ids=str,
)
def test_from_text_sql_parses_strictly(spark, target, accepted, refused):
    assert_expression_results(
        spark,
        from_text_sql("text", target),
        accepted | dict.fromkeys([*refused, "", None]),
    )


# Synthetic malformed records.
INVALID_JSON = [
    *[
        '{"a": 1} junk',
        '{"a": 1}{"a": 2}',
        '{"a": 1}, {"a": 2}',
        '{"a": 1}]',
        '{"a": 1}]}',
        '{"a": 1},',
        "1 2",
    ],
    *[
        '{"a": 1',
        '{"a": 1, "b": "cut',
        '{"a": 1, "b": [1,]}',
        '{"a": 1, "b": NaN}',
        "{'a': 1}",
        '{"a": 01}',
    ],
    *['{"a": 1, "b": "tab\there"}', '{"a": 1, "b": "\\q"}', "", " ", "<p>error</p>"],
]


def test_is_json_requires_exactly_one_valid_value(spark):
    valid_cases = dict.fromkeys([' {"a": 1}\n', "[]", "17", "null", '"text"'], True)
    assert_expression_results(
        spark,
        is_json_sql("text"),
        valid_cases | dict.fromkeys([*INVALID_JSON, None], False),
    )


def test_parse_object_nulls_only_values_with_type_mismatch(spark):
    cases = {
        '{"a": 1, "other": {"deep": []}}': {"a": 1, "list": None},
        "{}": {"a": None, "list": None},
        '{"list": [{"x": 1}, 5, {"x": 2}], "a": 3}': {
            "a": 3,
            "list": [{"x": 1}, None, {"x": 2}],
        },
        **dict.fromkeys([*INVALID_JSON, '[{"a": 1}]', "null", "17", '""', '"{}"']),
    }
    assert_expression_results(
        spark,
        parse_object_sql("text", from_ddl("a int, list array<struct<x: int>>")),
        cases,
    )


def test_quote_numbers_preserves_other_text(spark):
    cases = {
        '{"a": 1.50, "b": [-0, 1e3 ], "c": "x\\" 1, 2]"}': '{"a": "1.50", "b": ["-0", "1e3" ], "c": "x\\" 1, 2]"}',
        "{1: 2}": "{1: 2}",
        '{"a": 01}': '{"a": 01}',
    }
    assert_expression_results(spark, quote_numbers_sql("text"), cases)


def test_long_strings_do_not_overflow_regex_stack(spark):
    line = json.dumps({"text": 'say "1" ' * 50_000, "words": ["w"] * 50_000, "n": 1})
    assert evaluate_expression(spark, quote_numbers_sql("text"), [line]) == [
        line[:-2] + '"1"}'
    ]
    assert evaluate_expression(
        spark, page_count(F.col("text")), ["-".join(["1"] * 50_000)]
    ) == [49_999]


def test_quote_literal_round_trips_through_sql_parser(spark):
    text = 'it\'s \\n ${spark.app.name} %_ "x"\n'
    assert spark.sql(f"SELECT {quote_literal(text)}").first()[0] == text


def test_utc_date(spark):
    cases = {
        "2025-02-01 23:59:59Z": date(2025, 2, 1),
        "1969-12-31 23:59:59.5Z": date(1969, 12, 31),
    }
    assert_expression_results(spark, utc_date(F.col("text").cast("timestamp")), cases)


def test_value_counts(spark):
    arrays = [[], [None], ["a"], ["b", "a", None, "b", "c", "b", "c"]]
    results = evaluate_expression(
        spark,
        value_counts(F.from_json("text", "array<string>")),
        list(map(json.dumps, arrays)),
    )
    assert [
        {entry["value"]: entry["count"] for entry in counts} for counts in results
    ] == [Counter(filter(None, values)) for values in arrays]
