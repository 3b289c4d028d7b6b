"""Fuzz tests: randomly corrupted synthetic records must parse exactly as with a sequential reference parser."""

import json
import random

import pytest
from pyspark.sql.types import VariantType

from colophon.functions.registry_records import make_shard_normalizer
from colophon.operators.csv_records import CsvDialect, parse_csv_records
from colophon.operators.index_works import parse_lines
from colophon.operators.json_records import validate_json_records
from colophon.operators.normalize import raw_item_type
from colophon.operators.registry_items import parse_shards
from colophon.schemas import from_ddl, works_schema
from tests.builders import make_df, collect_sorted_rows

VALID_JSON = r"""{"id": "Wé\"1", "items": [{"DOI": "a", "author": [{"x": [-1.5e3, true]}]}, 7], "z": {"y": null}}"""


@pytest.fixture(scope="module")
def damaged() -> dict[str, object]:
    """Map JSON strings with up to two random mutations to their parsed value or ``ValueError``."""
    rng, parse_results = random.Random(6), {}
    for _ in range(6000):
        text = VALID_JSON
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *'{}[]",:\\ 0-.e\t'])
                + text[offset + rng.choice([0, 1, 1, 4]) :]
            )
        try:
            parse_results[text] = json.loads(text)
        except ValueError as error:
            parse_results[text] = error
    return parse_results


def test_index_and_delivery_line_validation_matches_reference_parser(spark, damaged):
    lines_df = make_df(spark, "line_text string", [(text,) for text in damaged])
    expected_validity = {
        text: isinstance(value, dict) for text, value in damaged.items()
    }
    works_df = parse_lines(lines_df, ["work_id"]).selectExpr(
        "line_text", "line_kind = 'work'"
    )
    records_df = validate_json_records(lines_df, from_ddl("id string")).selectExpr(
        "line_text", "NOT malformed"
    )
    assert 500 < sum(expected_validity.values()) < len(expected_validity) - 500
    assert (
        dict(collect_sorted_rows(works_df))
        == dict(collect_sorted_rows(records_df))
        == expected_validity
    )


def get_object_item_mask(value: object) -> list[bool] | None:
    items = value.get("items") if isinstance(value, dict) else None
    return (
        [isinstance(item, dict) for item in items] if isinstance(items, list) else None
    )


def test_shard_normalizer_matches_reference_parser(damaged):
    normalize = make_shard_normalizer()
    for text, value in damaged.items():
        if isinstance(value, ValueError):
            with pytest.raises(ValueError):
                normalize(text.encode())
        elif (object_mask := get_object_item_mask(value)) is None:
            assert normalize(text.encode()) is None
        else:
            assert list(normalize(text.encode())) == [
                position
                for position, is_object in enumerate(object_mask, 1)
                if is_object
            ]


@pytest.mark.parametrize("item_type", [VariantType(), None], ids=["variant", "struct"])
def test_parse_shards_matches_reference_parser(spark, damaged, item_type):
    shards_df = make_df(
        spark, "text string, file_text string", [(text, text) for text in damaged]
    )
    parsed_df = parse_shards(
        shards_df, item_type or raw_item_type(works_schema("doi", "author.family"))
    )
    actual = collect_sorted_rows(
        parsed_df.selectExpr(
            "text", "transform(items, item -> item IS NOT NULL) AS found"
        )
    )
    assert dict(actual) == {
        text: get_object_item_mask(value) for text, value in damaged.items()
    }


def reference_parse_csv(text: str) -> list[list[str | None] | None]:
    """Parse CSV one character at a time, returning each record's fields, or None if it has an unclosed quote."""
    records, fields, state = [], [""], "start"
    for char in text + "\n":
        if char == '"' and state != "plain":
            fields[-1] += char if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "quoted" or char not in ",\n":
            fields[-1] += char
            state = state if state == "quoted" else "plain"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif (fields, state) != ([""], "start"):
            records.append([field or None for field in fields])
            fields, state = [""], "start"
    return [*records, None] if state == "quoted" else records


@pytest.mark.parametrize("multiline", [False, True])
def test_parse_csv_records_matches_reference_parser(spark, multiline):
    rng = random.Random(7)
    files = {
        str(i): "".join(rng.choices('a ,,""\n', k=rng.choice([5, 40, 900])))
        for i in range(150)
    }
    lines = [(name, line) for name, text in files.items() for line in text.split("\n")]
    numbered_lines = [
        (name, line_no // 50, line_no, line)
        for line_no, (name, line) in enumerate(lines)
    ]
    lines_df = make_df(
        spark,
        "file_path string, block bigint, line_no bigint, line_text string",
        numbered_lines,
    )

    def get_expected_outcome(fields: list | None) -> str:
        if fields is None:
            return "unclosed quote"
        return (
            json.dumps(fields[:2], separators=",:")
            if len(fields) > 1
            else "record has 1 cells instead of 2"
        )

    expected = [
        (name, get_expected_outcome(fields))
        for name, text in (files.items() if multiline else lines)
        for fields in reference_parse_csv(text)
    ]
    records_df = parse_csv_records(
        lines_df,
        from_ddl("a string, b string"),
        CsvDialect(allow_quoted_newlines=multiline),
        True,
    )
    actual_df = records_df.selectExpr(
        "file_path", "coalesce(fault, to_json(array(record.*))) AS outcome"
    )
    assert collect_sorted_rows(actual_df) == sorted(expected)
