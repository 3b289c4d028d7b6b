import json

import pytest

from colophon.plans.dataset import Dataset
from colophon.schemas import (
    document_types_schema,
    field_paths,
    parse_schema_json,
    type_to_sql,
    works_schema,
)


def test_built_in_schemas_match_dataset_schemas(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    assert type_to_sql(works_schema()) == type_to_sql(dataset.schema("works"))
    assert type_to_sql(document_types_schema()) == type_to_sql(
        dataset.schema("document_types")
    )
    assert (len(works_schema()), len(list(field_paths(works_schema())))) == (43, 119)


def test_schema_parser_ignores_case_and_preserves_descriptions():
    fields = [{"name": "share", "type": "float", "description": "From 0 to 1."}]
    schema = parse_schema_json(
        json.dumps(
            [{"name": "parts", "type": "record", "mode": "repeated", "fields": fields}]
        )
    )
    assert schema.simpleString() == "struct<parts:array<struct<share:double>>>"
    assert schema["parts"].dataType.elementType["share"].metadata == {
        "comment": "From 0 to 1."
    }


@pytest.mark.parametrize(
    "field",
    [{"type": "GEOGRAPHY"}, {"type": "RECORD"}, {"type": "STRING", "mode": "OFTEN"}],
)
def test_unsupported_field_definitions_are_rejected(field):
    with pytest.raises(ValueError, match="'place'"):
        parse_schema_json(json.dumps([{"name": "place", **field}]))


def test_schema_pruning_preserves_field_order(spark):
    pruned_schema = works_schema("title", "author.family", "doi", "author.orcid")
    assert (
        pruned_schema.simpleString()
        == "struct<doi:string,author:array<struct<orcid:string,family:string>>,title:string>"
    )
    with pytest.raises(ValueError, match="nickname"):
        works_schema("author.nickname")
