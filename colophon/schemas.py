"""Table schema definitions and helpers for traversing and pruning nested schemas."""

import json
from collections.abc import Iterable, Iterator
from functools import cache

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from colophon.functions.expressions import quote_identifier


class CheckedText(StringType):
    """A logical type with no lossless Spark equivalent. Values are validated and stored as strings."""


class JsonText(CheckedText):
    """Any JSON value. Numbers retain full precision."""


class TimeText(CheckedText):
    """A time of day formatted as ``HH:MM:SS.ffffff``, which sorts chronologically."""


class BigNumericText(CheckedText):
    """A decimal with up to 38 integer digits and exactly 38 fractional digits."""


# Maps the scalar type names used in schema files to Spark types.
_SCALAR_TYPES = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "INT64": LongType(),
    "FLOAT": DoubleType(),
    "FLOAT64": DoubleType(),
    "BOOLEAN": BooleanType(),
    "BOOL": BooleanType(),
    "DATE": DateType(),
    "TIME": TimeText(),
    "TIMESTAMP": TimestampType(),
    "DATETIME": TimestampNTZType(),
    "NUMERIC": DecimalType(38, 9),
    "DECIMAL": DecimalType(38, 9),
    "BIGNUMERIC": BigNumericText(),
    "BIGDECIMAL": BigNumericText(),
    "BYTES": BinaryType(),
    "JSON": JsonText(),
}

# The columns of the works table, in table order.
_WORKS_DDL = """
    doi STRING, isbn ARRAY<STRING>, issn STRING, url STRING, abstract BOOLEAN, accepted DATE, approved DATE,
    author ARRAY<STRUCT<
        orcid: STRING,
        affiliation: ARRAY<STRUCT<
            acronym: ARRAY<STRING>, name: STRING,
            id: ARRAY<STRUCT<id: STRING, id_type: STRING, asserted_by: STRING>>,
            place: ARRAY<STRING>, department: ARRAY<STRING>>>,
        authenticated_orcid: BOOLEAN, family: STRING, given: STRING, name: STRING, sequence: STRING,
        suffix: STRING>>,
    created DATE, deposited DATE, edition_number STRING,
    funder ARRAY<STRUCT<doi: STRING, award: ARRAY<STRING>, doi_asserted_by: STRING, name: STRING>>,
    indexed DATE,
    institution ARRAY<STRUCT<
        acronym: ARRAY<STRING>, department: ARRAY<STRING>, name: STRING,
        id: ARRAY<STRUCT<id: STRING, id_type: STRING, asserted_by: STRING>>, place: ARRAY<STRING>>>,
    is_referenced_by_count BIGINT,
    isbn_type ARRAY<STRUCT<type: STRING, value: STRING>>,
    issn_type ARRAY<STRUCT<type: STRING, value: STRING>>,
    issue STRING, issued DATE,
    journal_issue STRUCT<issue: STRING, published_print: DATE, published_online: DATE>,
    language STRING,
    license ARRAY<STRUCT<url: STRING, content_version: STRING, delay_in_days: BIGINT, start: DATE>>,
    link ARRAY<STRUCT<
        url: STRING, content_type: STRING, content_version: STRING, intended_application: STRING>>,
    member BIGINT, original_title ARRAY<STRING>, page STRING,
    posted DATE, published DATE, published_online DATE, published_print DATE,
    publisher STRING, publisher_location STRING,
    reference ARRAY<STRUCT<
        doi: STRING, isbn: STRING, issn: STRING, article_title: STRING, author: STRING, component: STRING,
        doi_asserted_by: STRING, edition: STRING, first_page: STRING, isbn_type: STRING, issn_type: STRING,
        issue: STRING, journal_title: STRING, key: STRING, series_title: STRING,
        standard_designator: STRING, standards_body: STRING, unstructured: STRING, volume: STRING,
        volume_title: STRING, year: STRING>>,
    reference_count BIGINT, references_count BIGINT,
    review STRUCT<
        competing_interest_statement: STRING, language: STRING, recommendation: STRING, revision: STRING,
        revision_round: STRING, running_number: STRING, stage: STRING, type: STRING>,
    subject ARRAY<STRING>, subtitle ARRAY<STRING>, subtype STRING, title STRING, type STRING,
    update_to ARRAY<STRUCT<doi: STRING, label: STRING, type: STRING, updated: DATE>>,
    volume STRING
"""

# Normalized fields that are omitted from the works table but available to analyses on request.
_EXTRA_COLUMNS_DDL = "container_title STRING, archive STRING"

# The columns of the classification table.
_DOCUMENT_TYPES_DDL = "work_id STRING, doi STRING, is_research BOOLEAN, proba DOUBLE"


@cache
def from_ddl(columns: str) -> StructType:
    """Parse a DDL column list and cache the result. Requires an active SparkSession."""
    return StructType.fromDDL(columns)


def works_schema(*paths: str) -> StructType:
    """Return the works table schema, or a schema with only the given dotted field paths."""
    return (
        prune_schema(from_ddl(f"{_WORKS_DDL}, {_EXTRA_COLUMNS_DDL}"), paths)
        if paths
        else from_ddl(_WORKS_DDL)
    )


def document_types_schema() -> StructType:
    """Return the classification table schema."""
    return from_ddl(_DOCUMENT_TYPES_DDL)


def parse_schema_json(schema_json: str) -> StructType:
    """Parse a schema from a JSON array of ``{name, type, mode, fields, description}`` objects.

    Type and mode names are case-insensitive. A description becomes the column comment, and
    REQUIRED fields are non-nullable.
    """
    return StructType(
        [_parse_field(field_spec) for field_spec in json.loads(schema_json)]
    )


def _parse_field(field_spec: dict) -> StructField:
    name = field_spec["name"]
    type_name = field_spec["type"].upper()
    mode = (field_spec.get("mode") or "NULLABLE").upper()
    if type_name in ("RECORD", "STRUCT") and field_spec.get("fields"):
        data_type = StructType([_parse_field(child) for child in field_spec["fields"]])
    elif type_name in _SCALAR_TYPES:
        data_type = _SCALAR_TYPES[type_name]
    else:
        raise ValueError(
            f"Field {name!r}: {field_spec['type']!r} is no supported scalar or record with fields"
        )
    if mode not in ("NULLABLE", "REQUIRED", "REPEATED"):
        raise ValueError(
            f"Field {name!r}: mode {field_spec['mode']!r} is not supported"
        )
    metadata = (
        {"comment": field_spec["description"]}
        if field_spec.get("description")
        else None
    )
    data_type = ArrayType(data_type) if mode == "REPEATED" else data_type
    return StructField(name, data_type, mode != "REQUIRED", metadata)


def is_plain_text(data_type: DataType) -> bool:
    """Return True for string types that accept any value without validation."""
    return isinstance(data_type, StringType) and not isinstance(data_type, CheckedText)


def contains_type(data_type: DataType, target_type: type[DataType]) -> bool:
    """Return True if any leaf type in ``data_type``, at any depth, is an instance of ``target_type``."""
    inner_type = element_type(data_type)
    if isinstance(inner_type, StructType):
        return any(contains_type(field.dataType, target_type) for field in inner_type)
    return isinstance(inner_type, target_type)


def element_type(data_type: DataType) -> DataType:
    """Return the innermost element type of an array, or the type itself if it is not an array."""
    return (
        element_type(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else data_type
    )


def with_element_type(data_type: DataType, new_element_type: DataType) -> DataType:
    """Wrap ``new_element_type`` in arrays to the same nesting depth as ``data_type``."""
    if isinstance(data_type, ArrayType):
        return ArrayType(with_element_type(data_type.elementType, new_element_type))
    return new_element_type


def field_paths(schema: StructType) -> Iterator[tuple[StructField, ...]]:
    """Recursively yield the path to every field as a tuple of fields, parents before children."""
    for field in schema:
        yield (field,)
        inner_type = element_type(field.dataType)
        if isinstance(inner_type, StructType):
            yield from ((field, *path) for path in field_paths(inner_type))


def prune_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Keep only the given dotted paths, such as ``author.family``, in schema order.

    A path that ends in ``.#`` keeps a list's records but none of their fields, which is enough to count them.
    """
    subpaths_by_field: dict[str, list[str]] = {}
    for path in set(paths) - {"#"}:
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).append(subpath)
    if unknown_fields := subpaths_by_field.keys() - set(schema.names):
        raise ValueError(f"The schema has no field {min(unknown_fields)!r}")
    selected_fields = []
    for field in schema:
        if "" in subpaths_by_field.get(field.name, ()):
            selected_fields.append(field)
        elif field.name in subpaths_by_field:
            pruned_type = prune_schema(
                element_type(field.dataType), subpaths_by_field[field.name]
            )
            selected_fields.append(
                StructField(field.name, with_element_type(field.dataType, pruned_type))
            )
    return StructType(selected_fields)


def type_to_sql(data_type: DataType) -> str:
    """Render a type as SQL with quoted field names, omitting comments and nullability."""
    if isinstance(data_type, ArrayType):
        return f"array<{type_to_sql(data_type.elementType)}>"
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"{quote_identifier(field.name)}: {type_to_sql(field.dataType)}"
            for field in data_type
        )
        return f"struct<{fields}>"
    return data_type.simpleString()
