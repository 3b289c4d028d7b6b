"""Strict JSON parsing and variant type checks.

Spark's parsers stop after the first value, so they accept ``{"a": 1} junk`` and concatenated records.
Here the input is parsed as the first element of an array whose second element is a marker: the marker
is in the expected position only if the input is exactly one value. It is random, so that input data
cannot forge it.
"""

import secrets

from pyspark.sql.types import BooleanType, StructField, StructType

from colophon.functions.expressions import quote_identifier, let_sql, quote_literal
from colophon.schemas import type_to_sql

_MARKER = f"end_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'bad')"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_UP_TO_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)({_NUMBER})(?=\s*+[,\]}}])'
_BLANK = r"\A[ \t]*+\z"


def is_blank_sql(text: str) -> str:
    """Check whether a line is empty or contains only spaces and tabs."""
    return f"({text} RLIKE {quote_literal(_BLANK)})"


def parse_value_sql(text: str, target_type: str = "variant") -> str:
    """Parse JSON as ``target_type``, returning null unless the input is exactly one valid JSON value."""
    pair = f"""try_parse_json(concat('[', {text}, ',"{_MARKER}"]'))"""
    is_single_value = f"try_variant_get(pair, '$[1]', 'string') = '{_MARKER}'"
    return let_sql(
        "pair",
        pair,
        f"IF({is_single_value}, try_variant_get(pair, '$[0]', {quote_literal(target_type)}), NULL)",
    )


def is_json_sql(text: str) -> str:
    """Check whether the input is exactly one valid JSON value."""
    return f"({parse_value_sql(text)} IS NOT NULL)"


def parse_object_sql(text: str, schema: StructType, salvage: bool = True) -> str:
    """Parse JSON into a ``schema`` struct, returning null unless the input is exactly one valid JSON object.

    One streaming pass validates the whole input and builds only the schema's fields. If it fails and ``salvage``
    is set, fall back to a full parse, so that a type mismatch nulls only that value rather than the record.
    """
    element_type = type_to_sql(
        StructType([*schema, StructField(_MARKER, BooleanType())])
    )
    wrapped_json = f"""concat('{{"pair":[', {text}, ',{{"{_MARKER}":true}}]}}')"""
    parsed = f"from_json({wrapped_json}, {quote_literal(f'pair array<{element_type}>, bad string')}, {_STRICT_JSON_OPTIONS})"
    is_valid = f"attempt.bad IS NULL AND get(attempt.pair, 1).{_MARKER} AND attempt.pair[0] IS NOT NULL"
    fields = ", ".join(
        f"{quote_literal(name)}, attempt.pair[0].{quote_identifier(name)}"
        for name in schema.names
    )
    fallback = parse_value_sql(text, type_to_sql(schema)) if salvage else "NULL"
    return let_sql(
        "attempt", parsed, f"IF({is_valid}, named_struct({fields}), {fallback})"
    )


def quote_numbers_sql(text: str, marked: bool = False) -> str:
    """Quote the numbers in a JSON string, so that parsing preserves their exact representation.

    If ``marked`` is set, prefix them with a marker so that ``exact_json_sql`` can distinguish them from strings.
    """
    return f"""regexp_replace({text}, {quote_literal(_UP_TO_NEXT_NUMBER)}, '$1"{_MARKER if marked else ""}$2"')"""


def exact_json_sql(variant: str) -> str:
    """Serialise a variant to JSON, restoring marked numbers to their original representation."""
    return f"""regexp_replace(to_json({variant}), '"{_MARKER}([^"]++)"', '$1')"""


def is_object_sql(variant: str) -> str:
    """Check whether the variant is a JSON object."""
    return f"(try_cast({variant} AS struct<>) IS NOT NULL)"


def is_array_sql(variant: str) -> str:
    """Check whether the variant is a JSON array."""
    return f"(try_cast({variant} AS array<struct<>>) IS NOT NULL)"


def entries_sql(variant: str) -> str:
    """Return the ``struct(key, value)`` entries of a JSON object, or null for any other variant."""
    return f"map_entries(try_cast({variant} AS map<string, variant>))"


def elements_sql(variant: str) -> str:
    """Return the elements of a JSON array, or null for any other variant."""
    return f"try_cast({variant} AS array<variant>)"
