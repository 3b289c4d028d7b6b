"""Parse and validate JSON Lines against a declared schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from colophon.functions.expressions import (
    quote_identifier,
    quote_literal,
    evaluate_once,
)
from colophon.functions.json_text import (
    elements_sql,
    exact_json_sql,
    is_blank_sql,
    is_object_sql,
    parse_value_sql,
    quote_numbers_sql,
)
from colophon.operators.conform import (
    check_required,
    cast_sql,
    nullable_struct_sql,
    with_string_leaves,
)
from colophon.operators.json_checks import json_mismatch_sql, json_undeclared_sql
from colophon.schemas import JsonText, contains_type, type_to_sql


def validate_json_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line_text`` into the variant column ``json`` and add validation columns.

    ``malformed`` is true unless the line is a single valid JSON object. For valid objects, ``undeclared``
    holds the path of an undeclared key and ``misfit`` the path of a type mismatch, or null if there is none.
    """
    parsed = lines.withColumn(
        "json", evaluate_once(parse_value_sql(quote_numbers_sql("line_text")))
    )
    is_object = is_object_sql("json")
    return parsed.selectExpr(
        "*",
        f"NOT {is_object} AS malformed",
        f"array_min({json_undeclared_sql('json', schema)}) AS undeclared",
        f"IF({is_object}, {json_mismatch_sql('json', schema)}, NULL) AS misfit",
    )


def parse_json_records(
    lines: DataFrame,
    schema: StructType,
    ignore_unknown_values: bool,
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns, the typed ``record`` and any validation error (``fault``) for each non-blank line."""
    error_exprs = [
        "IF(malformed, 'malformed JSON record', NULL)",
        "concat('unconvertible value at ', misfit)",
    ]
    if not ignore_unknown_values:
        error_exprs.append("concat('undeclared field ', undeclared)")
    string_schema = with_string_leaves(schema)
    validated = validate_json_records(
        lines.filter(f"{is_blank_sql('line_text')} IS NOT TRUE"), schema
    )
    string_records = validated.withColumn(
        "texts", evaluate_once(F.col("json").try_cast(type_to_sql(string_schema)))
    )
    if contains_type(schema, JsonText):
        string_records = string_records.withColumn(
            "json",
            evaluate_once(parse_value_sql(quote_numbers_sql("line_text", marked=True))),
        )
        string_records = string_records.withColumn(
            "texts", evaluate_once(_with_json_fields("texts", "json", schema))
        )
    records = string_records.selectExpr(
        *keep,
        f"{cast_sql('texts', string_schema, schema)} AS record",
        f"coalesce({', '.join(error_exprs)}) AS fault",
    )
    return check_required(records, schema)


def _with_json_fields(value: str, marked_variant: str, target_type: DataType) -> str:
    """Build SQL that fills the JSON fields of ``value`` from ``marked_variant``, which distinguishes numbers from strings."""
    if not contains_type(target_type, JsonText):
        return value
    if isinstance(target_type, ArrayType):
        return f"zip_with({value}, {elements_sql(marked_variant)}, (t, m) -> {_with_json_fields('t', 'm', target_type.elementType)})"
    if not isinstance(target_type, StructType):
        return exact_json_sql(marked_variant)
    variant_map = f"try_cast({marked_variant} AS map<string, variant>)"
    field_exprs = {
        name: _with_json_fields(
            f"{value}.{quote_identifier(name)}",
            f"{variant_map}[{quote_literal(name)}]",
            target_type[name].dataType,
        )
        for name in target_type.names
    }
    return nullable_struct_sql(value, field_exprs)
