"""Normalize raw registry items into typed works.

Rules are mapped to fields once, from the schema, when the plan is built. Executors run a single
projection of native expressions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from colophon.functions.conversions import from_text_sql
from colophon.functions.expressions import (
    quote_identifier,
    quote_literal,
    evaluate_once,
)
from colophon.functions.json_text import is_object_sql
from colophon.functions.registry_fields import (
    ABSTRACT_KEY,
    DATE_KEYS,
    JOINED_KEYS,
    TITLE_KEYS,
    VALUE_RULES,
    normalized_key,
    raw_key,
)
from colophon.operators.conform import conform, nullable_struct_sql
from colophon.operators.json_checks import json_mismatch_sql
from colophon.schemas import (
    JsonText,
    element_type,
    field_paths,
    is_plain_text,
    type_to_sql,
    with_element_type,
)

_LIST_KEYS = (*TITLE_KEYS, *JOINED_KEYS)
# This character never appears unescaped in JSON, so it can delimit an item's string values.
_SEPARATOR_SQL = "char(1)"
_NESTED_JSON_PATTERN = r"\x01[\[{][^\x01]*+(?<=[\]}])"


def raw_item_type(schema: StructType) -> StructType:
    """Build the read schema for raw items: raw keys, variants for JSON fields and fields with value rules, else strings."""
    fields = []
    for field in schema:
        key = raw_key(field.name)
        inner_type = element_type(field.dataType)
        leaf_type = VariantType() if isinstance(inner_type, JsonText) else StringType()
        raw_inner_type = (
            raw_item_type(inner_type)
            if isinstance(inner_type, StructType)
            else leaf_type
        )
        raw_type = (
            VariantType()
            if key in VALUE_RULES
            else with_element_type(field.dataType, raw_inner_type)
        )
        fields.append(StructField(key, raw_type))
    return StructType(fields)


def normalize_items(items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns and the fields of the ``item`` struct, with keys and values normalized."""
    field_exprs = _normalized_members("item", items.schema["item"].dataType)
    return items.selectExpr(
        *keep,
        *(
            f"{value} AS {quote_identifier(name)}"
            for name, value in field_exprs.items()
        ),
    )


def to_typed_works(
    items: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Normalize ``item`` (a variant or raw struct) and conform it to ``schema``, retaining the ``keep`` columns.

    Values that cannot be cast become null; use ``item_mismatch_sql`` to detect them beforehand.
    """
    if isinstance(items.schema["item"].dataType, VariantType):
        items = items.withColumn(
            "item",
            evaluate_once(F.col("item").try_cast(type_to_sql(raw_item_type(schema)))),
        )
    return conform(normalize_items(items, keep), schema, keep)


def item_mismatch_sql(schema: StructType, item: str) -> str:
    """Build SQL for the raw path of a value in a variant item that would not match the schema after normalization."""
    return json_mismatch_sql(item, _fields_to_validate(schema), list_keys=_LIST_KEYS)


def item_precheck_sql(schema: StructType, item: str) -> str:
    """Build a cheap predicate on a ``raw_item_type`` item that is true whenever ``item_mismatch_sql`` would find a mismatch.

    In a struct read, an array or object in a string field becomes a bracketed string. Few real strings
    look like that, so false positives are rare.
    """
    leaves_sql = _concat_leaves_sql(
        item, raw_item_type(schema), _fields_to_validate(schema)
    )
    return f"concat({_SEPARATOR_SQL}, {leaves_sql}) RLIKE {quote_literal(_NESTED_JSON_PATTERN)}"


def _concat_leaves_sql(value: str, raw_type: DataType, target_type: DataType) -> str:
    """Build SQL that concatenates a value's string leaves, adding '[]' for any other leaf with a type mismatch."""
    match raw_type:
        case StructType():
            parts = (
                _concat_leaves_sql(
                    f"{value}.{quote_identifier(f.name)}",
                    raw_type[f.name].dataType,
                    f.dataType,
                )
                for f in target_type
            )
            return f"concat_ws({', '.join([_SEPARATOR_SQL, *parts])})"
        case ArrayType(elementType=inner_type) if not is_plain_text(
            target_type.elementType
        ):
            return f"transform({value}, x -> {_concat_leaves_sql('x', inner_type, target_type.elementType)})"
        case VariantType() if is_plain_text(target_type):
            is_mismatch = is_object_sql(value)
        case VariantType():
            is_mismatch = f"{value} IS NOT NULL AND {json_mismatch_sql(value, target_type, _LIST_KEYS)} IS NOT NULL"
        case StringType() if not is_plain_text(target_type):
            is_mismatch = (
                f"{value} IS NOT NULL AND {from_text_sql(value, target_type)} IS NULL"
            )
        case _:
            return value
    return f"IF({is_mismatch}, '[]', NULL)"


def _fields_to_validate(schema: StructType) -> StructType:
    """Return the schema with raw keys, excluding dates and abstracts because their rules accept any value."""
    fields = []
    for field in schema:
        key = raw_key(field.name)
        inner_type = element_type(field.dataType)
        if key != ABSTRACT_KEY and key not in DATE_KEYS:
            inner_type = (
                _fields_to_validate(inner_type)
                if isinstance(inner_type, StructType)
                else inner_type
            )
            fields.append(
                StructField(key, with_element_type(field.dataType, inner_type))
            )
    return StructType(fields)


def _normalized_members(struct_sql: str, raw_type: StructType) -> dict[str, str]:
    field_exprs = {}
    for field in raw_type:
        value = f"{struct_sql}.{quote_identifier(field.name)}"
        if field.name in VALUE_RULES:
            field_exprs[normalized_key(field.name)] = VALUE_RULES[field.name](
                _as_variant(value, field.dataType)
            )
        else:
            field_exprs[normalized_key(field.name)] = _normalize_value_sql(
                value, field.dataType
            )
    return field_exprs


def _normalize_value_sql(value: str, raw_type: DataType) -> str:
    inner_type = element_type(raw_type)
    if not isinstance(inner_type, StructType):
        return value
    if not any(path[-1].name in VALUE_RULES for path in field_paths(inner_type)):
        # A cast renames struct fields by position, which avoids evaluating a lambda per element.
        return f"cast({value} AS {type_to_sql(_rename_fields(raw_type))})"
    if isinstance(raw_type, ArrayType):
        return f"transform({value}, x -> {_normalize_value_sql('x', raw_type.elementType)})"
    return nullable_struct_sql(value, _normalized_members(value, inner_type))


def _rename_fields(raw_type: DataType) -> DataType:
    inner_type = element_type(raw_type)
    if not isinstance(inner_type, StructType):
        return raw_type
    fields = [
        StructField(normalized_key(field.name), _rename_fields(field.dataType))
        for field in inner_type
    ]
    return with_element_type(raw_type, StructType(fields))


def _as_variant(value: str, data_type: DataType) -> str:
    if isinstance(data_type, (StructType, ArrayType, MapType)):
        return f"to_variant_object({value})"
    return value if isinstance(data_type, VariantType) else f"cast({value} AS variant)"
