"""Validate parsed JSON against a declared schema.

Reading with a schema is not enough: it ignores undeclared keys and accepts objects as strings. These
native expressions traverse the variant directly instead, down to the depth of the schema.
"""

from collections.abc import Callable, Collection

from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructType

from colophon.functions.conversions import from_text_sql
from colophon.functions.expressions import quote_literal, quote_literals
from colophon.functions.json_text import (
    elements_sql,
    entries_sql,
    is_array_sql,
    is_object_sql,
)
from colophon.schemas import JsonText, element_type, is_plain_text

_ROOT_PATH = "''"


def json_mismatch_sql(
    value: str,
    target_type: DataType,
    list_keys: Collection[str] = (),
    path: str = _ROOT_PATH,
) -> str:
    """Build SQL for the path of a value in a variant that does not match ``target_type``, or null if all match.

    Only keys present in a record are checked. String fields named in ``list_keys`` also accept an array.
    ``path`` is a SQL expression for the path of ``value`` itself.
    """
    if isinstance(target_type, StructType):
        child_mismatches = f"transform({entries_sql(value)}, e -> {_entry_mismatch_sql(target_type, list_keys, path)})"
        matches_type = is_object_sql(value)
    elif isinstance(target_type, ArrayType):
        child_mismatches = f"transform({elements_sql(value)}, x -> {json_mismatch_sql('x', target_type.elementType, list_keys, path)})"
        matches_type = is_array_sql(value)
    elif isinstance(target_type, JsonText):
        return "string(NULL)"
    elif is_plain_text(target_type):
        return f"IF({is_object_sql(value)} OR {is_array_sql(value)}, {path}, NULL)"
    else:
        matches_type = (
            f"{from_text_sql(f'cast({value} AS string)', target_type)} IS NOT NULL"
        )
        if isinstance(target_type, LongType):
            # Casting a variant to string renders 12.0 as 12, so check its type too.
            matches_type += f" AND schema_of_variant({value}) IN ('BIGINT', 'STRING')"
        return f"IF(is_variant_null({value}) OR ({matches_type}), NULL, {path})"
    return f"CASE WHEN {matches_type} THEN array_min({child_mismatches}) WHEN NOT is_variant_null({value}) THEN {path} END"


def _entry_mismatch_sql(
    struct_type: StructType, list_keys: Collection[str], path: str
) -> str:
    def child_path_sql(key: str) -> str:
        return key if path == _ROOT_PATH else f"concat({path}, '.', {key})"

    string_fields = [
        field.name for field in struct_type if is_plain_text(field.dataType)
    ]
    cases = []
    if list_fields := [name for name in string_fields if name in list_keys]:
        cases.append(
            f"WHEN e.key IN ({quote_literals(list_fields)}) AND {is_array_sql('e.value')} THEN NULL"
        )
    if string_fields:
        check = json_mismatch_sql("e.value", StringType(), path=child_path_sql("e.key"))
        cases.append(f"WHEN e.key IN ({quote_literals(string_fields)}) THEN {check}")
    for field in struct_type:
        if field.name not in string_fields:
            check = json_mismatch_sql(
                "e.value",
                field.dataType,
                list_keys,
                child_path_sql(quote_literal(field.name)),
            )
            cases.append(f"WHEN e.key = {quote_literal(field.name)} THEN {check}")
    return f"CASE {' '.join(cases)} END" if cases else "string(NULL)"


def json_undeclared_sql(
    value: str, schema: StructType, rename: Callable[[str], str] = str, path: str = ""
) -> str:
    """Build SQL for an array of all key paths in a variant object that are not in the schema, including duplicates.

    Null-valued keys are included; keys nested under an undeclared key are not. ``rename`` maps the SQL
    expression for a key to the SQL expression for the name to look up in the schema.
    """
    key = rename("e.key")
    cases = [
        f"WHEN {key} NOT IN ({quote_literals(schema.names)}) THEN array(concat({quote_literal(path)}, {key}))"
    ]
    for field in schema:
        inner_type = element_type(field.dataType)
        if not isinstance(inner_type, StructType):
            continue
        is_array = isinstance(field.dataType, ArrayType)
        undeclared_paths = json_undeclared_sql(
            "x" if is_array else "e.value", inner_type, rename, f"{path}{field.name}."
        )
        if is_array:
            undeclared_paths = f"coalesce(flatten(transform({elements_sql('e.value')}, x -> {undeclared_paths})), array())"
        cases.append(
            f"WHEN {key} = {quote_literal(field.name)} THEN {undeclared_paths}"
        )
    return f"coalesce(flatten(transform({entries_sql(value)}, e -> CASE {' '.join(cases)} ELSE array() END)), array())"
