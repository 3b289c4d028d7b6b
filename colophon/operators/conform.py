"""Conform loosely typed, nested values to a declared schema.

Each function traverses the schema once to build a native SQL expression. Fields match by exact name.
Values that cannot be cast become null; the schema mismatch expressions report where that would happen,
so that the caller can reject the record, its file or the whole load.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from colophon.functions.conversions import as_text_sql, from_text_sql
from colophon.functions.expressions import (
    quote_identifier,
    quote_literal,
    evaluate_once,
)
from colophon.functions.json_text import is_json_sql
from colophon.schemas import (
    CheckedText,
    JsonText,
    element_type,
    contains_type,
    type_to_sql,
)

_CONTAINER_TYPES = (ArrayType, StructType, MapType)


def conform(df: DataFrame, schema: StructType, keep: Iterable[str] = ()) -> DataFrame:
    """Select the ``keep`` expressions, then the schema's columns in order, cast to their declared types.

    Undeclared fields are dropped at every nesting level and missing fields are filled with null.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    columns = []
    for field in schema:
        name = quote_identifier(field.name)
        columns.append(
            f"{cast_sql(name, source_types.get(field.name, NullType()), field.dataType)} AS {name}"
        )
    return df.selectExpr(*keep, *columns)


def cast_sql(value: str, source: DataType, target: DataType) -> str:
    """Build SQL that casts ``value`` from type ``source`` to ``target``. Null structs and arrays stay null."""
    if _matches_target_type(source, target):
        return value
    match source, target:
        case StructType(), StructType():
            source_types = {field.name: field.dataType for field in source}
            field_exprs = {
                field.name: cast_sql(
                    f"{value}.{quote_identifier(field.name)}",
                    source_types.get(field.name, NullType()),
                    field.dataType,
                )
                for field in target
            }
            return nullable_struct_sql(value, field_exprs)
        case ArrayType(), ArrayType():
            return f"transform({value}, x -> {cast_sql('x', source.elementType, target.elementType)})"
        case NumericType(), DoubleType():
            return f"cast({value} AS double)"
        case StructType() | ArrayType() | MapType() | VariantType(), JsonText():
            return f"nullif(to_json({value}, map('ignoreNullFields', 'false', 'timeZone', 'UTC')), 'null')"
    if isinstance(source, (NullType, *_CONTAINER_TYPES)) or isinstance(
        target, _CONTAINER_TYPES
    ):
        return f"cast(NULL AS {type_to_sql(target)})"
    return from_text_sql(as_text_sql(value, source), target)


def _matches_target_type(source: DataType, target: DataType) -> bool:
    return type_to_sql(source) == type_to_sql(target) and not contains_type(
        target, CheckedText
    )


def nullable_struct_sql(source_expr: str, field_exprs: dict[str, str]) -> str:
    """Build SQL for a struct of ``field_exprs`` that is null whenever ``source_expr`` is null."""
    arguments = ", ".join(
        f"{quote_literal(name)}, {value}" for name, value in field_exprs.items()
    )
    return f"IF({source_expr} IS NULL, NULL, named_struct({arguments}))"


def schema_mismatch_sql(
    source: StructType, schema: StructType, sql_prefix: str = "", path: str = ""
) -> str:
    """Build SQL that returns the path of the first value that cannot be cast to the schema, or null if all can."""
    checks = [
        _value_mismatch_sql(
            sql_prefix + quote_identifier(field.name),
            source[field.name].dataType,
            field.dataType,
            path + field.name,
        )
        for field in schema
        if field.name in source.names
        and not _matches_target_type(source[field.name].dataType, field.dataType)
    ]
    return f"coalesce({', '.join([*checks, 'string(NULL)'])})"


def _value_mismatch_sql(
    value: str, source: DataType, target: DataType, path: str
) -> str:
    match source, target:
        case StructType(), StructType():
            return schema_mismatch_sql(source, target, f"{value}.", f"{path}.")
        case ArrayType(), ArrayType():
            return f"array_min(transform({value}, x -> {_value_mismatch_sql('x', source.elementType, target.elementType, path)}))"
        case VariantType(), JsonText():
            return "string(NULL)"
        case StringType(), JsonText():
            return f"IF({value} IS NULL OR {is_json_sql(value)}, NULL, {quote_literal(path)})"
    return f"IF({value} IS NOT NULL AND {cast_sql(value, source, target)} IS NULL, {quote_literal(path)}, NULL)"


def check_required(records: DataFrame, schema: StructType) -> DataFrame:
    """Set ``fault`` for each typed ``record`` that is missing a required value, preserving any existing ``fault``."""
    if not (missing_path_sql := _missing_required_sql(schema, "record.")):
        return records
    error = F.expr(
        f"coalesce(fault, concat('missing required value at ', {missing_path_sql}))"
    )
    return records.withColumn("record", evaluate_once("record")).withColumn(
        "fault", error
    )


def enforce_schema(
    df: DataFrame, schema: StructType, unless: str | None = None
) -> DataFrame:
    """Project typed rows to exactly the declared columns and comments. A missing required value fails the job.

    The column named by ``unless`` is also kept, and rows where it is non-null skip the required-value check.
    """
    df = df.to(
        StructType([*schema, *([df.schema[unless]] if unless else [])]).toNullable()
    )
    if not (missing_path_sql := _missing_required_sql(schema)):
        return df
    is_valid_sql = f"{missing_path_sql} IS NULL OR {quote_identifier(unless) if unless else 'NULL'} IS NOT NULL"
    return df.filter(
        f"assert_true({is_valid_sql}, concat('missing required value at ', {missing_path_sql})) IS NULL"
    )


def _missing_required_sql(
    schema: StructType, sql_prefix: str = "", path: str = ""
) -> str | None:
    """Build SQL that returns the path of the first null required field, skipping fields of null structs.

    Return None if the schema has no required fields.
    """
    checks = []
    for field in schema:
        value = sql_prefix + quote_identifier(field.name)
        inner_type = element_type(field.dataType)
        element = "x" if isinstance(field.dataType, ArrayType) else value
        if not field.nullable:
            checks.append(
                f"IF({value} IS NULL, {quote_literal(path + field.name)}, NULL)"
            )
        if isinstance(inner_type, StructType) and (
            nested_check := _missing_required_sql(
                inner_type, f"{element}.", f"{path}{field.name}."
            )
        ):
            nested_check = f"IF({element} IS NULL, NULL, {nested_check})"
            checks.append(
                nested_check
                if element == value
                else f"array_min(transform({value}, x -> {nested_check}))"
            )
    return f"coalesce({', '.join(checks)})" if checks else None


def undeclared_fields(source: StructType, schema: StructType) -> list[str]:
    """Return the paths of fields in ``source`` that are not declared in ``schema``."""
    paths = []
    for field in source:
        if field.name not in schema.names:
            paths.append(field.name)
            continue
        source_type, declared_type = element_type(field.dataType), element_type(
            schema[field.name].dataType
        )
        if isinstance(source_type, StructType) and isinstance(
            declared_type, StructType
        ):
            paths += [
                f"{field.name}.{path}"
                for path in undeclared_fields(source_type, declared_type)
            ]
    return paths


def with_string_leaves(data_type: DataType) -> DataType:
    """Replace every leaf type with string, preserving nesting. Used as the JSON read schema before casting."""
    if isinstance(data_type, ArrayType):
        return ArrayType(with_string_leaves(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, with_string_leaves(field.dataType))
                for field in data_type
            ]
        )
    return StringType()
