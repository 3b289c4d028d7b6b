"""Parse registry shards (one ``{"items": [...]}`` JSON document each) into one row per raw item.

A shard is readable if it is a single valid JSON object with an ``items`` array. Its items are the objects
in that array. An unreadable shard yields no items, even if it is truncated after some complete ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from colophon.functions.expressions import let_sql, evaluate_once
from colophon.functions.json_text import (
    is_json_sql,
    is_object_sql,
    parse_object_sql,
    parse_value_sql,
)
from colophon.functions.registry_fields import snapshot_from_path
from colophon.schemas import type_to_sql
from colophon.sources.file_faults import DAMAGED

READABLE = "ok"
NO_ITEMS = "no_items"
MALFORMED = "malformed"


def get_snapshot_shards(shards: DataFrame) -> DataFrame:
    """Derive ``snapshot`` from the file path and drop files that do not belong to a snapshot."""
    return shards.withColumn("snapshot", snapshot_from_path(F.col("file_path"))).filter(
        "snapshot IS NOT NULL"
    )


def list_snapshots(shards: DataFrame) -> list[str]:
    """List snapshots that have files, oldest first. Reads only paths and collects at most twelve snapshots per year."""
    return (
        get_snapshot_shards(shards)
        .agg(F.sort_array(F.collect_set("snapshot")))
        .first()[0]
    )


def filter_shards_by_snapshot(shards: DataFrame, snapshots: list[str]) -> DataFrame:
    """Filter shards to the given snapshots, using a predicate that is pushed down to the scan."""
    predicate = F.lit(False)
    for snapshot in snapshots:
        predicate |= F.col("file_path").startswith(f"{snapshot}/")
    return shards.filter(predicate)


def latest_shards(shards: DataFrame) -> DataFrame:
    """Return the shards of the latest snapshot by year and month, regardless of arrival time."""
    return filter_shards_by_snapshot(shards, list_snapshots(shards)[-1:])


def parse_shards(shards: DataFrame, item_type: DataType) -> DataFrame:
    """Replace ``file_text`` with the parsed ``items`` and a ``status`` of 'ok', 'no_items' or 'malformed'.

    Items are read as ``item_type``: a variant, or a struct pruned to the required fields. Non-object
    elements become null. If ``file_text`` is null, the status is the reason from ``file_fault``.
    """
    return _with_items(shards, _items_sql(item_type))


def explode_prechecked_items(
    shards: DataFrame, item_type: StructType, precheck_sql: str
) -> DataFrame:
    """Explode items as structs, adding a variant copy in ``suspect`` for each item that may contain an invalid value.

    The structs are parsed in one streaming pass and ``precheck_sql`` is evaluated on each ``item``. A shard is
    reparsed as variants only if it has a flagged item or a type mismatch in an array or struct field.
    """
    typed_items = (
        parse_object_sql("file_text", _envelope_schema(item_type), salvage=False)
        + ".items"
    )
    variants = (
        parse_value_sql("file_text", type_to_sql(_envelope_schema(VariantType())))
        + ".items"
    )
    variants = f"IF(typed IS NULL OR array_contains(flags, true), {variants}, array())"
    zipped = f"arrays_zip(nvl(typed, array()), nvl(flags, array()), {variants})"
    items = let_sql(
        "typed",
        typed_items,
        let_sql("flags", f"transform(typed, item -> {precheck_sql})", zipped),
    )
    struct, flag, variant = (f"item.`{index}`" for index in range(3))
    exploded = explode_items(_with_items(shards, items))
    suspect = f"IF(nvl({flag}, true) AND {is_object_sql(variant)}, {variant}, NULL)"
    item = (
        f"IF({flag} IS NULL, try_cast({variant} AS {type_to_sql(item_type)}), {struct})"
    )
    return exploded.withColumn("suspect", F.expr(suspect)).withColumn(
        "item", evaluate_once(item)
    )


def explode_items(parsed_shards: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per ``item``, with a 1-based ``item_no``.

    A shard without items yields one row with a null item, which preserves its status.
    """
    exploded = parsed_shards.select(
        "*", F.posexplode_outer("items").alias("item_no", "item")
    )
    return exploded.drop("items").withColumn("item_no", F.col("item_no") + 1)


def read_shard_items(
    shards: DataFrame, item_type: DataType = VariantType()
) -> DataFrame:
    """Return one row per item from all readable shards, including duplicates."""
    return (
        explode_items(parse_shards(shards, item_type))
        .filter("item IS NOT NULL")
        .drop("status")
    )


def _with_items(shards: DataFrame, items_sql: str) -> DataFrame:
    status = f"""CASE
        WHEN items IS NOT NULL THEN '{READABLE}'
        WHEN file_text IS NULL THEN {"file_fault.reason" if "file_fault" in shards.columns else f"'{DAMAGED}'"}
        WHEN {is_json_sql("file_text")} THEN '{NO_ITEMS}'
        ELSE '{MALFORMED}' END"""
    return (
        shards.withColumn("items", evaluate_once(items_sql))
        .withColumn("status", F.expr(status))
        .drop("file_text")
    )


def _envelope_schema(item_type: DataType) -> StructType:
    return StructType([StructField("items", ArrayType(item_type))])


def _items_sql(item_type: DataType) -> str:
    items = parse_object_sql("file_text", _envelope_schema(item_type)) + ".items"
    if isinstance(item_type, VariantType):
        return f"transform({items}, item -> IF({is_object_sql('item')}, item, NULL))"
    return items
