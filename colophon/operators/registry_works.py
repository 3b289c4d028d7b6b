"""Parse registry snapshot items into typed works, with validation and deduplication by DOI."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colophon.functions.expressions import evaluate_once
from colophon.functions.text import doi_key
from colophon.operators.newest import get_latest_records
from colophon.operators.normalize import (
    item_mismatch_sql,
    item_precheck_sql,
    raw_item_type,
    to_typed_works,
)
from colophon.operators.registry_items import (
    READABLE,
    explode_prechecked_items,
    read_shard_items,
)

# Ordering columns for deduplication: the item with the highest values is kept for each DOI.
ITEM_VERSION = ("indexed", "file_path", "item_no")
_REJECTION_COLUMNS = ("file_path", "item_no", "reason", "raw_item", "first_bad_line")


def validate_works(
    shards: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each item into a typed work and add the validation columns used to accept or quarantine it.

    ``is_item`` is false on the placeholder row for a shard without items. ``reason``, if not null, says
    why the shard is unreadable or which value has a type mismatch. ``raw_item`` holds a rejected item
    as JSON, and ``first_bad_line`` is the shard's first line that is not valid UTF-8.
    """
    items = explode_prechecked_items(
        shards, raw_item_type(schema), item_precheck_sql(schema, "item")
    )
    reason = f"""CASE WHEN status != '{READABLE}' THEN status
        WHEN suspect IS NOT NULL THEN concat('unconvertible value at ', {item_mismatch_sql(schema, "suspect")}) END"""
    flagged = items.withColumn("reason", evaluate_once(reason)).selectExpr(
        "*",
        "item IS NOT NULL AS is_item",
        "IF(reason IS NULL, NULL, to_json(suspect)) AS raw_item",
        f"bigint({'file_fault.first_bad_line' if 'file_fault' in shards.columns else 'NULL'}) AS first_bad_line",
    )
    return to_typed_works(flagged, schema, [*keep, "is_item", *_REJECTION_COLUMNS])


def get_accepted_works(validated_works: DataFrame) -> DataFrame:
    """Return the valid items from ``validate_works`` to load into the works table."""
    return validated_works.filter("is_item AND reason IS NULL").drop(
        "is_item", "reason", "raw_item", "first_bad_line"
    )


def get_rejected_works(validated_works: DataFrame) -> DataFrame:
    """Return the unreadable shards and unconvertible items flagged by ``validate_works``."""
    return validated_works.filter("reason IS NOT NULL").select(*_REJECTION_COLUMNS)


def tag_rejected_works(validated_works: DataFrame, rejection_col: str) -> DataFrame:
    """Return accepted and rejected works, nesting the ``get_rejected_works`` columns in ``rejection_col`` (null if accepted)."""
    details = F.when(F.isnotnull("reason"), F.struct(*_REJECTION_COLUMNS))
    return (
        validated_works.filter("is_item OR reason IS NOT NULL")
        .withColumn(rejection_col, details)
        .drop("is_item", *_REJECTION_COLUMNS)
    )


def parse_works(
    shards: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each item into a typed work. Values that cannot be cast become null.

    Only the fields in ``schema`` are parsed from the JSON, so a narrow schema makes the scan cheaper.
    """
    return to_typed_works(
        read_shard_items(shards, raw_item_type(schema)),
        schema,
        [*keep, "file_path", "item_no"],
    )


def parse_works_with_doi(
    shards: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the rows from ``parse_works`` that have a DOI, with the DOI lowercased."""
    return (
        parse_works(shards, schema, keep)
        .withColumn("doi", doi_key(F.col("doi")))
        .filter("doi IS NOT NULL")
    )


def get_deduplicated_works(shards: DataFrame, schema: StructType) -> DataFrame:
    """Deduplicate works by lowercased DOI, keeping the most recently indexed.

    ``copies`` holds the record count per DOI. The schema must include ``doi`` and ``indexed``.
    """
    return get_latest_records(
        parse_works_with_doi(shards, schema), ["doi"], ITEM_VERSION, count_as="copies"
    )
