"""Process the registry change feed. Each message contains a full item and may arrive late or be duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colophon.functions.expressions import evaluate_once, utc_date
from colophon.functions.json_text import parse_object_sql
from colophon.functions.text import doi_key
from colophon.operators.newest import get_latest_records
from colophon.operators.normalize import raw_item_type, to_typed_works

# Ordering columns for deduplication: the update with the highest values is kept for each DOI.
UPDATE_VERSION = ("indexed_at", "update_id")


def validate_updates(updates: DataFrame, schema: StructType) -> DataFrame:
    """Parse and validate each message as a typed work, keyed by the message's lowercased DOI.

    Invalid messages get a rejection ``reason`` and retain their raw payload in ``raw_item``.
    """
    parsed = updates.withColumn(
        "item", evaluate_once(parse_object_sql("item_json", raw_item_type(schema)))
    )
    reason = """CASE
        WHEN message_doi IS NULL THEN 'no DOI'
        WHEN indexed_at IS NULL THEN 'no time of change'
        WHEN item IS NULL THEN 'item is no valid JSON object' END"""
    flagged = parsed.withColumn("message_doi", doi_key(F.col("doi"))).selectExpr(
        "*", f"{reason} AS reason", f"IF({reason} IS NULL, NULL, item_json) AS raw_item"
    )
    works = to_typed_works(
        flagged, schema, ["message_doi", *UPDATE_VERSION, "reason", "raw_item"]
    )
    return works.withColumn("doi", F.col("message_doi")).drop("message_doi")


def get_valid_updates(validated_updates: DataFrame) -> DataFrame:
    """Return the updates that passed validation."""
    return validated_updates.filter("reason IS NULL").drop("reason", "raw_item")


def get_latest_updates(validated_updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each DOI."""
    return get_latest_records(
        get_valid_updates(validated_updates), ["doi"], UPDATE_VERSION
    )


def get_rejected_updates(validated_updates: DataFrame) -> DataFrame:
    """Return the updates that failed validation and should be quarantined."""
    return validated_updates.filter("reason IS NOT NULL").select(
        "update_id", "doi", "indexed_at", "reason", "raw_item"
    )


def with_provenance_columns(works: DataFrame) -> DataFrame:
    """Add the provenance columns used by ``merge_updates`` to snapshot works, unless already present."""
    if "origin" in works.columns:
        return works
    return works.selectExpr(
        "*",
        "timestamp(NULL) AS indexed_at",
        "bigint(NULL) AS update_id",
        "'snapshot' AS origin",
    )


def merge_updates(works: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert updates into works prepared by ``with_provenance_columns``. Both inputs must be unique by DOI.

    An update replaces the whole work unless it is older than the work's ``indexed`` date or, for a work
    from the feed, no newer than the last applied update. The merge is therefore idempotent, and batches
    can be applied in any order. ``origin`` is 'snapshot', 'updated' or 'inserted'.
    """
    value_cols = [name for name in works.columns if name not in ("doi", "origin")]
    joined = works.select("doi", "origin", F.struct(*value_cols).alias("old")).join(
        latest_updates.select("doi", F.struct(*value_cols).alias("new")), "doi", "full"
    )
    old_version, new_version = (
        F.struct(*(f"{side}.{name}" for name in UPDATE_VERSION))
        for side in ("old", "new")
    )
    should_apply = F.col("new").isNotNull() & F.when(
        F.col("old.update_id").isNotNull(), new_version > old_version
    ).otherwise(
        F.col("old.indexed").isNull()
        | (utc_date(F.col("new.indexed_at")) >= F.col("old.indexed"))
    )
    origin = F.when(
        should_apply & (F.col("origin") == "snapshot"), "updated"
    ).otherwise(F.coalesce("origin", F.lit("inserted")))
    work = F.when(should_apply, F.col("new")).otherwise(F.col("old"))
    return joined.withColumns({"work": work, "origin": origin}).select(
        "doi", "work.*", "origin"
    )
