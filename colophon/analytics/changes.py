"""Change detection between registry snapshots, since a full refresh does not track changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from colophon.functions.expressions import quote_identifier, quote_literal
from colophon.operators.newest import get_latest_records
from colophon.operators.registry_items import (
    filter_shards_by_snapshot,
    list_snapshots,
    get_snapshot_shards,
)
from colophon.operators.registry_works import ITEM_VERSION, parse_works_with_doi
from colophon.schemas import works_schema

HISTORY_TRACKED_COLUMNS = ("title", "member", "publisher")


def diff_latest_snapshot(shards: DataFrame, schema: StructType) -> DataFrame:
    """Return the works added, removed or changed in the latest snapshot, with their changed columns.

    Changes to the ``indexed`` date are ignored. Nested columns are hashed before the shuffle, and a single
    aggregation both deduplicates works within each snapshot and pairs their old and new versions.
    """
    snapshots = list_snapshots(shards)[-2:]
    compared_columns = sorted(set(schema.names) - {"doi", "indexed"})
    works = parse_works_with_doi(
        get_snapshot_shards(filter_shards_by_snapshot(shards, snapshots)),
        schema,
        keep=["snapshot"],
    )
    fields_sql = ", ".join(
        f"{quote_literal(name)}, {_comparison_sql(schema[name])}"
        for name in compared_columns
    )
    versions = works.select(
        "doi",
        F.col("snapshot").isin(snapshots[-1:]).alias("is_latest"),
        F.struct(*ITEM_VERSION).alias("version"),
        F.expr(f"named_struct({fields_sql}) AS work"),
    )
    version_pairs = versions.groupBy("doi").agg(
        F.expr("max_by(work, version) FILTER (WHERE NOT is_latest) AS old"),
        F.expr("max_by(work, version) FILTER (WHERE is_latest) AS new"),
    )
    diff_exprs = (
        f"IF(old.{quote_identifier(name)} <=> new.{quote_identifier(name)}, NULL, {quote_literal(name)})"
        for name in compared_columns
    )
    return version_pairs.filter("NOT old <=> new").selectExpr(
        "doi",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
        f"IF(old IS NULL OR new IS NULL, array(), array_compact(array({', '.join(diff_exprs)}))) AS changed_columns",
    )


def build_work_history(shards: DataFrame) -> DataFrame:
    """One row per work and run of consecutive snapshots with the same title, member and publisher.

    ``valid_to`` is the first snapshot in which the work differs or is missing; null for a current run.
    """
    snapshots = F.lit(list_snapshots(shards)).cast("array<string>")
    works = parse_works_with_doi(
        get_snapshot_shards(shards),
        works_schema("doi", "indexed", *HISTORY_TRACKED_COLUMNS),
        ["snapshot"],
    )
    states = get_latest_records(works, ["doi", "snapshot"], ITEM_VERSION).select(
        "doi",
        F.array_position(snapshots, F.col("snapshot")).cast("int").alias("position"),
        F.struct(*HISTORY_TRACKED_COLUMNS).alias("state"),
    )
    # After deduplication, each work has at most one row per snapshot.
    history_window = Window.partitionBy("doi").orderBy("position")
    is_same_version = (
        F.lag(F.struct(F.expr("position + 1 AS position"), "state"))
        .over(history_window)
        .eqNullSafe(F.struct("position", "state"))
    )
    versioned_states = states.withColumn("starts", ~is_same_version).withColumn(
        "version_no", F.count_if("starts").over(history_window)
    )
    history = versioned_states.groupBy("doi", "version_no", "state").agg(
        F.get(snapshots, F.min("position") - 1).alias("valid_from"),
        F.get(snapshots, F.max("position")).alias("valid_to"),
    )
    return history.select(
        "doi", F.col("version_no").cast("int"), "valid_from", "valid_to", "state.*"
    )


def _comparison_sql(field: StructField) -> str:
    name = quote_identifier(field.name)
    if isinstance(field.dataType, (ArrayType, StructType)):
        return f"unhex(sha2(to_json({name}), 256))"
    return name
