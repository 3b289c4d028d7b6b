"""Streaming ingestion jobs that incrementally update the works, classification and delivery tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from colophon.functions.text import DOI_RESOLVER
from colophon.models.adapters import SuppliedModel
from colophon.operators.classify import (
    classify,
    get_malformed_lines,
    build_model_inputs,
    get_rejected_input,
)
from colophon.operators.index_works import LINE_VERSION
from colophon.operators.json_records import parse_json_records
from colophon.operators.registry_feed import (
    UPDATE_VERSION,
    validate_updates,
    get_rejected_updates,
    get_valid_updates,
)
from colophon.operators.registry_items import get_snapshot_shards
from colophon.operators.registry_works import (
    get_accepted_works,
    validate_works,
    get_rejected_works,
)
from colophon.sources.file_faults import get_rejected_files, split_rejected_files
from colophon.sources.folders import LOCATION_COLUMNS
from colophon.sources.tables import (
    ensure_view,
    quarantine_table_name,
    sibling_table_name,
)
from colophon.sources.workspace import cached
from colophon.streaming.sinks import (
    COMPACT_AFTER_BATCHES,
    BatchTable,
    KeyedTable,
    foreach_batch_writer,
)


def normalize_shards(
    shards: DataFrame, table: str, checkpoint: str, schema: StructType
) -> DataStreamWriter:
    """Append the works from each incoming shard to a table partitioned by snapshot.

    Unreadable shards and items that fail conversion go to the quarantine table.
    """
    spark = shards.sparkSession
    validated_df = validate_works(
        get_snapshot_shards(shards), schema, keep=["snapshot"]
    )
    works_sink = BatchTable(
        spark, table, get_accepted_works(validated_df).schema, partition="snapshot"
    )
    quarantine_sink = BatchTable(
        spark, quarantine_table_name(table), get_rejected_works(validated_df).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            works_sink.append(get_accepted_works(batch_df), batch_id)
            quarantine_sink.append(get_rejected_works(batch_df), batch_id)

    return foreach_batch_writer(validated_df, checkpoint, write_batch)


def load_deliveries(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    schema: StructType,
    ignore_unknown_values: bool = True,
) -> DataStreamWriter:
    """Append each incoming JSON line to a typed table. Invalid lines are quarantined without affecting the rest."""
    spark = lines.sparkSession
    parsed_df = parse_json_records(
        lines, schema, ignore_unknown_values, keep=["line_id", "file_path", "line_text"]
    )
    parsed_df = parsed_df.withColumn(
        "line_text", F.expr("IF(fault IS NULL, NULL, line_text)")
    )

    def get_valid_records(df: DataFrame) -> DataFrame:
        return df.filter("fault IS NULL").select("line_id", "record.*")

    def get_rejected_records(df: DataFrame) -> DataFrame:
        return df.filter("fault IS NOT NULL").selectExpr(
            "line_id", "file_path", "fault AS reason", "line_text"
        )

    records_sink = BatchTable(spark, table, get_valid_records(parsed_df).schema)
    quarantine_sink = BatchTable(
        spark, quarantine_table_name(table), get_rejected_records(parsed_df).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            records_sink.append(get_valid_records(batch_df), batch_id)
            quarantine_sink.append(get_rejected_records(batch_df), batch_id)

    return foreach_batch_writer(parsed_df, checkpoint, write_batch)


def upsert_works(
    updates: DataFrame,
    table: str,
    checkpoint: str,
    schema: StructType,
    compact_after: int = COMPACT_AFTER_BATCHES,
) -> DataStreamWriter:
    """Upsert the latest version of each work from the change feed. Invalid messages are quarantined.

    The table itself holds the state: versions are ordered by event time, however late a message arrives.
    """
    spark = updates.sparkSession
    validated_df = validate_updates(updates, schema)
    works_sink = KeyedTable(
        spark,
        table,
        get_valid_updates(validated_df).schema,
        "doi",
        UPDATE_VERSION,
        compact_after,
    )
    quarantine_sink = BatchTable(
        spark, quarantine_table_name(table), get_rejected_updates(validated_df).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            works_sink.upsert(get_valid_updates(batch_df), batch_id)
            quarantine_sink.append(get_rejected_updates(batch_df), batch_id)

    return foreach_batch_writer(validated_df, checkpoint, write_batch)


def classify_works(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    model: SuppliedModel,
    resolver: str = DOI_RESOLVER,
    compact_after: int = COMPACT_AFTER_BATCHES,
) -> DataStreamWriter:
    """Classify incoming index lines and upsert the latest label for each work.

    Malformed lines are quarantined. Files with a ``file_fault`` are also quarantined and produce no labels.
    ``<table>_versions`` exposes the latest version of every work, including ineligible ones, so that an
    older version cannot restore a removed work. ``table`` is a view of its eligible rows.
    """
    spark = lines.sparkSession
    scored_df = classify(build_model_inputs(lines, resolver=resolver), model)
    columns = ("work_id", *LINE_VERSION, "doi", "is_research", "proba")

    def select_labels(df: DataFrame) -> DataFrame:
        return df.filter("work_id IS NOT NULL").select(*columns, "eligible")

    versions_name = sibling_table_name(table, "_versions")
    versions_sink = KeyedTable(
        spark,
        versions_name,
        select_labels(scored_df).schema,
        "work_id",
        LINE_VERSION,
        compact_after,
    )
    is_file_source = "file_fault" in lines.columns
    quarantine_df = (
        get_rejected_input(scored_df, get_rejected_files(scored_df, LOCATION_COLUMNS))
        if is_file_source
        else get_malformed_lines(scored_df)
    )
    quarantine_sink = BatchTable(
        spark, quarantine_table_name(table), quarantine_df.drop("file_path").schema
    )
    ensure_view(
        spark, table, f"SELECT {', '.join(columns)} FROM {versions_name} WHERE eligible"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            valid_df, rejected_files_df = (
                split_rejected_files(batch_df, LOCATION_COLUMNS)
                if is_file_source
                else (batch_df, None)
            )
            versions_sink.upsert(select_labels(valid_df), batch_id)
            quarantine_sink.append(
                (
                    get_rejected_input(valid_df, rejected_files_df)
                    if is_file_source
                    else get_malformed_lines(valid_df)
                ),
                batch_id,
            )

    return foreach_batch_writer(scored_df, checkpoint, write_batch)
