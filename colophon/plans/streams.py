"""Streaming jobs, each backfilled from stored input in several micro-batches with a restart between them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from colophon.models.linear import BASELINE_MODEL
from colophon.operators.classify import labels_by_doi
from colophon.plans.dataset import DOI_RESOLVER, Dataset
from colophon.sources.tables import replace_table
from colophon.sources.workspace import Workspace
from colophon.streaming import ingest, monitors
from colophon.streaming.replay import replay

_RECEIVED_AT_MICROS = "unix_micros(received_at)"


def stream_normalize_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and append works as registry shards arrive, without waiting for a complete snapshot."""
    dataset = Dataset(spark, data_dir)
    build_writer = partial(ingest.normalize_shards, schema=dataset.schema("works"))
    works_df = _run_backfill(dataset.shards(), "unix_micros(landed_at)", build_writer)
    return works_df.select(
        "snapshot",
        "file_path",
        "item_no",
        "doi",
        "title",
        "issn",
        "abstract",
        "member",
        "issued",
    )


def stream_classify_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest label for each work as index records arrive."""
    build_writer = partial(
        ingest.classify_works, model=BASELINE_MODEL, resolver=DOI_RESOLVER
    )
    return _run_backfill(
        Dataset(spark, data_dir).index_lines(), "line_id", build_writer
    )


def stream_upsert_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each changed work, handling late and duplicate messages."""
    dataset = Dataset(spark, data_dir)
    works_df = _run_backfill(
        dataset.updates(),
        _RECEIVED_AT_MICROS,
        partial(ingest.upsert_works, schema=dataset.schema("works")),
    )
    return works_df.select(
        "doi",
        "update_id",
        "indexed_at",
        "title",
        "member",
        "issued",
        "is_referenced_by_count",
    )


def stream_load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append delivered JSON Lines records as they arrive, quarantining invalid records."""
    dataset = Dataset(spark, data_dir)
    schema = dataset.schema("delivery_nested")
    is_json_lines = F.col("file_path").rlike(r"\Ajsonl/[^/]*/[^/]*\.jsonl(\.gz)?\z")

    def build_writer(
        lines_df: DataFrame, table: str, checkpoint: str
    ) -> DataStreamWriter:
        return ingest.load_deliveries(
            lines_df.filter(is_json_lines), table, checkpoint, schema
        )

    return _run_backfill(dataset.json_lines(), "line_id", build_writer).drop("batch_id")


def stream_daily_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain deduplicated daily counts of total and late updates per publisher."""
    return _run_backfill(
        _read_update_headers(spark, data_dir),
        _RECEIVED_AT_MICROS,
        monitors.count_daily_updates,
    ).drop("month", "batch_id")


def stream_deposit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each publisher's deposits to detect bursts, such as bulk corrections."""
    return _run_backfill(
        _read_update_headers(spark, data_dir),
        _RECEIVED_AT_MICROS,
        monitors.detect_bursts,
    ).drop("month", "batch_id")


def stream_tag_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each registry update with its work's label so consumers can filter out editorial content."""
    dataset = Dataset(spark, data_dir)
    labels_df = replace_table(
        labels_by_doi(dataset.scored_works()), dataset.workspace.table("labels")
    )
    tagged_df = _run_backfill(
        _read_update_headers(spark, data_dir),
        _RECEIVED_AT_MICROS,
        partial(monitors.tag_updates, labels=labels_df),
    )
    return tagged_df.select(
        "update_id", "doi", "indexed_at", "work_id", "is_research", "proba"
    )


def _read_update_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed without the ``item_json`` payload, which the monitors do not use."""
    return Dataset(spark, data_dir).read("registry_updates").drop("item_json")


def _run_backfill(
    df: DataFrame, arrival_expr: str, build_writer: Callable[..., DataStreamWriter]
) -> DataFrame:
    workspace = Workspace(df.sparkSession)
    table = workspace.table("streamed")
    build_writer = partial(
        build_writer, table=table, checkpoint=workspace.folder("checkpoint")
    )
    replay(df, F.expr(arrival_expr), workspace.folder("inbox"), build_writer)
    return df.sparkSession.table(table)
