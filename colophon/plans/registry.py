"""Plans for validating, normalising and loading registry snapshots, and tracking changes between them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.analytics import changes, publishers, validation
from colophon.errors import SnapshotNotFound
from colophon.jobs import registry as jobs
from colophon.operators.registry_dates import extract_dates
from colophon.operators.registry_items import read_shard_items
from colophon.operators.registry_works import get_accepted_works, validate_works
from colophon.plans.dataset import Dataset
from colophon.sources.tables import replace_table, get_table_description

_RECORD_COLUMNS = "doi string, title string, container_title string, issn string, archive string, abstract boolean, issued date"


def normalize_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest snapshot as normalised JSON Lines, and return each record with its main fields."""
    records = jobs.get_exported_items(_export_latest_snapshot(spark, data_dir))
    parsed = records.withColumn(
        "fields", F.from_json("record", _RECORD_COLUMNS, {"dateFormat": "yyyy-MM-dd"})
    )
    return parsed.select("file_path", "item_no", "fields.*", "record")


def export_shard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest snapshot as one file per shard, and return the line count and DOIs of each ``*.jsonl.gz``."""
    return (
        _export_latest_snapshot(spark, data_dir)
        .filter(F.col("output_name").rlike(r"\A[^/]*\.jsonl\.gz\z"))
        .selectExpr(
            "output_name",
            "bigint(size(records)) AS line_count",
            "transform(records, record -> from_json(record, 'doi string').doi) AS dois",
        )
    )


def refresh_works_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the works table with the latest snapshot, and return all its columns."""
    data = Dataset(spark, data_dir)
    root = data.land_shards(data.latest_shards())
    return jobs.refresh_works_table(
        spark, root, data.workspace.table("works"), schema=data.schema("works")
    )


def refresh_requested_snapshot(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 12
) -> DataFrame:
    """Load the latest snapshot, then roll the works table back to the requested snapshot if it exists."""
    data = Dataset(spark, data_dir)
    root = data.land_shards(data.shards())
    table = data.workspace.table("works")
    schema = data.schema("works")
    jobs.refresh_works_table(spark, root, table, schema=schema)
    try:
        jobs.refresh_works_table(spark, root, table, year, month, schema)
    except SnapshotNotFound as exc:
        logging.getLogger(__name__).warning("The works table stays as it is: %s", exc)
    works = spark.table(table).select(
        "doi", "title", "member", "issued", "indexed", "is_referenced_by_count"
    )
    return works.withColumn(
        "table_description", F.lit(get_table_description(spark, table))
    )


def upsert_works_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into the latest snapshot's works, and return each work with its origin."""
    data = Dataset(spark, data_dir)
    table = data.workspace.table("current_works")
    schema = data.schema("works")
    jobs.start_current_works_table(data.latest_shards(), table, schema)
    works = jobs.merge_feed(data.updates(), table, schema)
    return works.select(
        "doi",
        "origin",
        "update_id",
        "title",
        "member",
        "issued",
        "is_referenced_by_count",
    )


def dedupe_registry_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the latest snapshot by DOI, returning the retained item and the number of copies."""
    works = Dataset(spark, data_dir).registry_works("title", "member", "issued")
    return works.select(
        "doi", "file_path", "item_no", "copies", "title", "member", "issued", "indexed"
    )


def list_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed snapshots with their shard, unreadable shard and item counts."""
    return validation.summarize_snapshot_health(Dataset(spark, data_dir).shards())


def validate_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all landed files for corrupt downloads and invalid items before a refresh."""
    data = Dataset(spark, data_dir)
    return validation.shard_faults(data.shards(), data.schema("works"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the undeclared fields that a refresh drops, and the snapshot in which each first appears."""
    data = Dataset(spark, data_dir)
    return validation.count_undeclared_fields(data.shards(), data.schema("works"))


def registry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every date field in the latest snapshot, including nested ones; invalid dates become null."""
    dates = extract_dates(read_shard_items(Dataset(spark, data_dir).latest_shards()))
    return dates.select("file_path", "item_no", "key_path", "date_value")


def date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each publisher's complete, partial (filled with defaults) and invalid dates."""
    return validation.summarize_date_precision(Dataset(spark, data_dir).latest_shards())


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each field in the works table, including nested fields."""
    data = Dataset(spark, data_dir)
    schema = data.schema("works")
    return publishers.compute_fill_rates(
        get_accepted_works(validate_works(data.latest_shards(), schema)), schema
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the works added, removed or changed between the two latest snapshots."""
    data = Dataset(spark, data_dir)
    return changes.diff_latest_snapshot(data.shards(), data.schema("works"))


def works_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each work's title and publisher across all snapshots."""
    data = Dataset(spark, data_dir)
    return replace_table(
        changes.build_work_history(data.shards()), data.workspace.table("works_history")
    )


def _export_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return jobs.normalize_snapshot(
        spark,
        data.land_shards(data.latest_shards()),
        data.workspace.folder("normalized"),
    )
