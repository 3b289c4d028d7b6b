"""Plans that run each registry normalisation step separately to inspect its effect on the latest snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from colophon.functions.registry_fields import snapshot_from_path
from colophon.jobs.registry import REJECTION, read_snapshot_items
from colophon.operators.normalize import raw_item_type
from colophon.operators.registry_dates import extract_dates
from colophon.operators.registry_items import read_shard_items
from colophon.operators.registry_works import parse_works
from colophon.plans.dataset import Dataset
from colophon.schemas import works_schema
from colophon.sources import shards
from colophon.sources.files import bulk_scan_defaults
from colophon.sources.tables import replace_and_quarantine


def select_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the latest landed snapshot and list its files."""
    data = Dataset(spark, data_dir)
    root = data.land_shards(data.shards())
    snapshot = shards.select_snapshot(spark, root)
    files = shards.SnapshotFiles(spark, root, snapshot).contents()
    return files.select(
        snapshot_from_path(F.col("file_path")).alias("snapshot"), "file_path"
    )


def scan_json_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gzip shards into one row per item with its raw DOI; unreadable shards are quarantined."""
    data = Dataset(spark, data_dir)
    root = data.land_shards(data.latest_shards())
    items = read_snapshot_items(spark, root, raw_item_type(works_schema("doi")))
    dois = items.selectExpr("file_path", "item_no", "item.DOI AS doi", REJECTION)
    with bulk_scan_defaults(spark):
        return replace_and_quarantine(dois, data.workspace.table("raw_dois"), REJECTION)


def rename_identifier_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the registry's uppercase identifier keys to lowercase."""
    return _normalized(spark, data_dir, "doi", "isbn", "issn", "url", "author.orcid")


def underscore_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert top-level and nested hyphenated keys to snake_case so they need no quoting in SQL."""
    return _normalized(
        spark,
        data_dir,
        "is_referenced_by_count",
        "link.content_type",
        "publisher_location",
    )


def normalize_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise keys and values in nested structs and arrays, including affiliation identifiers."""
    return _normalized(
        spark, data_dir, "author.affiliation.id", "journal_issue", "license"
    )


def first_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each item's first title."""
    return _normalized(spark, data_dir, "title")


def first_container_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each item's first container (journal or book) title."""
    return _normalized(spark, data_dir, "container_title")


def join_distinct_issn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each item's distinct ISSNs into a comma-separated string."""
    return _normalized(spark, data_dir, "issn")


def join_distinct_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each item's distinct preservation archives into a comma-separated string."""
    return _normalized(spark, data_dir, "archive")


def abstract_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each item has a non-empty abstract; the flag is null if the key is missing."""
    return _normalized(spark, data_dir, "abstract")


def date_from_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each item's top-level date fields from their date parts."""
    date_fields = (
        field.name for field in works_schema() if isinstance(field.dataType, DateType)
    )
    return _normalized(spark, data_dir, *date_fields)


def invalid_date_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top-level and nested dates that parse to null, with the number of date parts in each."""
    dates = extract_dates(read_shard_items(Dataset(spark, data_dir).latest_shards()))
    return dates.filter("date_value IS NULL").select(
        "file_path", "item_no", "key_path", "parts"
    )


def _normalized(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return parse_works(Dataset(spark, data_dir).latest_shards(), works_schema(*fields))
