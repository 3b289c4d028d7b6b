"""Individual file export and table load steps, operating per record rather than per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.jobs.load import LoadOptions, read_valid_records
from colophon.operators.conform import conform, schema_mismatch_sql
from colophon.operators.json_records import validate_json_records, parse_json_records
from colophon.plans.dataset import Dataset
from colophon.plans.loading import JSON_LINES
from colophon.sources import tables
from colophon.sources.folders import (
    read_json_lines,
    write_dated_folders,
    write_json_lines,
)


def load_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records from the delivered JSON Lines files (plain or gzip) and quarantine invalid ones."""
    return _load_delivered_records(spark, data_dir).select("record.*")


def union_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and files per DOI across the union of all files, without deduplicating."""
    records = _load_delivered_records(spark, data_dir)
    return records.groupBy("record.doi").agg(
        F.count("*").alias("records"), F.count_distinct("file_path").alias("files")
    )


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder and cast loosely typed columns to the schema; ``misfit`` names a field that would fail a load."""
    dataset = Dataset(spark, data_dir)
    df = dataset.read("delivery_rows")
    schema = dataset.schema("delivery_nested")
    return conform(
        df, schema, keep=[f"{schema_mismatch_sql(df.schema, schema)} AS misfit"]
    )


def drop_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nested fields of each valid JSON record, ignoring undeclared fields at every nesting level."""
    dataset = Dataset(spark, data_dir)
    schema = dataset.schema("delivery_nested")
    records = parse_json_records(
        dataset.json_lines(), schema, ignore_unknown_values=True, keep=["line_id"]
    )
    return records.filter("fault IS NULL").select(
        "line_id", "record.author", "record.journal_issue"
    )


def reject_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON lines that a default load rejects for undeclared fields, with the first such field of each."""
    dataset = Dataset(spark, data_dir)
    records = validate_json_records(
        dataset.json_lines(), dataset.schema("delivery_nested")
    )
    return records.filter("undeclared IS NOT NULL").select(
        "line_id", "file_path", "undeclared"
    )


def write_jsonl_gz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the delivered rows as gzip JSON Lines, and read them back unchanged."""
    dataset = Dataset(spark, data_dir)
    df = dataset.read("delivery_rows")
    export_dir = dataset.workspace.folder("export")
    write_json_lines(df, export_dir)
    return read_json_lines(spark, export_dir, df.schema.toDDL())


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the eligible works with the same date partitioning as the dump, and read them back."""
    dataset = Dataset(spark, data_dir)
    works = dataset.eligible_inputs().select(
        "line_id", "work_id", "doi", "updated_date"
    )
    export_dir = dataset.workspace.folder("export")
    write_dated_folders(works, export_dir)
    return read_json_lines(spark, export_dir, works.schema.toDDL())


def table_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivered rows to a table, and return row counts per provider with the stored table description."""
    dataset = Dataset(spark, data_dir)
    table = dataset.workspace.table("deliveries")
    deliveries = tables.replace_table(
        dataset.read("delivery_rows"), table, "Providers' deliveries"
    )
    counts = deliveries.groupBy("provider").agg(F.count("*").alias("row_count"))
    return counts.withColumn(
        "table_description", F.lit(tables.get_table_description(spark, table))
    )


def _load_delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    pattern = f"{dataset.land_deliveries('jsonl')}/{JSON_LINES}"
    options = LoadOptions("jsonl", ignore_unknown_values=True)
    return read_valid_records(
        spark,
        pattern,
        dataset.workspace.table("quarantine"),
        dataset.schema("delivery_nested"),
        options,
    )
