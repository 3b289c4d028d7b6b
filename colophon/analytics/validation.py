"""Data quality checks to run on raw input before a refresh or a load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, VariantType

from colophon.functions.conversions import from_text_sql
from colophon.functions.json_text import is_blank_sql
from colophon.functions.registry_fields import normalized_key_sql
from colophon.operators.index_works import (
    ELIGIBILITY_ATTRIBUTES,
    line_outcome,
    parse_lines,
)
from colophon.operators.json_checks import json_undeclared_sql
from colophon.operators.json_records import validate_json_records
from colophon.operators.normalize import item_mismatch_sql
from colophon.operators.registry_dates import extract_dates
from colophon.operators.registry_items import (
    READABLE,
    parse_shards,
    read_shard_items,
    get_snapshot_shards,
)


def summarize_snapshot_health(shards: DataFrame) -> DataFrame:
    """Count shards, unreadable shards and items per snapshot, and flag the latest snapshot."""
    by_snapshot = parse_shards(get_snapshot_shards(shards), StructType()).groupBy(
        "snapshot"
    )
    counts = by_snapshot.agg(
        F.count("*").alias("shards"),
        F.count_if(F.col("status") != READABLE).alias("unreadable_shards"),
        F.expr("coalesce(sum(array_size(array_compact(items))), 0) AS item_count"),
    )
    latest_snapshot = get_snapshot_shards(shards).select(F.max("snapshot")).scalar()
    return counts.withColumn("is_latest", F.col("snapshot") == latest_snapshot)


def shard_faults(shards: DataFrame, schema: StructType) -> DataFrame:
    """Return each file's status and counts of items that lack a DOI or would fail to load. Requires no shuffle."""

    def count_items_sql(condition: str) -> str:
        return f"bigint(coalesce(array_size(filter(items, item -> item IS NOT NULL AND {condition})), 0))"

    missing_doi_sql = "coalesce(try_variant_get(item, '$.DOI', 'string'), '') = ''"
    return parse_shards(shards, VariantType()).selectExpr(
        "file_path",
        "status",
        f"{count_items_sql('true')} AS item_count",
        f"{count_items_sql(missing_doi_sql)} AS items_without_doi",
        f"{count_items_sql(item_mismatch_sql(schema, 'item') + ' IS NOT NULL')} AS unconvertible_items",
    )


def count_undeclared_fields(shards: DataFrame, schema: StructType) -> DataFrame:
    """Report schema drift: count the items with each undeclared field per snapshot, and flag new fields.

    Undeclared fields are dropped during a refresh.
    """
    paths_sql = json_undeclared_sql("item", schema, rename=normalized_key_sql)
    items = read_shard_items(get_snapshot_shards(shards))
    undeclared_fields = items.selectExpr(
        "snapshot", f"explode(array_distinct({paths_sql})) AS field_path"
    )
    counts = undeclared_fields.groupBy("snapshot", "field_path").agg(
        F.count("*").alias("item_count")
    )
    return counts.withColumn(
        "is_new",
        F.col("snapshot") == F.min("snapshot").over(Window.partitionBy("field_path")),
    )


def summarize_date_precision(shards: DataFrame) -> DataFrame:
    """Count full, partial (completed with defaults) and unusable dates per publisher and date key."""
    member_sql = from_text_sql(
        "try_variant_get(item, '$.member', 'string')", LongType()
    )
    dates = extract_dates(
        read_shard_items(shards).selectExpr("item", f"{member_sql} AS member")
    )
    return dates.groupBy("member", "date_key").agg(
        F.expr("count(*) AS occurrences"),
        F.expr("count(date_value) FILTER (WHERE parts = 3) AS full_dates"),
        F.expr("count(date_value) FILTER (WHERE parts = 2) AS month_only"),
        F.expr("count(date_value) FILTER (WHERE parts = 1) AS year_only"),
        F.expr("count_if(date_value IS NULL) AS unusable"),
        F.expr("min(date_value) AS earliest"),
        F.expr("max(date_value) AS latest"),
    )


def get_line_outcomes(lines: DataFrame) -> DataFrame:
    """The ``outcome`` of every index line, with its folder and file. Only a malformed line keeps its text."""
    outcomes = parse_lines(lines, ELIGIBILITY_ATTRIBUTES).withColumn(
        "outcome", line_outcome()
    )
    return outcomes.selectExpr(
        "updated_date",
        "file_name",
        "outcome",
        "IF(outcome = 'malformed', line_text, NULL) AS malformed_text",
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count lines and files per ``updated_date`` folder and outcome."""
    counts_by_file = outcomes.groupBy("updated_date", "outcome", "file_name").count()
    return counts_by_file.groupBy("updated_date", "outcome").agg(
        F.sum("count").alias("line_count"), F.count("*").alias("file_count")
    )


def validate_jsonl_files(lines: DataFrame, schema: StructType) -> DataFrame:
    """Count the records in each JSON Lines file, in total and by type of validation error."""
    is_record = ~F.expr(is_blank_sql("line_text"))
    return (
        validate_json_records(lines, schema)
        .groupBy("file_path")
        .agg(
            F.count_if(is_record).alias("records"),
            F.count_if(is_record & F.col("malformed")).alias("malformed"),
            F.count("undeclared").alias("with_unknown"),
            F.count("misfit").alias("unconvertible"),
        )
    )
