"""Bulk load delivered files into tables using a declared schema.

The three entry points differ in failure scope: an error fails its file, its folder or the entire
load. Each reads its files once, applies the write disposition once, and records every matching
file in a manifest. Each raises ``FileNotFoundError`` if no files match.
"""

import logging
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colophon.errors import LoadFailed
from colophon.operators.csv_records import CsvDialect
from colophon.operators.joins import split_by_keys
from colophon.sources.deliveries import SourceFormat, read_records
from colophon.sources.file_faults import DAMAGED, EMPTY, NOT_UTF8
from colophon.sources.file_sets import FileSet
from colophon.sources.files import check_scheme, bulk_scan_defaults
from colophon.sources.tables import (
    WriteDisposition,
    check_write_disposition,
    replace_table,
    write_table,
)
from colophon.sources.workspace import Workspace, materialize_with, temporary_dir

log = logging.getLogger(__name__)
_MAX_FAILURES_IN_MESSAGE = 20
# Maps file-level rejection reasons to manifest statuses. Any other reason is a record-level error.
_REJECTED_STATUSES = {EMPTY: "empty", DAMAGED: "damaged", NOT_UTF8: "not_utf8"}


@dataclass(frozen=True)
class LoadOptions:
    """Read and write options for a load. An unknown format or disposition raises ``ValueError``.

    With ``ignore_unknown_values``, undeclared fields and extra CSV cells are dropped; otherwise they
    are errors. ``csv`` applies only to CSV input. If set, ``manifest_table`` is overwritten with the manifest,
    even when invalid files fail the entire load.
    """

    source_format: SourceFormat | str
    disposition: WriteDisposition | str = WriteDisposition.WRITE_EMPTY
    description: str = ""
    ignore_unknown_values: bool = False
    csv: CsvDialect = CsvDialect()
    manifest_table: str | None = None

    def __post_init__(self):
        object.__setattr__(self, "source_format", SourceFormat(self.source_format))
        object.__setattr__(self, "disposition", WriteDisposition(self.disposition))


@dataclass(frozen=True)
class LoadResult:
    """Summary of a completed load.

    ``manifest`` has one row per matching file, with its ``file_path`` (a URI), ``status`` and ``loaded_rows``. Failed files
    also have ``reason``, ``faulty_records`` and ``first_bad_line`` (the first non-UTF-8 line). The status is the first
    match among 'empty', 'damaged', 'not_utf8', 'unconvertible', 'withheld' (because another file failed) and 'loaded'.
    """

    table: str
    input_files: int
    output_rows: int
    failed_file_count: int
    manifest: DataFrame

    @property
    def failed_files(self) -> DataFrame:
        """Manifest rows for the files that failed validation."""
        return _get_failed_files(self.manifest)


def load_table_from_glob(
    spark: SparkSession,
    pattern: str,
    table: str,
    schema: StructType,
    options: LoadOptions,
) -> LoadResult:
    """Load all files matching a glob pattern. Files with an invalid record are skipped and reported.

    If failures leave no rows to load, an existing table is left unchanged.
    """
    return _load(spark, pattern, table, schema, options, fails="file")


def load_table_from_folders(
    spark: SparkSession,
    pattern: str,
    table: str,
    schema: StructType,
    options: LoadOptions,
) -> LoadResult:
    """Load one delivery per folder. An invalid record excludes every file in its folder."""
    return _load(spark, pattern, table, schema, options, fails="folder")


def load_table_from_uri(
    spark: SparkSession, uri: str, table: str, schema: StructType, options: LoadOptions
) -> LoadResult:
    """Load all files matching a wildcard URI as a single all-or-nothing job.

    Any invalid record raises ``LoadFailed`` without creating or modifying the table. Raises ``ValueError`` if
    the URI scheme is not configured.
    """
    check_scheme(spark, uri)
    return _load(spark, uri, table, schema, options, fails="load")


def read_valid_records(
    spark: SparkSession,
    pattern: str,
    quarantine: str,
    schema: StructType,
    options: LoadOptions,
) -> DataFrame:
    """Return the ``file_path`` and ``record`` of every valid record, including those in partially invalid files.

    Empty, corrupt and non-UTF-8 files yield no records. Overwrites the ``quarantine`` table with the
    ``faulty_records`` count per file and ``reason``.
    """
    with bulk_scan_defaults(spark):
        records, rejected_files = _read(
            FileSet.matching(spark, pattern),
            Workspace(spark).folder("records"),
            schema,
            options,
        )
    errors = records.filter("fault IS NOT NULL").groupBy(
        "file_path", F.col("fault").alias("reason")
    )
    errors = errors.agg(F.count("*").alias("faulty_records")).union(
        rejected_files.select("file_path", "reason", F.lit(0))
    )
    if not (errors := replace_table(errors, quarantine)).isEmpty():
        log.warning(
            "Faulty records are left out and listed in %s: %s",
            quarantine,
            _format_failures(errors),
        )
    return records.filter("fault IS NULL").drop("fault")


def _read(
    files: FileSet, staging: str, schema: StructType, options: LoadOptions
) -> tuple[DataFrame, DataFrame]:
    return read_records(
        files,
        staging,
        schema,
        options.source_format,
        options.ignore_unknown_values,
        options.csv,
    )


def _load(
    spark: SparkSession,
    pattern: str,
    table: str,
    schema: StructType,
    options: LoadOptions,
    fails: Literal["file", "folder", "load"],
) -> LoadResult:
    check_write_disposition(spark, table, options.disposition)
    with bulk_scan_defaults(spark), temporary_dir(spark) as staging:
        files = FileSet.matching(spark, pattern)
        records, rejected_files = _read(files, staging, schema, options)
        manifest, failed_count = materialize_with(
            _build_manifest(files, records, rejected_files), F.count("reason")
        )
        if failed_count:
            message = f"{failed_count} of {len(files)} files for {table} failed: {_format_failures(_get_failed_files(manifest))}"
            if fails == "load":
                raise LoadFailed(
                    message,
                    len(files),
                    _get_failed_files(
                        _publish_manifest(_mark_not_loaded(manifest), table, options)
                    ),
                )
            log.warning("%s", message)
            records, manifest = _exclude_failures(records, manifest, fails)
        skip_write = (
            failed_count and spark.catalog.tableExists(table) and records.isEmpty()
        )
        rows = records.select("record.*").to(schema.toNullable())
        rows_written = (
            0
            if skip_write
            else write_table(rows, table, options.disposition, options.description)
        )
    return LoadResult(
        table,
        len(files),
        rows_written,
        failed_count,
        _publish_manifest(manifest, table, options),
    )


def _build_manifest(
    files: FileSet, records: DataFrame, rejected_files: DataFrame
) -> DataFrame:
    """Reconcile the file listing with the records read, assigning each file's status independently."""
    record_counts = records.groupBy("file_path", "fault").count()
    combined = record_counts.unionByName(
        rejected_files, allowMissingColumns=True
    ).unionByName(files.listing(), allowMissingColumns=True)
    file_stats = combined.groupBy("file_path").agg(
        F.expr("nvl(sum(count), 0) AS records"),
        F.expr("nvl(min(reason), min(fault)) AS reason"),
        F.expr("sum(IF(fault IS NULL, 0, count)) AS faulty_records"),
        F.expr("min(first_bad_line) AS first_bad_line"),
    )
    status = F.when(F.isnull("reason"), "loaded")
    for reason, status_name in _REJECTED_STATUSES.items():
        status = status.when(F.col("reason") == reason, status_name)
    outcome_columns = status.otherwise("unconvertible").alias("status"), F.expr(
        "IF(reason IS NULL, records, 0) AS loaded_rows"
    )
    return file_stats.select(
        "file_path", *outcome_columns, "reason", "faulty_records", "first_bad_line"
    )


def _exclude_failures(
    records: DataFrame, manifest: DataFrame, fails: str
) -> tuple[DataFrame, DataFrame]:
    """Filter out records from failed files or folders, and return the rest with the updated manifest."""
    if fails == "file":
        return (
            split_by_keys(records, _get_failed_files(manifest).select("file_path"))[1],
            manifest,
        )
    folder = F.regexp_replace("file_path", r"/[^/]*+\z", "").alias("folder")
    failed_folders = _get_failed_files(manifest).select(folder)
    excluded_files, loaded_files = split_by_keys(
        manifest.select("*", folder), failed_folders
    )
    manifest = _mark_not_loaded(excluded_files).unionByName(loaded_files).drop("folder")
    return split_by_keys(records.select("*", folder), failed_folders)[1], manifest


def _mark_not_loaded(manifest: DataFrame) -> DataFrame:
    status = F.expr("IF(reason IS NULL, 'withheld', status)")
    return manifest.withColumns(
        {"status": status, "loaded_rows": F.lit(0).cast("long")}
    )


def _get_failed_files(manifest: DataFrame) -> DataFrame:
    return manifest.filter("reason IS NOT NULL")


def _publish_manifest(
    manifest: DataFrame, table: str, options: LoadOptions
) -> DataFrame:
    if options.manifest_table:
        replace_table(
            manifest,
            options.manifest_table,
            f"The files of the latest load into {table}",
        )
    return manifest


def _format_failures(failed_files: DataFrame) -> str:
    return "; ".join(
        f"{row.file_path} ({row.reason})"
        for row in failed_files.take(_MAX_FAILURES_IN_MESSAGE)
    )
