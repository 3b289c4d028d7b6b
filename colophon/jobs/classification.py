"""Jobs that classify the index dump's journal articles as research or editorial.

A ``model`` is a ``Model``, a fitted Spark ML classifier or any object with ``predict_proba``. Each job
decompresses, validates and parses the dump in one pass. Malformed lines are quarantined, as are empty, corrupt
or non-UTF-8 files, which produce no labels. The quarantine is stored alongside the output folder.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colophon.analytics.validation import get_line_outcomes, count_outcomes
from colophon.functions.text import DOI_RESOLVER
from colophon.jobs.quarantine import raise_if_rejected
from colophon.models.adapters import SuppliedModel
from colophon.operators.classify import (
    classify,
    current_inputs,
    get_malformed_lines,
    build_model_inputs,
    get_rejected_input,
)
from colophon.operators.conform import enforce_schema, conform
from colophon.schemas import document_types_schema
from colophon.sources.files import (
    list_children,
    load_literal_paths,
    make_folder,
    bulk_scan_defaults,
    list_subfolders,
)
from colophon.sources.folders import (
    LOCATION_COLUMNS,
    IndexDump,
    parse_folder_date,
    read_named_folders,
    write_named_folders,
)
from colophon.sources.landing import write_line_files
from colophon.sources.publishing import (
    LEDGER_FOLDER,
    QUARANTINE_FOLDER,
    check_output_folder,
    get_metadata_folder,
    staged_output,
)
from colophon.sources.tables import (
    ensure_view,
    quarantine_table_name,
    recover_table,
    replace_table,
    sibling_table_name,
)
from colophon.sources.workspace import cached, materialize

# The description of the classification table.
TABLE_DESCRIPTION = "Document Type Classification"

_LABEL_COLUMNS = ("work_id", "doi", "is_research", "proba")
_OUTPUT = (
    "work_id string, doi string, is_research boolean, proba double, model_name string"
)
_REJECTED = "file_name string, line_text string, reason string, first_bad_line bigint"
# Appended to the full input file name to form the label file name.
_LABEL_FILE_SUFFIX = "l.gz"
_LEDGER_COLUMNS = (
    "folder string, updated_date date, finished_in_run int, input_lines bigint"
)


@dataclass(frozen=True)
class ClassifyOptions:
    """``resolver`` is stripped from DOIs. In ``strict`` mode a malformed line or a refused file fails the
    run, before its folder is written. A ``model_name`` is recorded on every line of folder output,
    and with ``name_files`` so is the ``file_name`` that the line comes from.
    """

    resolver: str = DOI_RESOLVER
    strict: bool = False
    model_name: str | None = None
    name_files: bool = False


@dataclass(frozen=True)
class _ParsedDump:
    """Model ``inputs`` from valid files, ``rejected`` lines and files, and a listing of all ``files``."""

    inputs: DataFrame
    rejected: DataFrame
    files: DataFrame


def classify_snapshot(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    model: SuppliedModel,
    options: ClassifyOptions = ClassifyOptions(),
) -> None:
    """Classify every eligible line in the dump's subfolders and write gzip JSON Lines to folders of the same names.

    A successful run overwrites all previous output; a failed run leaves it unchanged. Lines are
    classified independently, so they are not shuffled.
    """
    folders = _list_input_folders(spark, input_folder, output_folder)
    with (
        _parse_dump(spark, input_folder, options, folders) as dump,
        _stage_output(dump, output_folder, folders) as staging,
    ):
        write_named_folders(
            _predict_folder_labels(dump, model, options), staging, folders
        )


def classify_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    model: SuppliedModel,
    options: ClassifyOptions = ClassifyOptions(),
) -> None:
    """Like ``classify_snapshot``, but write one label file per input file to preserve lineage.

    ``a.jsonl.gz`` produces ``a.jsonl.gzl.gz``, with labels in input line order. A rejected file, or one with no
    eligible lines, produces an empty label file. Only the labels are shuffled.
    """
    folders = _list_input_folders(spark, input_folder, output_folder)
    file_path = F.concat(
        "folder", F.lit("/"), "file_name", F.lit(_LABEL_FILE_SUFFIX)
    ).alias("file_path")
    location_columns = ("folder", "file_name", "line_id")
    with (
        _parse_dump(spark, input_folder, options, folders, numbered=True) as dump,
        _stage_output(dump, output_folder, folders) as staging,
    ):
        labels = _predict_labels(dump, model, options, *location_columns)
        line_text = F.to_json(
            F.struct(*labels.columns[len(location_columns) :]),
            {"ignoreNullFields": "false"},
        )
        line_id = F.struct("line_id.block", "line_id.line_no")
        lines = labels.select(
            file_path, line_id.alias("line_id"), line_text.alias("line_text")
        )
        write_line_files(
            lines.unionByName(dump.files.select(file_path), allowMissingColumns=True),
            staging,
        )
        for folder in folders:
            make_folder(spark, f"{staging}/{folder}")


def resume_classification(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    model: SuppliedModel,
    options: ClassifyOptions = ClassifyOptions(),
    until: date = date.max,
    folders_per_step: int = 64,
) -> list[str]:
    """Classify folders not completed by a previous run, skipping any dated after ``until``, and return their names.

    Progress is checkpointed after each batch of folders is written, so an interrupted run loses at
    most one batch, whose output the next run overwrites. Completed folders are not modified.
    """
    all_folders = _list_input_folders(spark, input_folder, output_folder)
    make_folder(spark, output_folder)
    ledger = read_finished_folders(spark, output_folder)
    finished, last_run = ledger.agg(
        F.collect_set("folder"), F.max("finished_in_run")
    ).first()
    pending = sorted(
        {name for name in all_folders if (parse_folder_date(name) or date.min) <= until}
        - set(finished)
    )

    for start in range(0, len(pending), folders_per_step):
        folders = pending[start : start + folders_per_step]
        with _parse_dump(spark, input_folder, options, folders) as dump:
            _replace_folders(dump, output_folder, folders, model, options)
            _record_finished(dump.inputs, output_folder, folders, (last_run or 0) + 1)
    return pending


def reclassify_folders(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    model: SuppliedModel,
    first: date,
    last: date,
    options: ClassifyOptions = ClassifyOptions(),
) -> list[str]:
    """Overwrite the output only for folders dated ``first`` to ``last`` inclusive, and return their names."""
    all_folders = _list_input_folders(spark, input_folder, output_folder)
    folders = [
        name
        for name in all_folders
        if (folder_date := parse_folder_date(name)) and first <= folder_date <= last
    ]
    if folders:
        with _parse_dump(spark, input_folder, options, folders) as dump:
            _replace_folders(dump, output_folder, folders, model, options)
    return folders


def validate_index_dump(lines: DataFrame, quarantine: str) -> DataFrame:
    """Count each folder's lines by validation outcome.

    Overwrites the ``quarantine`` table with the malformed lines.
    """
    outcomes = materialize(get_line_outcomes(lines))
    replace_table(get_malformed_lines(outcomes), quarantine)
    return count_outcomes(outcomes)


def read_classifications(
    spark: SparkSession, output_folder: str, name_files: bool = False
) -> DataFrame:
    """Read the labels written by the folder jobs, with their ``folder`` and its ``updated_date``."""
    return read_named_folders(
        spark, output_folder, f"file_name string, {_OUTPUT}" if name_files else _OUTPUT
    )


def read_label_files(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the labels written by ``classify_files``, with their ``folder``, ``output_name`` and 1-based ``row_no``.

    A file with no labels yields one row with ``row_no`` 0 and null label columns. A corrupt file raises an error.
    """
    with bulk_scan_defaults(spark):
        output = IndexDump(spark, output_folder)
    file_error = F.raise_error(F.concat_ws(": ", "file_path", "file_fault.reason"))
    text = F.when(F.isnull("file_fault"), F.col("line_text")).otherwise(file_error)
    lines = output.lines.withColumn(
        "label", F.from_json(text, _OUTPUT, {"mode": "FAILFAST"})
    )
    labels = lines.selectExpr(
        "folder", "file_name", "line_id.line_no + 1 AS row_no", "label.*"
    )
    empty_files = output.listing().join(
        labels.filter("row_no = 1"), ["folder", "file_name"], "left_anti"
    )
    rows = labels.unionByName(
        empty_files.selectExpr("folder", "file_name", "0L AS row_no"),
        allowMissingColumns=True,
    )
    return rows.withColumnRenamed("file_name", "output_name")


def read_quarantine(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the input rejected by the folder jobs, with its ``folder``, ``updated_date``, ``file_name`` and ``reason``.

    ``line_text`` is set for malformed lines and ``first_bad_line`` for non-UTF-8 files.
    """
    return read_named_folders(
        spark,
        f"{get_metadata_folder(spark, output_folder)}/{QUARANTINE_FOLDER}",
        _REJECTED,
    )


def read_finished_folders(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the checkpoint ledger of ``resume_classification``, with one row per completed folder."""
    ledger_files = list_children(
        spark, f"{get_metadata_folder(spark, output_folder)}/{LEDGER_FOLDER}", "part-*"
    )
    return load_literal_paths(
        spark.read.format("parquet").schema(_LEDGER_COLUMNS), ledger_files
    )


def refresh_document_types_table(
    spark: SparkSession,
    input_folder: str,
    model: SuppliedModel,
    table: str,
    schema: StructType | None = None,
    options: ClassifyOptions = ClassifyOptions(),
) -> DataFrame:
    """Overwrite the classification table with one label per eligible line, and return the table.

    Rejected input goes to the quarantine table. The previous table stays readable after a failed or interrupted run.
    """
    schema = schema or document_types_schema()
    with _parse_dump(spark, input_folder, options) as dump:
        replace_table(dump.rejected, quarantine_table_name(table))
        labels = enforce_schema(
            conform(_predict_labels(dump, model, options, *LOCATION_COLUMNS), schema),
            schema,
        )
        return replace_table(labels, table, TABLE_DESCRIPTION)


def merge_classifications(
    new_lines: DataFrame, model: SuppliedModel, table: str, resolver: str = DOI_RESOLVER
) -> DataFrame:
    """Merge lines from new folders into a table with one label per work, and return the table.

    The latest incoming version of each work is upserted; if it is ineligible, the existing row
    is deleted. Only the new lines are parsed and scored. ``merge_action`` is
    'kept', 'updated' or 'inserted'. The merge is idempotent.

    ``<table>_versions`` stores the latest version of every work. Ineligible versions act as tombstones, so an
    older folder cannot restore a deleted work. ``table`` is a view of the eligible rows.
    """
    spark = new_lines.sparkSession
    versions_table = sibling_table_name(table, "_versions")
    recover_table(spark, versions_table)
    latest = classify(
        current_inputs(build_model_inputs(new_lines, resolver=resolver)), model
    )
    columns = ("updated_date", "line_id", "doi", "is_research", "proba", "eligible")
    merged = latest.selectExpr("work_id", *columns, "'inserted' AS merge_action")
    if spark.catalog.tableExists(versions_table):
        existing = spark.table(versions_table).select(
            "work_id", "merge_action", F.struct(*columns).alias("old")
        )
        joined = existing.join(
            latest.select("work_id", F.struct(*columns).alias("new")), "work_id", "full"
        )
        action_sql = """CASE
            WHEN new IS NULL THEN 'kept'
            WHEN old IS NULL THEN 'inserted'
            WHEN (new.updated_date, new.line_id) < (old.updated_date, old.line_id) THEN 'kept'
            WHEN (new.updated_date, new.line_id) = (old.updated_date, old.line_id) THEN merge_action
            ELSE IF(old.eligible, 'updated', 'inserted') END"""
        merged = (
            joined.withColumn("merge_action", F.expr(action_sql))
            .withColumn("label", F.expr("IF(merge_action = 'kept', old, new)"))
            .select("work_id", "label.*", "merge_action")
        )
    replace_table(merged, versions_table)
    ensure_view(
        spark,
        table,
        f"SELECT * EXCEPT (eligible) FROM {versions_table} WHERE eligible",
        TABLE_DESCRIPTION,
    )
    return spark.table(table)


def _list_input_folders(
    spark: SparkSession, dump: str, output_folder: str
) -> list[str]:
    check_output_folder(spark, output_folder, dump)
    return list_subfolders(spark, dump)


@contextmanager
def _parse_dump(
    spark: SparkSession,
    root: str,
    options: ClassifyOptions,
    folders: Collection[str] | None = None,
    numbered: bool = False,
) -> Iterator[_ParsedDump]:
    """Parse the dump once and cache the result for all outputs. The cache holds about 100 bytes per line."""
    with bulk_scan_defaults(spark):
        dump = IndexDump(spark, root, folders)
        lines = dump.lines if numbered else dump.lines.drop("line_id")
        with cached(
            build_model_inputs(lines, resolver=options.resolver)
        ) as cached_inputs:
            inputs, rejected_files = dump.settle(cached_inputs)
            rejected = get_rejected_input(inputs, rejected_files)
            if options.strict:
                raise_if_rejected(
                    rejected.drop("line_text"), "malformed lines and unreadable files"
                )
            yield _ParsedDump(inputs, rejected, dump.listing())


def _predict_labels(
    dump: _ParsedDump, model: SuppliedModel, options: ClassifyOptions, *place: str
) -> DataFrame:
    labels = classify(dump.inputs.filter("eligible"), model).select(
        *place, *_LABEL_COLUMNS
    )
    return (
        labels.withColumn("model_name", F.lit(options.model_name))
        if options.model_name
        else labels
    )


def _predict_folder_labels(
    dump: _ParsedDump, model: SuppliedModel, options: ClassifyOptions
) -> DataFrame:
    labels = _predict_labels(dump, model, options, "folder", "file_name")
    return labels if options.name_files else labels.drop("file_name")


@contextmanager
def _stage_output(
    dump: _ParsedDump, output_folder: str, folders: Collection[str], whole: bool = True
) -> Iterator[str]:
    """Yield a staging folder for labels, and publish them with their quarantine on success.

    Overwrites the entire output if ``whole`` is true, otherwise only ``folders``.
    """
    spark = dump.inputs.sparkSession
    label_paths, metadata_paths = (
        ([""], [""])
        if whole
        else (folders, [f"{QUARANTINE_FOLDER}/{folder}" for folder in folders])
    )
    # Commit the metadata first, so a stale ledger never refers to output that has been replaced.
    with (
        staged_output(spark, output_folder, label_paths) as staging,
        staged_output(
            spark, get_metadata_folder(spark, output_folder), metadata_paths
        ) as metadata_staging,
    ):
        yield staging
        write_named_folders(
            dump.rejected.drop("updated_date"),
            f"{metadata_staging}/{QUARANTINE_FOLDER}",
            folders,
            keep_empty=False,
        )


def _replace_folders(
    dump: _ParsedDump,
    output_folder: str,
    folders: Collection[str],
    model: SuppliedModel,
    options: ClassifyOptions,
) -> None:
    spark = dump.inputs.sparkSession
    make_folder(
        spark, f"{get_metadata_folder(spark, output_folder)}/{QUARANTINE_FOLDER}"
    )
    with _stage_output(dump, output_folder, folders, whole=False) as staging:
        write_named_folders(
            _predict_folder_labels(dump, model, options), staging, folders
        )


def _record_finished(
    inputs: DataFrame, output_folder: str, folders: list[str], run: int
) -> None:
    folder_dates = pa.table(
        {
            "folder": folders,
            "updated_date": pa.array(map(parse_folder_date, folders), pa.date32()),
        }
    )
    entries = inputs.sparkSession.createDataFrame(folder_dates).join(
        inputs.groupBy("folder").count(), "folder", "left"
    )
    entries = entries.selectExpr(
        "folder",
        "updated_date",
        f"{run} AS finished_in_run",
        "nvl(count, 0) AS input_lines",
    )
    entries.coalesce(1).write.mode("append").parquet(
        f"{get_metadata_folder(inputs.sparkSession, output_folder)}/{LEDGER_FOLDER}"
    )
