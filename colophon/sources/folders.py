"""Read and write folders of gzip JSON Lines, either flat or split into arbitrarily named subfolders."""

import logging
import re
from collections.abc import Callable, Collection
from datetime import date
from hashlib import sha256

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from colophon.sources import files
from colophon.sources.file_sets import FileSet
from colophon.sources.publishing import staged_output
from colophon.sources.tables import replace_table
from colophon.sources.text_files import TextScan
from colophon.sources.workspace import store_as_table

log = logging.getLogger(__name__)

# The columns that identify a row's source file within a dump.
LOCATION_COLUMNS = ("folder", "updated_date", "file_name")
# Matches a date in a folder name, as in "updated_date=2024-07-30" or "batch 20240730".
_DATE_IN_NAME = r"(?<![0-9])[1-9][0-9]{3}(-?)[0-9]{2}\1[0-9]{2}(?![0-9])"


def parse_folder_date(folder: str) -> date | None:
    """Parse the date in a folder name, returning None if it is missing or invalid."""
    match = re.search(_DATE_IN_NAME, folder)
    try:
        return date.fromisoformat(match[0]) if match else None
    except ValueError:
        return None


class IndexDump:
    """A single-pass scan of all or selected subfolders of a dump. Files directly in the root are ignored as stale.

    ``lines`` holds the output of ``index_lines``. Transform and materialize it, then pass the result to ``settle``.
    """

    def __init__(
        self, spark: SparkSession, root: str, folders: Collection[str] | None = None
    ):
        self._root = root
        self._files = _list_dump_files(spark, root, folders)
        self._scan = TextScan(self._files)
        self.lines = index_lines(self._scan.lines, root)

    def listing(self) -> DataFrame:
        """Return the ``LOCATION_COLUMNS`` of every file."""
        return self._files.listing().select(
            _location_columns(self._files.spark, self._root)
        )

    def settle(self, materialized_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows from valid files and a DataFrame of the rejected files.

        Each rejected file has its ``LOCATION_COLUMNS``, ``reason`` and ``first_bad_line``.
        """
        valid_df = self._scan.settle(materialized_df, LOCATION_COLUMNS)
        return valid_df.drop("file_path"), self._scan.refused.drop("file_path")


def read_index_dump(
    spark: SparkSession,
    root: str,
    folders: Collection[str] | None = None,
    reduce_lines: Callable[[DataFrame], DataFrame] = lambda df: df,
    quarantine: str | None = None,
) -> DataFrame:
    """Read the lines of an ``IndexDump`` in one pass, skipping empty, corrupt and non-UTF-8 files.

    Skipped files are logged and, if ``quarantine`` is given, overwrite that table. The result is materialized in
    the shared folder. ``reduce_lines`` runs before that and can replace ``line_text`` with only the data needed.
    It must preserve the columns that identify the file, as well as ``file_fault``.
    """
    with files.bulk_scan_defaults(spark):
        dump = IndexDump(spark, root, folders)
        valid_df, rejected_df = dump.settle(store_as_table(reduce_lines(dump.lines))[0])
    if quarantine:
        replace_table(rejected_df, quarantine)
    if rejected_count := rejected_df.count():
        log.warning(
            "%d files of %s are left out, such as %s",
            rejected_count,
            root,
            rejected_df.first().asDict(),
        )
    return valid_df


def index_lines(lines_df: DataFrame, root: str) -> DataFrame:
    """Add line IDs and source file locations to a dump's ``TextScan.lines``.

    Returns ``line_id``, ``LOCATION_COLUMNS``, ``line_text``, ``file_path`` and ``file_fault``. The date is parsed
    from the folder name. ``line_id`` sorts by relative file path, then by position within the file.
    """
    path = files.relative_path(lines_df.sparkSession, root, F.col("file_path"))
    line_id = F.struct(path.alias("file"), "block", "line_no").alias("line_id")
    return lines_df.select(
        line_id,
        *_location_columns(lines_df.sparkSession, root),
        "line_text",
        "file_path",
        "file_fault",
    )


def read_json_lines(spark: SparkSession, folder: str, schema_ddl: str) -> DataFrame:
    """Read the output of ``write_json_lines`` or ``write_dated_folders`` using a DDL schema string."""
    with files.bulk_scan_defaults(spark):
        return files.load_literal_paths(
            spark.read.format("json").schema(schema_ddl).option("mode", "FAILFAST"),
            [folder],
        )


def read_named_folders(spark: SparkSession, root: str, schema_ddl: str) -> DataFrame:
    """Read the output of ``write_named_folders``, adding ``folder`` and ``updated_date`` columns."""
    with files.bulk_scan_defaults(spark):
        file_set = _list_dump_files(spark, root, None)
        df = file_set.scan(
            spark.read.format("json").schema(schema_ddl).option("mode", "FAILFAST")
        )
    return df.select(
        *_folder_and_date(files.relative_path(spark, root, file_set.file_path(df))), "*"
    )


def gzip_json_writer(df: DataFrame) -> DataFrameWriter:
    """Return a gzip UTF-8 JSON Lines writer for a new folder. Nulls are kept and non-ASCII text is not escaped."""
    return df.write.format("json").options(compression="gzip", ignoreNullFields=False)


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Overwrite a folder with gzip JSON Lines. An empty DataFrame produces one empty file."""
    with staged_output(df.sparkSession, folder) as staging_dir:
        gzip_json_writer(df).mode("append").save(staging_dir)


def write_dated_folders(df: DataFrame, root: str) -> None:
    """Replace all of ``root`` with one subfolder ``updated_date=YYYY-MM-DD`` of JSON Lines per date."""
    with staged_output(df.sparkSession, root) as staging_dir:
        gzip_json_writer(df).mode("append").partitionBy("updated_date").save(
            staging_dir
        )


def write_named_folders(
    df: DataFrame, root: str, folders: Collection[str], keep_empty: bool = True
) -> None:
    """Partition rows into new subfolders named exactly by their ``folder`` value, which must be in ``folders``."""
    spark = df.sparkSession
    staging_dir = f"{root}/.parts"
    # Spark escapes partition values in paths, so partition by a hash and rename the folders afterwards.
    gzip_json_writer(df.withColumn("folder", F.sha2("folder", 256))).partitionBy(
        "folder"
    ).save(staging_dir)
    written_partitions = set(files.list_subfolders(spark, staging_dir))
    for folder in folders:
        if (
            partition := f"folder={sha256(folder.encode()).hexdigest()}"
        ) in written_partitions:
            files.move_if_present(
                spark, f"{staging_dir}/{partition}", f"{root}/{folder}"
            )
        elif keep_empty:
            files.make_folder(spark, f"{root}/{folder}")
    files.remove_folder(spark, staging_dir)


def _list_dump_files(
    spark: SparkSession, root: str, folders: Collection[str] | None
) -> FileSet:
    names = files.list_subfolders(spark, root) if folders is None else folders
    return FileSet(spark, [f"{root}/{name}" for name in names])


def _location_columns(spark: SparkSession, root: str) -> list[Column]:
    path = files.relative_path(spark, root, F.col("file_path"))
    return [
        *_folder_and_date(path),
        F.substr(path, F.instr(path, "/") + 1).alias("file_name"),
    ]


def _folder_and_date(path: Column) -> tuple[Column, Column]:
    folder = F.substring_index(path, "/", 1)
    digits = F.replace(F.regexp_extract(folder, _DATE_IN_NAME, 0), F.lit("-"))
    iso_date = F.regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3")
    return folder.alias("folder"), iso_date.try_cast("date").alias("updated_date")
