"""File-level errors and helpers for discarding rows already read from rejected files.

A file is only known to be valid once it has been read in full, so readers emit rows incrementally and report any
error in the ``file_fault`` column of an extra row. A job reduces the rows to the data it needs, stages them, and
then filters out rows from rejected files. No file is read twice or has to fit in memory.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.operators.joins import split_by_keys
from colophon.sources.workspace import materialize_with

EMPTY = "empty file"
DAMAGED = "damaged file"
NOT_UTF8 = "text is not UTF-8"

FILE_FAULT_TYPE = pa.struct({"reason": pa.string(), "first_bad_line": pa.int64()})


class CorruptFileError(Exception):
    """Raised in a task when a file's contents are invalid, as opposed to a storage I/O failure."""

    def __init__(self, reason: str, first_bad_line: int | None = None):
        super().__init__(reason)
        self.fault = {"reason": reason, "first_bad_line": first_bad_line}


def file_fault(reason: str) -> Column:
    """Build a ``file_fault`` struct with a null ``first_bad_line``."""
    return F.struct(
        F.lit(reason).alias("reason"), F.lit(None).cast("long").alias("first_bad_line")
    )


def get_rejected_files(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the ``file_path``, ``group_cols``, ``reason`` and ``first_bad_line`` of each rejected file."""
    errors_by_file = df.filter("file_fault IS NOT NULL").groupBy(
        "file_path", *group_cols
    )
    return errors_by_file.agg(F.min("file_fault").alias("first")).select(
        "file_path", *group_cols, "first.*"
    )


def split_rejected_files(
    df: DataFrame, group_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split staged rows with ``file_path`` and ``file_fault`` into (rows from valid files, rejected files)."""
    rejected_df, rejected_count = materialize_with(
        get_rejected_files(df, group_cols), F.count("*")
    )
    if not rejected_count:
        return df.drop("file_fault"), rejected_df.limit(0)
    return (
        split_by_keys(df.drop("file_fault"), rejected_df.select("file_path"))[1],
        rejected_df,
    )
