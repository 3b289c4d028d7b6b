"""Read landed registry snapshots, stored as gzip JSON shards in ``<root>/YYYY/MM/`` folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.errors import SnapshotNotFound
from colophon.sources.file_sets import FileSet, has_data_files
from colophon.sources.files import escape_glob, exists, matches, relative_path
from colophon.sources.text_files import decode_whole_files

ALL_SNAPSHOTS = "[0-9][0-9][0-9][0-9]/{0[1-9],1[0-2]}"


def select_snapshot(
    spark: SparkSession, root: str, year: int | None = None, month: int | None = None
) -> str | None:
    """Return the ``YYYY/MM`` of the requested snapshot (default: the latest), or None if none has landed yet.

    Raises ``SnapshotNotFound`` if the requested month has no data files, or if ``root`` does not exist.
    """
    if (year is None) != (month is None):
        raise ValueError("Give both year and month, or neither")
    if not exists(spark, root):
        raise SnapshotNotFound(f"The snapshot folder {root} does not exist")
    snapshot_pattern = ALL_SNAPSHOTS if year is None else f"{year:04d}/{month:02d}"
    for folder in reversed(matches(spark, f"{escape_glob(root)}/{snapshot_pattern}")):
        if has_data_files(spark, folder):
            return folder[-len("YYYY/MM") :]
    if year is not None:
        raise SnapshotNotFound(f"Snapshot {snapshot_pattern} has not landed in {root}")
    return None


class SnapshotFiles:
    """The files of one snapshot or ``ALL_SNAPSHOTS``; empty if ``snapshot`` is None. No other folder is listed or read."""

    def __init__(self, spark: SparkSession, root: str, snapshot: str | None):
        self._files = FileSet(
            spark, matches(spark, f"{escape_glob(root)}/{snapshot}") if snapshot else []
        )
        self._file_path = relative_path(spark, root, F.col("file_path"))

    def contents(self) -> DataFrame:
        """Return each file's ``file_path``, relative to the root, and its raw ``content``."""
        return self._files.contents().withColumn("file_path", self._file_path)

    def shards(self) -> DataFrame:
        """Return each file's ``file_path`` and ``file_text``, or a ``file_fault`` if it is empty, corrupt or not UTF-8."""
        return decode_whole_files(self.contents())
