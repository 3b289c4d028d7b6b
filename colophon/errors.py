"""Exceptions raised when a job rejects its input. The target is always left unchanged."""

from pyspark.sql import DataFrame


class ColophonError(Exception):
    """Base class of this package's errors."""


class SnapshotNotFound(ColophonError):
    """The requested monthly snapshot has not landed."""


class RejectedInput(ColophonError):
    """A job in strict mode found input that it would otherwise have quarantined."""


class TableNotEmpty(ColophonError):
    """A WRITE_EMPTY load found rows in its target."""


class UnsafeOutputFolder(ColophonError):
    """Overwriting the output folder would delete something other than previous output."""


class FormatUnavailable(ColophonError):
    """This Spark installation cannot read the requested file format."""


class TransientStorageError(ColophonError):
    """A file could not be fully read for reasons unrelated to its content. Retrying the job may succeed."""


class LoadFailed(ColophonError):
    """An all-or-nothing load found invalid files. ``failed_files`` lists them with their failure reasons."""

    def __init__(self, message: str, input_files: int, failed_files: DataFrame):
        super().__init__(message)
        self.input_files = input_files
        self.failed_files = failed_files
