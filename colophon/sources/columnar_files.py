"""Read Parquet, ORC and Avro files, isolating decoding errors to the affected file.

Each file's footer provides its schema and row count. Spark's built-in readers then decode the files, skipping to
the next file on error. That alone would keep the leading rows of a corrupt file, so staged row counts are
reconciled against the footers and any file with missing rows is rejected entirely. To distinguish corruption from
a transient storage failure, the file is reread and must fail the row count check again.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial, reduce
from hashlib import sha256

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from colophon.errors import TransientStorageError
from colophon.functions.expressions import evaluate_once
from colophon.operators.joins import split_by_keys
from colophon.session import derived_session
from colophon.sources.file_faults import DAMAGED, EMPTY, CorruptFileError
from colophon.sources.file_sets import FileSet
from colophon.sources.footers import Footer
from colophon.sources.landing import can_open, open_file

UNSUPPORTED = "unconvertible column type"

_READ_OPTIONS = {
    "ignoreCorruptFiles": True,
    "parquet.page.verify-checksum.enabled": True,
}
# The vectorized reader decodes dictionary entries lazily, so a corrupt entry would fail the whole job.
_NON_VECTORIZED_SETTINGS = {"spark.sql.parquet.enableVectorizedReader": "false"}
# Patterns matching schema errors from Spark and the file format libraries, keyed by rejection reason.
_SCHEMA_ERRORS = {
    UNSUPPORTED: r"PARQUET_TYPE_|IncompatibleSchemaException|COLUMN_ALREADY_EXISTS",
    DAMAGED: r"UNABLE_TO_INFER_SCHEMA|CANNOT_READ_FILE_FOOTER|org\.apache\.avro\.\w+Exception|No Avro files found",
}
_FOOTER_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "schema": pa.binary(),
        "rows": pa.int64(),
        "reason": pa.string(),
    }
)


class ColumnarScan:
    """A single-pass scan of a file set using a Spark data source.

    ``parts`` holds one DataFrame per distinct file schema, with a ``file_path`` column and a ``raw`` struct.
    Callers must produce exactly one output row per input row, then pass the union of the results to ``settle``.
    """

    def __init__(
        self,
        file_set: FileSet,
        source: str,
        read_footer: Callable[[pa.NativeFile], Footer],
    ):
        self._files = file_set
        self._source = source
        self.parts = []
        self._reading = (
            derived_session(file_set.spark, _NON_VECTORIZED_SETTINGS)
            if source == "parquet"
            else file_set.spark
        )
        # Collects only one small row per file already listed on the driver.
        self._footers = _footers(file_set, read_footer).toArrow()
        unreadable_files = self._footers.select(["file_path", "reason"]).drop_null()
        self._reasons = {
            file["file_path"]: file["reason"] for file in unreadable_files.to_pylist()
        }
        for uris in _group_paths_by_schema(self._footers):
            self._add_part(uris)

    @property
    def refused(self) -> DataFrame:
        """The ``file_path`` and ``reason`` of each rejected file. Complete only after ``settle`` has run."""
        columns = [
            pa.array(list(values), pa.string())
            for values in (self._reasons, self._reasons.values())
        ]
        return self._files.spark.createDataFrame(
            pa.table(columns, ["file_path", "reason"])
        )

    def settle(self, df: DataFrame, staging_dir: str) -> DataFrame:
        """Write ``df`` to the new directory ``staging_dir`` and return only the rows from fully decoded files."""
        df.write.parquet(staging_dir)
        staged_df = self._files.spark.read.schema(df.schema).parquet(staging_dir)
        valid_footers = self._footers.drop_columns("reason").drop_null()
        valid_footers = valid_footers.filter(
            [uri not in self._reasons for uri in valid_footers["file_path"].to_pylist()]
        )
        counts_df = (
            self._files.spark.createDataFrame(valid_footers)
            .join(_counts(staged_df), "file_path", "left")
            .fillna(0)
        )
        if mismatched_files := counts_df.where("decoded != rows").toArrow():
            self._confirm_damage(mismatched_files)
            self._reasons |= dict.fromkeys(
                mismatched_files["file_path"].to_pylist(), DAMAGED
            )
            return split_by_keys(staged_df, self.refused.select("file_path"))[1]
        return staged_df

    def _add_part(self, uris: list[str]) -> None:
        """Add a scan to ``parts``. Spark infers the schema from one file; if it is corrupt, bisect to find it."""
        try:
            self.parts.append(self._read(uris))
        except (PySparkException, Py4JJavaError) as error:
            if (reason := _classify_schema_error(error)) == DAMAGED and len(uris) > 1:
                self._add_part(uris[: len(uris) // 2])
                self._add_part(uris[len(uris) // 2 :])
            else:
                self._reasons |= dict.fromkeys(uris, reason)

    def _confirm_damage(self, mismatched_files: pa.Table) -> None:
        # Always true, but forces Spark to decode every column.
        is_decoded = F.length(F.col("raw").cast("string")) >= 0
        part_dfs = (
            self._read(uris).where(is_decoded).select("file_path")
            for uris in _group_paths_by_schema(mismatched_files)
        )
        retry_counts = dict(_counts(reduce(DataFrame.union, part_dfs)).collect())
        for file in mismatched_files.to_pylist():
            if retry_counts.get(file["file_path"], 0) == file["rows"]:
                raise TransientStorageError(
                    f"Rows of {file['file_path']} were lost, though the file is sound"
                )

    def _read(self, uris: list[str]) -> DataFrame:
        scan_df = self._files.scan(
            self._reading.read.format(self._source).options(**_READ_OPTIONS), uris
        )
        # ``evaluate_once`` blocks column pruning, so corruption is detected even in columns the load will drop.
        return scan_df.select(
            self._files.file_path(scan_df), F.struct("*").alias("raw")
        ).withColumn("raw", evaluate_once("raw"))


def _classify_schema_error(error: Exception) -> str:
    """Return the rejection reason for a schema inference error. Re-raise unrecognized errors."""
    for reason, pattern in _SCHEMA_ERRORS.items():
        if re.search(pattern, str(error)):
            return reason
    raise error


def _group_paths_by_schema(footers: pa.Table) -> list[list[str]]:
    groups = (
        footers.select(["file_path", "schema"])
        .drop_null()
        .group_by("schema")
        .aggregate([("file_path", "list")])
    )
    return groups.sort_by("schema")["file_path_list"].to_pylist()


def _counts(df: DataFrame) -> DataFrame:
    return df.groupBy("file_path").agg(F.count("*").alias("decoded"))


def _footers(
    file_set: FileSet, read_footer: Callable[[pa.NativeFile], Footer]
) -> DataFrame:
    """Read footers on the executors, falling back to whole files if only Spark can access the file system."""
    files_df = (
        file_set.listing()
        if all(map(can_open, file_set.uris[:1]))
        else file_set.contents()
    )
    return files_df.mapInArrow(
        partial(_read_footers, read_footer), from_arrow_schema(_FOOTER_SCHEMA)
    )


def _read_footers(
    read_footer: Callable[[pa.NativeFile], Footer], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def read_metadata(file_path: str, content: bytes | None = None) -> dict:
        with (
            open_file(file_path) if content is None else pa.BufferReader(content)
        ) as file:
            try:
                footer = read_footer(file)
            except CorruptFileError:
                return {
                    "file_path": file_path,
                    "reason": DAMAGED if file.size() else EMPTY,
                }
        return {
            "file_path": file_path,
            "schema": sha256(footer.schema).digest(),
            "rows": footer.rows,
        }

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [read_metadata(**row) for row in batch.to_pylist()], _FOOTER_SCHEMA
        )
