"""Read and validate plain or gzip UTF-8 text files in a single pass.

Spark's built-in gzip reader either fails the whole job on a corrupt file, or silently keeps its first lines and treats
transient read errors as corruption too. Here Spark passes the file's raw bytes to a task in small chunks, and the task
decompresses them. Corruption is thus reported per file, while a read error still fails the task, which Spark retries.
Files of any size use this code path, through Spark's own file systems. Plain files are read and validated natively,
split across tasks.
"""

import codecs
import gzip
import io
import zlib
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from colophon.sources.file_faults import (
    DAMAGED,
    EMPTY,
    FILE_FAULT_TYPE,
    NOT_UTF8,
    CorruptFileError,
    file_fault,
    split_rejected_files,
)
from colophon.sources.file_sets import FileSet

# Any byte pair occurs about every 64 KB in compressed data. This one also occurs in JSON or quoted CSV that gzip
# stores uncompressed.
_CUT = b'",'
_NO_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"
# Approximate decompressed size of each output batch. A single line or whole file may exceed it.
BATCH_BYTES = 1 << 20

_LINES = pa.schema(
    {
        "file_path": pa.string(),
        "block": pa.int64(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
        "file_fault": FILE_FAULT_TYPE,
    }
)
_TEXTS = pa.schema(
    {"file_path": pa.string(), "file_text": pa.string(), "file_fault": FILE_FAULT_TYPE}
)
_Batches = Iterator[pa.RecordBatch]


class TextScan:
    """A single-pass scan over the lines of a file set.

    ``lines`` holds each line's ``file_path``, ``block``, ``line_no`` (zero-based within the block) and ``line_text``,
    plus rows with null text that report a ``file_fault``. Transform and materialize it, then pass the result to ``settle``.
    """

    def __init__(self, files: FileSet):
        self._files, line_dfs = files, []
        self.refused: DataFrame | None = None
        gzip_count = sum(uri.endswith(".gz") for uri in files.uris)
        if gzip_count:
            scan_df = files.scan(
                files.spark.read.format("text").options(
                    **gzip_chunk_options(files.spark)
                )
            )
            line_dfs.append(read_gzip_lines(scan_df, files.file_path(scan_df)))
        if gzip_count < len(files) or not gzip_count:
            scan_df = files.scan(files.spark.read.format("text"))
            line_dfs.append(read_plain_lines(scan_df, files.file_path(scan_df)))
        if files.empty_files is not None:
            line_dfs.append(
                files.empty_files.withColumn("file_fault", file_fault(EMPTY))
            )
        self.lines = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            line_dfs,
        )

    def settle(
        self, materialized_df: DataFrame, place: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows from valid files, and set ``refused`` to the ``get_rejected_files`` result for the rest."""
        valid_df, self.refused = split_rejected_files(materialized_df, place)
        missing_line_no_df = self.refused.where(
            (F.col("reason") == NOT_UTF8) & F.isnull("first_bad_line")
        )
        if (
            uris := missing_line_no_df.select("file_path")
            .toArrow()["file_path"]
            .to_pylist()
        ):
            joined_df = self.refused.join(
                self._first_bad_lines(uris), "file_path", "left"
            )
            self.refused = joined_df.withColumn(
                "first_bad_line", F.coalesce("first_bad_line", "found")
            ).drop("found")
        return valid_df

    def _first_bad_lines(self, uris: list[str]) -> DataFrame:
        """Rescan rejected plain files to find the first invalid line number of each.

        The rescan is needed because a task reading one split does not know how many lines precede it.
        """
        scan_df = self._files.scan(
            self._files.spark.read.format("text").option("lineSep", "\n"), uris
        )
        by_block = read_plain_lines(scan_df, self._files.file_path(scan_df)).groupBy(
            "file_path", "block"
        )
        first_bad_line = F.min(F.when(F.isnotnull("file_fault"), F.col("line_no") + 1))
        blocks_df = by_block.agg(
            F.count("*").alias("lines"), first_bad_line.alias("first_bad")
        )
        line_offset = F.sum("lines").over(
            Window.partitionBy("file_path").orderBy("block")
        ) - F.col("lines")
        numbered_df = blocks_df.withColumn("found", line_offset + F.col("first_bad"))
        return numbered_df.groupBy("file_path").agg(F.min("found").alias("found"))


def read_plain_lines(scan_df: DataFrame, file_path: Column) -> DataFrame:
    """Return ``TextScan.lines`` for the plain files in a text scan. Line numbers are only computed if used."""
    block = F.col("_metadata.file_block_start")
    is_valid_utf8 = F.is_valid_utf8("value")
    # A single task reads each block sequentially, so it can number the lines.
    line_no = F.arrow_udf(_row_numbers_within_runs, "long").asNondeterministic()(
        F.xxhash64("_metadata.file_path", block)
    )
    columns = (
        file_path,
        block,
        line_no,
        F.when(is_valid_utf8, F.col("value")),
        F.when(~is_valid_utf8, file_fault(NOT_UTF8)),
    )
    return scan_df.where(~_is_gzipped()).select(*columns).toDF(*_LINES.names)


def gzip_chunk_options(spark: SparkSession) -> dict[str, str]:
    """Return text reader options that leave gzip files compressed and split them into chunks instead of lines."""
    # The name of this config key varies between Hadoop builds.
    extension_key = getattr(spark._jvm, _NO_CODEC).OPT_EXTENSION
    return {
        "io.compression.codecs": _NO_CODEC,
        extension_key: ".gz",
        "lineSep": _CUT.decode(),
    }


def read_gzip_lines(scan_df: DataFrame, file_path: Column) -> DataFrame:
    """Return ``TextScan.lines`` for the gzip files in a text scan configured with ``gzip_chunk_options``."""
    chunks_df = scan_df.where(_is_gzipped()).select(
        file_path, "_metadata.file_size", F.col("value").cast("binary")
    )
    return chunks_df.mapInArrow(_decompress_lines, from_arrow_schema(_LINES))


def decode_whole_files(files_df: DataFrame) -> DataFrame:
    """Map each ``file_path`` and ``content`` to its decompressed ``file_text``, or to a ``file_fault`` if invalid."""
    return files_df.select("file_path", "content").mapInArrow(
        _decompress_files, from_arrow_schema(_TEXTS)
    )


def decompress_and_validate(file_path: str, content: bytes) -> bytes:
    """Return a file's bytes, decompressed if its name ends in ``.gz``.

    Raises ``CorruptFileError`` if the file is empty, corrupt or not valid UTF-8.
    """
    if not content:
        raise CorruptFileError(EMPTY)
    stream = io.BytesIO(content)
    return b"".join(
        _read_validated_blocks(
            gzip.GzipFile(fileobj=stream) if file_path.endswith(".gz") else stream
        )
    )


class _ChunkedFileReader(io.RawIOBase):
    """A stream that lazily reassembles a file of known size from chunks split on the ``_CUT`` delimiter."""

    def __init__(self, chunks: Iterator[pa.BinaryScalar], size: int):
        self._pieces = chunks
        self._left = size
        self._piece = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._piece.readinto(buffer):
            return bytes_read
        chunk = next(self._pieces, None)
        data = b"" if chunk is None else (chunk.as_py() + _CUT)[: self._left]
        self._piece, self._left = io.BytesIO(data), self._left - len(data)
        return self._piece.readinto(buffer)


def _decompress_lines(batches: _Batches) -> _Batches:
    rows = (
        row
        for batch in batches
        for row in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2])
    )
    for (file_path, size), chunks in groupby(rows, itemgetter(0, 1)):
        stream = gzip.GzipFile(
            fileobj=io.BufferedReader(
                _ChunkedFileReader(map(itemgetter(2), chunks), size)
            )
        )
        line_offset = 0
        try:
            for block in _read_validated_blocks(stream):
                # Match the plain text reader: a carriage return also ends a line, and a leading BOM is stripped.
                lines = (
                    block if line_offset else block.removeprefix(codecs.BOM_UTF8)
                ).splitlines()
                count, texts = len(lines), pa.array(lines, pa.binary()).view(
                    pa.string()
                )
                location_columns = (
                    pa.repeat(file_path, count),
                    np.zeros(count, np.int64),
                    np.arange(line_offset, line_offset + count),
                )
                yield pa.record_batch(
                    [*location_columns, texts, pa.nulls(count, FILE_FAULT_TYPE)], _LINES
                )
                line_offset += count
        except CorruptFileError as error:
            yield pa.RecordBatch.from_pylist(
                [{"file_path": file_path, "file_fault": error.fault}], _LINES
            )


def _decompress_files(batches: _Batches) -> _Batches:
    rows, buffered_size = [], 0
    for batch in batches:
        for file_path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            try:
                row = {
                    "file_path": file_path,
                    "file_text": decompress_and_validate(file_path, content.as_py()),
                }
            except CorruptFileError as error:
                row = {"file_path": file_path, "file_fault": error.fault}
            row_size = len(file_path) + len(row.get("file_text", b""))
            if rows and buffered_size + row_size > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _TEXTS)
                rows, buffered_size = [], 0
            rows.append(row)
            buffered_size += row_size
    yield pa.RecordBatch.from_pylist(rows, _TEXTS)


def _read_validated_blocks(stream: BinaryIO) -> Iterator[bytes]:
    """Yield a stream's bytes in blocks of whole lines, raising ``CorruptFileError`` at the first invalid block."""
    newline_count = 0
    try:
        while block := stream.read(BATCH_BYTES) + stream.readline():
            try:
                block.decode()
            except UnicodeDecodeError as error:
                # Drain the stream: gzip corruption can also cause invalid UTF-8, but only the trailing checksum reveals it.
                while stream.read(BATCH_BYTES):
                    pass
                raise CorruptFileError(
                    NOT_UTF8, newline_count + block.count(b"\n", 0, error.start) + 1
                ) from error
            newline_count += block.count(b"\n")
            yield block
    except (gzip.BadGzipFile, EOFError, zlib.error) as error:
        raise CorruptFileError(DAMAGED) from error


def _row_numbers_within_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    last_key, last_run_length = None, 0
    for batch in batches:
        keys = batch.to_numpy()
        indices = np.arange(len(batch))
        first_run_start = -last_run_length if keys[0] == last_key else 0
        row_numbers = indices - np.maximum.accumulate(
            np.where(np.diff(keys, prepend=keys[0]), indices, first_run_start)
        )
        last_key = keys[-1]
        last_run_length = row_numbers[-1] + 1
        yield pa.array(row_numbers)


def _is_gzipped() -> Column:
    return F.col("_metadata.file_name").endswith(".gz")
