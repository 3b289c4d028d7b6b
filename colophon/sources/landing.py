"""Restore raw files that are archived as text in tables, so that the file-based jobs can read them.

Spark's writers generate their own file names, but these names encode the snapshot, provider and
compression. Each task therefore streams its rows directly into files with the archived names. File
writes are atomic, and task retries are idempotent.
"""

import gzip
import posixpath
import re
import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, nullcontext, suppress
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.sources.files import make_folder, qualified_uri
from colophon.sources.workspace import temporary_dir

_Batches = Iterator[pa.RecordBatch]


def land_shards(shards_df: DataFrame, root: str) -> None:
    """Write each ``file_text`` to its ``file_path`` under ``root``."""
    _execute_writes(
        _write_partition_files(
            shards_df.select("file_path", F.col("file_text").cast("binary")), root
        )
    )


def land_index_dump(
    lines_df: DataFrame, root: str, folder: Column | None = None
) -> None:
    """Write index lines as gzip files into their ``folder``, by default ``updated_date=``; null is the root.

    Each task writes its own part of an archived file, so there is no shuffle and no oversized file.
    """
    file_stem = F.regexp_replace("file_name", r"\.gz\z|/", "")
    file_path = F.concat_ws(
        "/",
        (
            F.concat(F.lit("updated_date="), F.col("updated_date").cast("string"))
            if folder is None
            else folder
        ),
        F.format_string("%05d-%s.gz", F.spark_partition_id(), file_stem),
    )
    _execute_writes(
        _write_partition_files(
            lines_df.select(
                file_path.alias("file_path"), _encode_line()
            ).sortWithinPartitions("file_path"),
            root,
        )
    )


def write_line_files(lines_df: DataFrame, root: str) -> None:
    """Write ``line_text`` to each ``file_path`` in ``line_id`` order. Null text creates the file but adds no line.

    Large files are sorted and compressed in parallel chunks; only the final concatenation of a file's
    chunks runs in a single task.
    """
    spark = lines_df.sparkSession
    sorted_df = lines_df.repartitionByRange(
        "file_path", "line_id"
    ).sortWithinPartitions("file_path", "line_id")
    chunk_path = F.format_string("%010d/%s", F.spark_partition_id(), "file_path")
    with temporary_dir(spark) as staging_dir:
        chunks_df = _write_partition_files(
            sorted_df.select(chunk_path, _encode_line()), staging_dir
        )
        chunks_by_file_df = chunks_df.selectExpr(
            "substr(path, instr(path, '/') + 1) AS file_path", "path"
        ).repartition("file_path")
        concat_chunks = partial(_concat_chunks, qualified_uri(spark, staging_dir))
        _execute_writes(
            _write_partition_files(
                chunks_by_file_df.sortWithinPartitions("file_path", "path"),
                root,
                concat_chunks,
            )
        )


def copy_files(files_df: DataFrame, root: str) -> None:
    """Copy the file at each ``uri`` to its ``path`` under ``root``."""
    _execute_writes(
        _write_partition_files(
            files_df.select("path", "uri").repartition("path"), root, _copy_file
        )
    )


def change_suffix(files_df: DataFrame, old_suffix: str, new_suffix: str) -> None:
    """Change the suffix of the file at each ``uri`` on the executors, skipping files renamed by an earlier attempt."""

    def rename_files(batches: _Batches) -> _Batches:
        for batch in batches:
            for file_system, path in map(
                _resolve_file_system, batch["uri"].to_pylist()
            ):
                with suppress(FileNotFoundError):
                    file_system.move(path, path.removesuffix(old_suffix) + new_suffix)
            yield batch

    _execute_writes(files_df.mapInArrow(rename_files, files_df.schema))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading from within a Spark task."""
    file_system, path = _resolve_file_system(uri)
    return file_system.open_input_file(path)


def can_open(uri: str) -> bool:
    """Return True if the file is accessible to ``open_file``, which does not use Spark's file system config."""
    try:
        open_file(uri).close()
    except (pa.ArrowException, OSError):
        return False
    return True


def make_file_writer(root_uri: str) -> Callable[[str, Iterable[bytes]], None]:
    """Return a function that tasks use to write files atomically under ``root_uri``, compressing ``.gz`` files."""
    return partial(_write_file, *_resolve_file_system(root_uri), _write_lines)


def _encode_line() -> Column:
    return F.coalesce(F.concat("line_text", F.lit("\n")), F.lit("")).cast("binary")


def _write_lines(path: str, texts: Iterator[bytes], file: pa.NativeFile) -> None:
    with (
        gzip.GzipFile("", "wb", 1, file, mtime=0)
        if path.endswith(".gz")
        else nullcontext(file)
    ) as stream:
        stream.writelines(texts)


def _copy_file(_: str, uris: Iterator[str], file: pa.NativeFile) -> None:
    with open_file(next(uris)) as source:
        shutil.copyfileobj(source, file)


def _concat_chunks(
    staging_uri: str, _: str, pieces: Iterator[str], file: pa.NativeFile
) -> None:
    # Concatenated gzip files form a valid gzip file.
    file_system, staging_dir = _resolve_file_system(staging_uri)
    for chunk_path in pieces:
        with file_system.open_input_stream(
            posixpath.join(staging_dir, chunk_path), compression=None
        ) as source:
            shutil.copyfileobj(source, file)


def _write_partition_files(
    df: DataFrame, root: str, fill: Callable = _write_lines
) -> DataFrame:
    """Lazily write (path, content) rows to files under ``root`` and return the ``path`` of each file.

    Rows for the same path must be consecutive within one partition.
    """
    make_folder(df.sparkSession, root)
    write_partition = partial(_write_files, qualified_uri(df.sparkSession, root), fill)
    return df.toDF("path", "content").mapInArrow(write_partition, "path string")


def _execute_writes(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def _write_files(root_uri: str, fill: Callable, batches: _Batches) -> _Batches:
    file_system, root = _resolve_file_system(root_uri)
    rows = (
        row
        for batch in batches
        for row in zip(batch["path"].to_pylist(), batch["content"].to_pylist())
    )
    paths = []
    for path, file_rows in groupby(rows, key=itemgetter(0)):
        _write_file(file_system, root, fill, path, map(itemgetter(1), file_rows))
        paths.append(path)
    yield pa.record_batch({"path": pa.array(paths, pa.string())})


def _write_file(
    file_system: FileSystem, root: str, fill: Callable, path: str, contents: Iterable
) -> None:
    if {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"{path!r} is not a plain relative path")
    with _open_atomic_output(file_system, posixpath.join(root, path)) as file:
        fill(path, contents, file)


@contextmanager
def _open_atomic_output(file_system: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    # Readers skip hidden files, so a failed task never exposes a partially written file.
    folder = posixpath.dirname(path)
    temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}")
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 18
    ) as file:
        yield file
    file_system.move(temp_path, path)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"\As3a:", "s3:", uri), safe="%/:@"))
