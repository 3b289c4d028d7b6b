"""Streaming file sources that read landing directories into the schemas the streaming jobs expect.

A file whose name starts with a dot or an underscore is treated as still being written, and is read once it is renamed.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.sources.files import escape_glob, relative_path, list_subfolders
from colophon.sources.folders import index_lines
from colophon.sources.text_files import (
    gzip_chunk_options,
    read_plain_lines,
    decode_whole_files,
    read_gzip_lines,
)

DEFAULT_FILES_PER_BATCH = 1_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_shard_stream(
    spark: SparkSession, root: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH
) -> DataFrame:
    """Stream each incoming shard's ``file_path`` relative to ``root``, with its ``file_text`` or ``file_fault``."""
    reader = spark.readStream.format("binaryFile").options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    file_path = relative_path(spark, root, F.col("_metadata.file_path"))
    scan_df = reader.schema(_BINARY_FILE_SCHEMA).load(escape_glob(root))
    return decode_whole_files(scan_df.select(file_path.alias("file_path"), "content"))


def read_index_stream(
    spark: SparkSession, root: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``index_lines`` of each file that lands in a subdirectory of the index dump.

    Each file is read in a single batch, so the row reporting its ``file_fault`` arrives together with all its lines.
    ``root`` must exist. A subdirectory whose name starts with a dot or an underscore is monitored only if it exists
    when the stream starts.
    """
    path_glob = _glob_with_hidden_dirs(spark, root)
    file_path = F.col("_metadata.file_path")

    def read_text_stream(**options: str) -> DataFrame:
        reader = spark.readStream.options(
            recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch, **options
        )
        return (
            reader.format("text")
            .load(path_glob)
            .filter(relative_path(spark, root, file_path).contains("/"))
        )

    lines_df = read_gzip_lines(
        read_text_stream(**gzip_chunk_options(spark)), file_path
    ).union(read_plain_lines(read_text_stream(), file_path))
    return index_lines(lines_df, root)


def _glob_with_hidden_dirs(spark: SparkSession, root: str) -> str:
    """Build a glob matching a directory and its hidden subdirectories, which Spark's file listing would skip.

    The glob avoids wildcards because Hadoop cannot match them against names containing a colon.
    """
    hidden_dirs = [
        escape_glob(name)
        for name in list_subfolders(spark, root)
        if name.startswith((".", "_"))
    ]
    # Brace expansion removes one level of escaping.
    alternatives = "".join(
        ",/" + re.sub(r"([\\{},])", r"\\\1", name) for name in hidden_dirs
    )
    return escape_glob(root) + (f"{{{alternatives}}}" if hidden_dirs else "")
