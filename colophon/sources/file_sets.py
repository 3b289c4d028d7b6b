"""Input file discovery that ensures no data file is silently skipped.

By default, Spark skips zero-byte files and names that start with an underscore, and interprets
special characters in a path as a glob pattern.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from functools import cached_property
from typing import Self
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from colophon.sources import files
from colophon.sources.landing import copy_files
from colophon.sources.workspace import Workspace

# Hidden and in-progress files, plus the commit markers, metadata and quarantine output stored alongside the data.
_NON_DATA_FILE_PATTERN = re.compile(
    r"(?s)\..*|.*\._COPYING_|_(SUCCESS|temporary|(common_|spark_)?metadata|(started|committed)_[0-9]+|quarantine)"
)
# File names that Spark does not scan, or that Hadoop cannot open.
_SPECIAL_NAME_PATTERN = re.compile(r"(?s)_[^=]*|.*:.*")


class FileSet:
    """The given files plus all files under the given directories. Paths are literal, not glob patterns.

    Dotfiles and commit markers are excluded. Each file is identified by its ``file_path``, a URI.
    Like Spark, this class keeps the file listing (``uris``) on the driver.
    """

    def __init__(self, spark: SparkSession, paths: Sequence[str]):
        self.spark = spark
        self._roots = list(paths)
        self._copies = {}
        self._binary = self.scan(spark.read.format("binaryFile"))
        listed_uris = (
            uri
            for uri in files.list_input_uris(self._binary)
            if not _SPECIAL_NAME_PATTERN.fullmatch(files.get_basename(uri))
        )
        self.uris = list(dict.fromkeys(listed_uris))
        if unlisted_paths := list(
            _find_unlisted_files(spark, paths, set(map(unquote, self.uris)))
        ):
            self._include(unlisted_paths)

    @classmethod
    def matching(cls, spark: SparkSession, pattern: str) -> Self:
        """Create a set from the files and directories matching a glob. Raise ``FileNotFoundError`` if none match."""
        if not (paths := files.matches(spark, pattern)):
            raise FileNotFoundError(f"No file matches {pattern}")
        return cls(spark, paths)

    def __len__(self) -> int:
        return len(self.uris)

    def listing(self) -> DataFrame:
        """Return the ``file_path`` of every file."""
        return self.spark.createDataFrame(
            pa.table({"file_path": pa.array(self.uris, pa.string())})
        )

    def scan(
        self, reader: DataFrameReader, uris: Collection[str] | None = None
    ) -> DataFrame:
        """Read all non-empty files in a single scan, optionally restricted to the given ``uris``."""
        if uris is None or len(uris) == len(self):
            paths = self._roots
        else:
            paths = [self._copies.get(uri) or unquote(uri) for uri in uris]
        scan_df = files.load_literal_paths(
            reader.option("recursiveFileLookup", True), paths
        )
        return (
            scan_df.filter(~F.col("_metadata.file_name").contains(":"))
            if self._copies
            else scan_df
        )

    def file_path(self, scan_df: DataFrame) -> Column:
        """Return a column with the URI of each row's original source file."""
        uri = scan_df.metadataColumn("_metadata")["file_path"]
        if self._copies:
            first_uri = next(iter(self._copies))
            source_path = F.regexp_replace(
                files.relative_path(self.spark, self._roots[-1], uri), r"(?:\A|/)x", "/"
            )
            source_uri = F.concat(
                F.lit(first_uri.removesuffix(urlsplit(first_uri).path)),
                F.regexp_replace(source_path, "%3A", ":"),
            )
            uri = F.when(
                uri.contains("/".join(self._roots[-1].split("/")[-2:])), source_uri
            ).otherwise(uri)
        return uri.alias("file_path")

    def contents(self) -> DataFrame:
        """Return the ``file_path`` and ``content`` of every file. Content is only read if the column is used."""
        non_empty_df = self._binary.select(self.file_path(self._binary), "content")
        return (
            non_empty_df
            if self.empty_files is None
            else non_empty_df.union(self.empty_files.withColumn("content", F.lit(b"")))
        )

    @cached_property
    def empty_files(self) -> DataFrame | None:
        """The ``file_path`` of each zero-byte file, which Spark scans skip, or None if there are none."""
        non_empty_df = self._binary.select(self.file_path(self._binary))
        return (
            None
            if non_empty_df.count() == len(self)
            else self.listing().join(non_empty_df, "file_path", "left_anti")
        )

    def _include(self, paths: list[str]) -> None:
        """Add files missing from the listing. Files with unsupported names are read from copies with safe names."""
        uri_by_path = {path: files.to_scan_uri(self.spark, path) for path in paths}
        self.uris += uri_by_path.values()
        self._roots += [
            path
            for path in paths
            if not _SPECIAL_NAME_PATTERN.fullmatch(files.get_basename(path))
        ]
        if uris_to_copy := [
            uri
            for uri in uri_by_path.values()
            if _SPECIAL_NAME_PATTERN.fullmatch(files.get_basename(uri))
        ]:
            copy_dir = Workspace(self.spark).folder("copies")
            safe_names = [
                urlsplit(uri).path.replace(":", "%3A").replace("/", "/x")[1:]
                for uri in uris_to_copy
            ]
            copy_files(
                self.spark.createDataFrame(
                    pa.table({"path": safe_names, "uri": uris_to_copy})
                ),
                copy_dir,
            )
            self._copies = {
                uri: f"{copy_dir}/{name}" for uri, name in zip(uris_to_copy, safe_names)
            }
            self._roots.append(copy_dir)
        self._binary = self.scan(self.spark.read.format("binaryFile"))


def has_data_files(spark: SparkSession, directory: str) -> bool:
    """Return True if the directory contains a data file at any depth."""
    return any(_find_unlisted_files(spark, [directory], set()))


def _find_unlisted_files(
    spark: SparkSession, paths: Sequence[str], listed_paths: set[str]
) -> Iterator[str]:
    """Recursively yield data files not in ``listed_paths``. Explicitly given directories are always traversed."""
    for path in paths:
        if path in listed_paths:
            continue
        if children := files.list_children(spark, path):
            data_paths = [
                child
                for child in children
                if not _NON_DATA_FILE_PATTERN.fullmatch(files.get_basename(child))
            ]
            yield from _find_unlisted_files(spark, data_paths, listed_paths)
        elif not _NON_DATA_FILE_PATTERN.fullmatch(
            files.get_basename(path)
        ) and files.is_file(spark, path):
            yield from {files.qualified_path(spark, path)} - listed_paths
