"""Path utilities for any file system that Spark is configured for."""

import posixpath
import re
from contextlib import AbstractContextManager
from urllib.parse import urlsplit

from py4j.java_collections import JavaArray
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from colophon.session import temporary_defaults

# Matches a glob path segment that contains an unescaped wildcard.
_WILDCARD = re.compile(r"(?s)(?:[^\\*?\[{]|\\.)*+[*?\[{]")


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _java_array_to_strings(spark: SparkSession, array: JavaArray) -> list[str]:
    """Convert a Java array to a list of strings without a Py4J round trip per element."""
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(array).mkString("\0")
    return joined.split("\0") if joined else []


def _to_hadoop_path(spark: SparkSession, path: str):
    return _get_hadoop_class(spark, "Path")(path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _to_hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute, percent-encoded URI."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def to_scan_uri(spark: SparkSession, path: str) -> str:
    """Convert a qualified path to the URI that a Spark scan reports for the file."""
    return _to_hadoop_path(spark, path).toUri().toString()


def get_basename(path: str) -> str:
    """Return the last segment of a path or URI."""
    return path.rpartition("/")[2]


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if a file or folder exists at the path."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return True if the path exists and is a file."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents, if they are missing."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders created by the current run."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.delete(hadoop_path, True)


def move_if_present(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder if it exists. The target must not already exist."""
    file_system, source_path = _resolve(spark, source)
    if not file_system.exists(source_path):
        return
    target_path = _to_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"{source} could not be renamed to {target}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def list_children(
    spark: SparkSession, folder: str, name_pattern: str = "*"
) -> list[str]:
    """List the qualified paths of direct children matching ``name_pattern``; empty if ``folder`` is not a directory."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.isDirectory(hadoop_path):
        return []
    filters = (
        []
        if name_pattern == "*"
        else [_get_hadoop_class(spark, "GlobFilter")(name_pattern)]
    )
    return _java_array_to_strings(
        spark,
        _get_hadoop_class(spark, "FileUtil").stat2Paths(
            file_system.listStatus(hadoop_path, *filters)
        ),
    )


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, qualified paths that match a glob pattern.

    Folders are listed by their literal paths, because Hadoop's glob expansion parses each name as a URI
    and fails on names such as ``2024-01-01T10:30``.
    """
    matched_paths = set()
    for expanded_pattern in _get_hadoop_class(spark, "GlobExpander").expand(
        qualified_path(spark, pattern)
    ):
        root, relative_pattern = re.fullmatch(
            r"(?s)([^/]*(?://[^/]*)?/)(.*)", expanded_pattern
        ).groups()
        paths = [root]
        for segment in relative_pattern.split("/"):
            if has_wildcard := _WILDCARD.match(segment):
                paths = [
                    child
                    for path in paths
                    for child in list_children(spark, path, segment)
                ]
            else:
                paths = [
                    posixpath.join(path, re.sub(r"(?s)\\(.)", r"\1", segment))
                    for path in paths
                ]
        matched_paths.update(
            path for path in paths if has_wildcard or exists(spark, path)
        )
    return sorted(matched_paths)


def list_subfolders(spark: SparkSession, root: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of ``root``."""
    file_system, hadoop_path = _resolve(spark, root)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"The folder {root} does not exist")
    return sorted(
        status.getPath().getName()
        for status in file_system.listStatus(hadoop_path)
        if status.isDirectory()
    )


def check_scheme(spark: SparkSession, uri: str) -> None:
    """Raise ``ValueError`` unless the URI scheme belongs to a file system that Spark can list."""
    scheme = urlsplit(uri).scheme
    scheme_error = ValueError(
        f"{uri!r} does not start with the scheme of a configured file system"
    )
    if scheme in ("", "http", "https"):
        raise scheme_error
    try:
        spark._jvm.org.apache.hadoop.fs.FileSystem.getFileSystemClass(
            scheme, spark._jsc.hadoopConfiguration()
        )
    except Py4JJavaError as error:
        raise scheme_error from error


def relative_path(spark: SparkSession, root: str, uri: Column) -> Column:
    """Convert a column of file URIs to decoded paths relative to ``root``."""
    depth = urlsplit(qualified_uri(spark, root)).path.rstrip("/").count("/")
    path = F.regexp_replace(uri, rf"\A[^:/]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/", "")
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def load_literal_paths(reader: DataFrameReader, paths: list[str]) -> DataFrame:
    """Load the paths without glob expansion, passing them all to the JVM in a single Py4J call."""
    spark = reader._spark
    reader = reader.option("__globPaths__", False)
    if not paths:
        return reader.load([])
    java_paths = (
        getattr(spark._jvm, "java.util.regex.Pattern")
        .compile("\0")
        .split("\0".join(paths))
    )
    return DataFrame(reader._jreader.load(java_paths), spark)


def list_input_uris(df: DataFrame) -> list[str]:
    """Return the input file URIs that Spark listed for a scan, including the empty files that the scan skips."""
    return [
        uri.replace(":///", ":/", 1)
        for uri in _java_array_to_strings(df.sparkSession, df._jdf.inputFiles())
    ]


def bulk_scan_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply Spark config defaults for scanning a large number of files.

    By default, Spark runs one listing task per path. It also adds a 4 MB open cost to each file and bin-packs
    the largest files first, which skews most of the work into one task when reading small gzip files.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": 32 << 10,
    }
    return temporary_defaults(spark, settings)
