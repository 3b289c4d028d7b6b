"""Overwrite an output folder without losing data if the run fails.

New output is staged in the sibling folder ``.<name>.staged`` and renamed into place once it is
complete. Previous output is never deleted. It is moved to ``.<name>.replaced`` as a restorable backup,
so that folder needs a retention policy.

An output that mirrors its input's subfolders cannot reserve any folder names, so its quarantine and
ledger are stored in the sibling folder ``<name>.records``.
"""

import posixpath
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from colophon.errors import UnsafeOutputFolder
from colophon.sources import files

QUARANTINE_FOLDER = "_quarantine"
LEDGER_FOLDER = "_finished"
# Matches everything that Spark's writers create in an output folder.
_PART_FILES_GLOB = "{part-*.json.gz,part-*.txt.gz,*=*,_SUCCESS,_temporary,.*.crc}"


@contextmanager
def staged_output(
    spark: SparkSession, folder: str, parts: Collection[str] = ("",)
) -> Iterator[str]:
    """Yield a staging folder. On success it replaces ``folder``, or only the subpaths listed in ``parts``."""
    _check_safe_to_overwrite(spark, folder)
    parent, name = posixpath.split(files.qualified_path(spark, folder))
    staging_dir = f"{parent}/.{name}.staged"
    backup_dir = f"{parent}/.{name}.replaced/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    files.move_if_present(spark, staging_dir, f"{backup_dir}/unfinished")
    files.make_folder(spark, staging_dir)
    try:
        yield staging_dir
        for part in parts:
            target_path, backup_path = (
                f"{parent}/{name}/{part}",
                f"{backup_dir}/output/{part}",
            )
            files.move_if_present(spark, target_path, backup_path)
            try:
                files.move_if_present(spark, f"{staging_dir}/{part}", target_path)
            except BaseException:
                files.move_if_present(spark, backup_path, target_path)
                raise
    finally:
        files.remove_folder(spark, staging_dir)


def get_metadata_folder(spark: SparkSession, output_dir: str) -> str:
    """Return the sibling folder that holds the job metadata for an output."""
    return f"{files.qualified_path(spark, output_dir)}.records"


def check_output_folder(spark: SparkSession, output_dir: str, input_dir: str) -> None:
    """Fail fast with ``UnsafeOutputFolder`` if the output overlaps the input or is unsafe to overwrite."""
    for folder in (output_dir, get_metadata_folder(spark, output_dir)):
        uris = (
            files.qualified_uri(spark, path).rstrip("/") + "/"
            for path in (folder, input_dir)
        )
        inner_uri, outer_uri = sorted(uris, reverse=True)
        if inner_uri.startswith(outer_uri):
            raise UnsafeOutputFolder(
                f"The output folder {folder} overlaps the input folder {input_dir}"
            )
    _check_safe_to_overwrite(spark, output_dir)


def _check_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise unless the folder is job output, identified by its quarantine, or contains nothing but part files."""
    if any(
        files.exists(spark, f"{base_dir}/{QUARANTINE_FOLDER}")
        for base_dir in (folder, get_metadata_folder(spark, folder))
    ):
        return
    has_unexpected_files = any(
        len(files.list_children(spark, directory))
        > len(files.list_children(spark, directory, _PART_FILES_GLOB))
        for directory in (folder, *files.list_children(spark, folder, "*=*"))
    )
    if has_unexpected_files or files.is_file(spark, folder):
        raise UnsafeOutputFolder(
            f"{folder} is not a folder that holds only earlier output"
        )
