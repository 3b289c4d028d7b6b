"""Jobs that turn registry snapshots and their change feed into files and tables."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import from_arrow_schema

from colophon.errors import RejectedInput, SnapshotNotFound
from colophon.functions.registry_records import make_shard_normalizer
from colophon.jobs.quarantine import raise_if_rejected
from colophon.operators import registry_feed as feed
from colophon.operators.conform import enforce_schema
from colophon.operators.joins import split_by_keys
from colophon.operators.registry_items import (
    MALFORMED,
    NO_ITEMS,
    READABLE,
    explode_items,
    parse_shards,
)
from colophon.operators.registry_works import (
    validate_works,
    tag_rejected_works,
    get_deduplicated_works,
)
from colophon.schemas import works_schema
from colophon.sources.file_faults import FILE_FAULT_TYPE, CorruptFileError
from colophon.sources.file_sets import FileSet
from colophon.sources.files import bulk_scan_defaults, qualified_uri, relative_path
from colophon.sources.folders import gzip_json_writer, read_json_lines
from colophon.sources.landing import make_file_writer
from colophon.sources.publishing import (
    QUARANTINE_FOLDER,
    check_output_folder,
    staged_output,
)
from colophon.sources.shards import SnapshotFiles, select_snapshot
from colophon.sources.tables import (
    quarantine_table_name,
    recover_table,
    replace_and_quarantine,
    replace_table,
    get_table_description,
)
from colophon.sources.text_files import decompress_and_validate
from colophon.sources.workspace import cached, materialize

# The registry's monthly archive name, used as the works table description.
SNAPSHOT_ARCHIVE = "{snapshot}/all.json.tar.gz"
# Column holding the rejection details of rows to be quarantined.
REJECTION = "load_rejection"
_MANIFEST_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        *FILE_FAULT_TYPE,
        ("output_name", pa.string()),
        ("item_numbers", pa.list_(pa.int32())),
    ]
)


def normalize_snapshot(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    year: int | None = None,
    month: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export a snapshot (the latest by default) as normalized gzip JSON Lines, preserving all fields.

    Each readable shard is parsed once and written to its own file, preserving item order:
    ``7.json.gz`` produces ``7.jsonl.gz``. Unreadable shards (e.g. invalid UTF-8) are listed in ``_quarantine``
    under the output folder, or fail the run in strict mode. A successful run overwrites all previous
    output; a failed run leaves it unchanged.

    Returns one row per exported shard, with its ``file_path``, ``output_name``, ``item_numbers`` and
    the ``records`` read back from the output file.
    """
    check_output_folder(spark, output_folder, input_folder)
    files = SnapshotFiles(
        spark, input_folder, select_snapshot(spark, input_folder, year, month)
    )
    with bulk_scan_defaults(spark), staged_output(spark, output_folder) as staging:
        export_partition = partial(_export_shards, qualified_uri(spark, staging))
        manifest = materialize(
            files.contents().mapInArrow(
                export_partition, from_arrow_schema(_MANIFEST_SCHEMA)
            )
        )
        exported = manifest.where("reason IS NULL").drop("reason", "first_bad_line")
        if (
            collision := exported.groupBy("output_name")
            .count()
            .where("count > 1")
            .first()
        ):
            raise RejectedInput(
                f"Two shards would be exported as {collision.output_name}"
            )
        unreadable = manifest.where("reason IS NOT NULL").select(
            "file_path", "reason", "first_bad_line"
        )
        if strict:
            raise_if_rejected(unreadable, "unreadable shards")
        gzip_json_writer(unreadable).save(f"{staging}/{QUARANTINE_FOLDER}")
    return exported.join(_read_exported_records(spark, output_folder), "output_name")


def get_exported_items(exported: DataFrame) -> DataFrame:
    """Explode the result of ``normalize_snapshot`` into one row per item: ``file_path``, ``item_no`` and ``record``."""
    return exported.selectExpr(
        "file_path", "inline(arrays_zip(item_numbers, records)) AS (item_no, record)"
    )


def read_rejected_shards(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the ``file_path``, ``reason`` and ``first_bad_line`` of each shard quarantined by ``normalize_snapshot``."""
    schema = "file_path string, reason string, first_bad_line bigint"
    return read_json_lines(spark, f"{output_folder}/{QUARANTINE_FOLDER}", schema)


def read_snapshot_items(
    spark: SparkSession, input_folder: str, item_type: DataType
) -> DataFrame:
    """Read the ``file_path``, ``item_no`` and raw ``item`` of every item in the latest snapshot. Nothing is persisted.

    An unreadable shard yields one row with a null item and a ``REJECTION`` struct of ``file_path``, ``reason`` and
    ``first_bad_line``, so a downstream step such as ``replace_and_quarantine`` can quarantine it.
    """
    with bulk_scan_defaults(spark):
        shards = SnapshotFiles(
            spark, input_folder, select_snapshot(spark, input_folder)
        ).shards()
    details = F.struct(
        "file_path", F.col("status").alias("reason"), "file_fault.first_bad_line"
    )
    items = explode_items(parse_shards(shards, item_type))
    items = items.select(
        "file_path",
        "item_no",
        "item",
        F.when(F.col("status") != READABLE, details).alias(REJECTION),
    )
    return items.where(F.isnotnull("item") | F.isnotnull(REJECTION))


def refresh_works_table(
    spark: SparkSession,
    input_folder: str,
    table: str,
    year: int | None = None,
    month: int | None = None,
    schema: StructType | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the works table with a snapshot (the latest by default), and return the table.

    Undeclared fields are dropped and duplicate items are kept. Unreadable shards and items that fail
    type conversion go to the quarantine table, or fail the run in strict mode. Raises ``SnapshotNotFound``
    if the month's snapshot has not landed. Any failure leaves the table unchanged.

    Valid and rejected rows stream from the shards into a single write, with no caching or shuffle.
    """
    schema = schema or works_schema()
    snapshot = select_snapshot(spark, input_folder, year, month)
    if snapshot is None:
        raise SnapshotNotFound(f"No snapshot has landed in {input_folder}")
    rejection_check = _raise_if_rejected_works if strict else None
    with bulk_scan_defaults(spark):
        validated = validate_works(
            SnapshotFiles(spark, input_folder, snapshot).shards(), schema
        )
        works = enforce_schema(
            tag_rejected_works(validated, REJECTION), schema, unless=REJECTION
        )
        return replace_and_quarantine(
            works,
            table,
            REJECTION,
            SNAPSHOT_ARCHIVE.format(snapshot=snapshot),
            rejection_check,
        )


def start_current_works_table(
    shards: DataFrame, table: str, schema: StructType | None = None
) -> DataFrame:
    """Overwrite a table with a snapshot's works, deduplicated by DOI, as the baseline for ``merge_feed``."""
    schema = schema or works_schema()
    return replace_table(
        enforce_schema(get_deduplicated_works(shards, schema), schema), table
    )


def merge_feed(
    updates: DataFrame, table: str, schema: StructType | None = None
) -> DataFrame:
    """Merge the change feed into a table with one work per DOI, and return the table.

    The merge is idempotent, and a failure leaves the table unchanged.
    The quarantine table is overwritten with the messages rejected by this merge.
    """
    spark = updates.sparkSession
    recover_table(spark, table)
    with cached(feed.validate_updates(updates, schema or works_schema())) as validated:
        replace_table(
            feed.get_rejected_updates(validated), quarantine_table_name(table)
        )
        # The feed affects only a few works. The rest bypass the merge and are copied directly to the new files.
        matched, unmatched = split_by_keys(
            feed.with_provenance_columns(spark.table(table)), validated.select("doi")
        )
        merged = unmatched.unionByName(
            feed.merge_updates(matched, feed.get_latest_updates(validated))
        )
        return replace_table(merged, table, get_table_description(spark, table) or "")


def _export_shards(
    output_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one file per readable shard. Writes are atomic and idempotent across task retries."""
    write = make_file_writer(output_uri)
    normalize = make_shard_normalizer()

    def export_shard(file_path: str, content: bytes) -> dict:
        try:
            lines = normalize(decompress_and_validate(file_path, content))
        except CorruptFileError as error:
            return error.fault
        except ValueError:
            return {"reason": MALFORMED}
        if lines is None:
            return {"reason": NO_ITEMS}
        output_name = file_path.split("/", 2)[2].removesuffix(".gz") + "l.gz"
        write(output_name, [b"".join(lines.values())])
        return {"output_name": output_name, "item_numbers": list(lines)}

    for batch in batches:
        entries = [
            {"file_path": shard["file_path"], **export_shard(**shard)}
            for shard in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(entries, _MANIFEST_SCHEMA)


def _read_exported_records(spark: SparkSession, folder: str) -> DataFrame:
    files = FileSet(spark, [folder])
    scan = files.scan(spark.read.format("text").option("wholetext", True))
    output_name = relative_path(spark, folder, files.file_path(scan)).alias(
        "output_name"
    )
    return scan.select(
        output_name, F.array_remove(F.split("value", "\n"), "").alias("records")
    )


def _raise_if_rejected_works(rejected: DataFrame) -> None:
    raise_if_rejected(
        rejected.drop("raw_item"), "unreadable shards and unconvertible items"
    )
