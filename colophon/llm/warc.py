"""Read and write web pages as dictionary-compressed WARC archives."""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from colophon.llm.frames import split_batches, text_bytes
from colophon.llm.scratch import temporary_scratch
from colophon.llm.warc_format import (
    ONE_BYTE_FRAME,
    compress_archive,
    format_record,
    parse_record,
    read_archive,
    split_message,
)
from colophon.operators.joins import lookup
from colophon.sources.file_sets import FileSet
from colophon.sources.files import move_if_present
from colophon.sources.landing import can_open, change_suffix

# The WARC profile for a revisit record whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Characters allowed in a URI in addition to letters, digits and "_.-~".
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_SUFFIX = ".warc.zst"
_DEFAULT_URI = "about:blank"
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
    }
)


@dataclass(frozen=True)
class ArchiveOptions:
    """WARC writer options.

    Payloads of at least ``min_revisit_bytes`` are deduplicated. The writer rolls over to a new archive after
    ``archive_bytes`` of uncompressed records.
    """

    min_revisit_bytes: int = 1_000
    archive_bytes: int = 64 << 20
    compression_level: int = 3
    captured_at: datetime = field(default_factory=lambda: datetime.now(UTC))


def write_archives(
    pages: DataFrame, output_dir: str, options: ArchiveOptions | None = None
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to ``output_dir``, which must not exist.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads that meet the size
    threshold are deduplicated: rows with the largest ``page_id`` become responses, and the rest become revisits
    referring to it. A null ``page_id`` sorts lowest. Characters not allowed in a URI are percent-encoded, and a
    null or empty ``url`` becomes ``about:blank``. Other columns are ignored, and an empty input produces a
    directory with no records. Record ids are derived from the page and payload, so duplicate rows share an id.

    Spark writes and commits the archives, so task retries do not create duplicates.
    """
    options = options or ArchiveOptions()
    df = pages.select(
        F.col("page_id").cast("long"), text_bytes("url"), text_bytes("html")
    )
    df = df.withColumn("digest", F.unhex(F.sha2("html", 256)))
    by_digest = (
        df.where(F.length("html") >= options.min_revisit_bytes)
        .select("digest", "page_id")
        .groupBy("digest")
    )
    duplicates = by_digest.agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("copies")
    ).where("copies > 1")

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        date = options.captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        records = (
            _build_record(**page, date=date)
            for chunk in split_batches(batches, "html")
            for page in chunk.to_pylist()
        )
        for group in _batch_by_size(
            ((record, len(record)) for record in records), options.archive_bytes
        ):
            # The text writer appends a line feed to each row; the trailing skippable frame makes readers ignore it.
            yield pa.record_batch(
                {
                    "value": [
                        compress_archive(group, options.compression_level)
                        + ONE_BYTE_FRAME
                    ]
                }
            )

    with temporary_scratch(pages.sparkSession) as scratch:
        response_ids, duplicate_count = scratch.store_and_sum(duplicates.drop("copies"))
        if duplicate_count:
            df = lookup(df, response_ids, ["digest"], "left")
        archives = df.drop("digest").mapInArrow(build_archives, "value binary")
        archives.select(F.col("value").cast("string")).write.option(
            "maxRecordsPerFile", 1
        ).text(output_dir, "none", "\n")
    _rename_part_files(FileSet(pages.sparkSession, [output_dir]))


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of archives into one row per response or revisit. A corrupt archive fails the job.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page a revisit references),
    ``payload`` (responses only), the ``payload_bytes`` and SHA-1 ``payload_digest`` of the full payload, and
    the ``archive`` and ``offset`` that locate the record.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            file
            for batch in batches
            for file in zip(batch["path"].to_pylist(), batch["content"])
        )
        rows = (
            row for path, content in files for row in _rows(path, content.as_buffer())
        )
        for group in _batch_by_size(rows, _BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(group, _RECORD_SCHEMA)

    files = spark.read.format("binaryFile").load(input_dir)
    return files.select("path", "content").mapInArrow(
        parse_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def _rename_part_files(part_files: FileSet) -> None:
    """Replace the ``.txt`` suffix set by Spark's writer with the WARC suffix.

    Files are renamed in executor tasks, or on the driver if the file system is only accessible through Spark.
    """
    if all(map(can_open, part_files.uris[:1])):
        change_suffix(part_files.listing().toDF("uri"), ".txt", _SUFFIX)
    else:
        for path in map(unquote, part_files.uris):
            move_if_present(part_files.spark, path, path.removesuffix(".txt") + _SUFFIX)


def _build_record(
    page_id: int | None,
    url: bytes,
    html: bytes,
    date: str,
    response_id: int | None = None,
) -> bytes:
    digest = hashlib.sha1(html).hexdigest()
    target_uri = quote(url, _URI_SAFE_CHARS) or _DEFAULT_URI
    is_revisit = response_id is not None and response_id != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(html)
    )
    if not is_revisit:
        return format_record(fields, http_header + html)
    fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    fields["WARC-Refers-To"] = _record_id(response_id, digest, date)
    fields["Refers-To-Page-ID"] = response_id
    return format_record(fields, http_header)


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    """Return a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {date}').urn}>"


def _rows(path: str, archive: pa.Buffer) -> Iterator[tuple[dict, int]]:
    """Yield a row and its record size in bytes for each response or revisit in an archive."""
    for offset, record in read_archive(archive):
        fields, block = parse_record(record)
        if (record_type := fields["warc-type"]) not in ("response", "revisit"):
            continue
        _, http_fields, payload = split_message(block)
        row = {
            "url": fields["warc-target-uri"],
            "record_type": record_type,
            "archive": path,
            "offset": offset,
        }
        for column, field_name in (
            ("page_id", "page-id"),
            ("refers_to", "refers-to-page-id"),
        ):
            row[column] = int(fields[field_name]) if field_name in fields else None
        if record_type == "response":
            row.update(
                payload=payload,
                payload_bytes=len(payload),
                payload_digest=hashlib.sha1(payload).hexdigest(),
            )
        else:
            digest = fields["warc-payload-digest"].removeprefix("sha1:")
            row.update(
                payload_bytes=int(http_fields["content-length"]), payload_digest=digest
            )
        yield row, len(record)


def _batch_by_size[T](
    sized_items: Iterable[tuple[T, int]], target_size: int
) -> Iterator[list[T]]:
    """Group items into batches, flushing each batch once its total size reaches ``target_size``."""
    batch, total_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        total_size += size
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch
