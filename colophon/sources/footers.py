"""Read Parquet, ORC and Avro file metadata without decoding any row data.

Bytes are fetched first and decoded in memory, so a decoding error indicates corruption and raises
``CorruptFileError``, while a file system error propagates and fails the task.
"""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import orc, parquet

from colophon.sources.file_faults import DAMAGED, CorruptFileError

# The magic bytes of each format, and the Parquet metadata key under which Spark stores its own schema.
_PARQUET_MAGIC = b"PAR1"
_ORC_MAGIC = b"ORC"
_AVRO_MAGIC = b"Obj\x01"
_SPARK_SCHEMA = b"org.apache.spark.sql.parquet.row.metadata"
_AVRO_SYNC_BYTES = 16


class Footer(NamedTuple):
    """A file's schema and row count. The schema bytes are opaque and only suitable for equality checks."""

    schema: bytes
    rows: int


def read_parquet_footer(file: pa.NativeFile) -> Footer:
    """Read the Parquet footer. The file ends with the footer, the footer length and the magic bytes."""
    trailer = _read_tail(file, 8)
    _require(trailer.endswith(_PARQUET_MAGIC))
    tail = _read_tail(file, int.from_bytes(trailer[:4], "little") + 8)
    with _wrap_decode_errors():
        footer = parquet.read_metadata(pa.BufferReader(_PARQUET_MAGIC + tail))
        # Drop the first line of the schema string, which is the Python object's repr.
        schema_bytes = str(footer.schema).partition("\n")[2].encode()
        return Footer(
            schema_bytes + (footer.metadata or {}).get(_SPARK_SCHEMA, b""),
            footer.num_rows,
        )


def read_orc_footer(file: pa.NativeFile) -> Footer:
    """Read the ORC footer.

    The file's last byte is the postscript length. The postscript's first field is the length of the preceding footer.
    """
    postscript = _read_tail(file, _read_tail(file, 1)[0] + 1)
    _require(postscript[:-1].endswith(_ORC_MAGIC))
    tail = _read_tail(file, _read_varint(io.BytesIO(postscript[1:])) + len(postscript))
    with _wrap_decode_errors():
        footer = orc.ORCFile(pa.BufferReader(_ORC_MAGIC + tail))
        return Footer(
            footer.schema.remove_metadata().serialize().to_pybytes(), footer.nrows
        )


def read_avro_metadata(file: pa.NativeFile) -> Footer:
    """Read the schema from the Avro header and sum the row counts of all blocks, since Avro has no footer.

    The last block must end at EOF. Truncation exactly at a block boundary leaves a valid file and is undetectable.
    """
    _require(file.read(len(_AVRO_MAGIC)) == _AVRO_MAGIC)
    header, row_count = {}, 0
    while entry_count := _read_avro_long(file):
        if entry_count < 0:
            # A negative count is followed by the size of its block.
            _read_avro_long(file)
        header.update(
            (_read_avro_bytes(file), _read_avro_bytes(file))
            for _ in range(abs(entry_count))
        )
    sync_marker = file.read(_AVRO_SYNC_BYTES)
    offset = file.tell() - _AVRO_SYNC_BYTES
    _require(b"avro.schema" in header and len(sync_marker) == _AVRO_SYNC_BYTES)
    while True:
        # Read the sync marker that ends a block, plus the next block's row count and size.
        boundary = io.BytesIO(file.read_at(_AVRO_SYNC_BYTES + 20, offset))
        _require(boundary.read(_AVRO_SYNC_BYTES) == sync_marker)
        if offset + _AVRO_SYNC_BYTES == file.size():
            return Footer(header[b"avro.schema"], row_count)
        block_row_count = _read_avro_long(boundary)
        block_size = _read_avro_long(boundary)
        row_count = row_count + block_row_count
        offset = offset + boundary.tell() + block_size
        _require(
            min(block_row_count, block_size) >= 0
            and offset < file.size()
            and row_count < 1 << 63
        )


@contextmanager
def _wrap_decode_errors() -> Iterator[None]:
    try:
        yield
    except (pa.ArrowException, OSError, ValueError) as error:
        raise CorruptFileError(DAMAGED) from error


def _require(is_valid: bool) -> None:
    if not is_valid:
        raise CorruptFileError(DAMAGED)


def _read_tail(file: pa.NativeFile, size: int) -> bytes:
    _require(size <= file.size())
    return file.read_at(size, file.size() - size)


def _read_varint(stream: BinaryIO) -> int:
    value = 0
    for shift in range(0, 70, 7):
        byte = stream.read(1)
        _require(byte != b"")
        value |= (byte[0] & 0x7F) << shift
        if byte[0] < 0x80:
            return value
    raise CorruptFileError(DAMAGED)


def _read_avro_long(stream: BinaryIO) -> int:
    value = _read_varint(stream)
    return value >> 1 ^ -(value & 1)


def _read_avro_bytes(file: pa.NativeFile) -> bytes:
    size = _read_avro_long(file)
    _require(0 <= size <= file.size() - file.tell())
    return file.read(size)
