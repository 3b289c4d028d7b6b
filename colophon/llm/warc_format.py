"""Encode and decode WARC 1.1 records in Zstandard archives, per the IIPC's "Zstandard Compression for WARC Files".

An archive starts with a skippable frame containing a dictionary. Each record is compressed as a separate frame
to allow random access by offset, and the dictionary compensates for the lost compression context.
"""

import struct
from collections.abc import Iterator, Mapping, Sequence

import zstandard

# Magic numbers for the skippable dictionary frame, the first skippable frame type, and data frames.
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_DATA_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_FRAME_HEADER_FORMAT = "<II"
_HEADER_BYTES = struct.calcsize(_FRAME_HEADER_FORMAT)
_VERSION_LINE = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"

_DICTIONARY_BYTES = 64 << 10
# Zstandard recommends training on samples totalling about 100 times the dictionary size.
_SAMPLE_RATIO = 100
_READ_BYTES = 16 << 10

# Header of a skippable frame of length 1, which makes readers skip the next byte.
ONE_BYTE_FRAME = struct.pack(_FRAME_HEADER_FORMAT, _SKIPPABLE_FRAME_MAGIC, 1)


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields that are ``None`` and adding the block's ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([_VERSION_LINE, *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def split_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a WARC or HTTP message into its start line, header fields (with lowercased names) and body."""
    header, _, body = message.partition(_BLANK_LINE)
    start_line, *lines = header.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    return start_line, {name.lower(): value.strip() for name, _, value in fields}, body


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's header fields and content block. Raise ``ValueError`` if it is malformed or truncated."""
    version, fields, body = split_message(record)
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or length < 0 or body[length:] != _BLANK_LINE:
        raise ValueError("A frame does not hold one whole WARC record")
    return fields, body[:length]


def compress_archive(records: Sequence[bytes], level: int) -> bytes:
    """Compress records into an archive, using a dictionary trained on them."""
    dictionary = _train_dictionary(records, level)
    compressed_dict = zstandard.ZstdCompressor(
        level=level, write_checksum=True
    ).compress(dictionary.as_bytes())
    compressor = zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_checksum=True
    )
    header = struct.pack(
        _FRAME_HEADER_FORMAT, _DICTIONARY_FRAME_MAGIC, len(compressed_dict)
    )
    return b"".join([header, compressed_dict, *map(compressor.compress, records)])


def read_archive(archive: bytes | memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed bytes of each record. A corrupt or truncated frame raises an error."""
    archive = memoryview(archive)
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < len(archive):
        magic, size = struct.unpack(
            _FRAME_HEADER_FORMAT, _read(archive, offset, _HEADER_BYTES)
        )
        if magic >> 4 != _SKIPPABLE_FRAME_MAGIC >> 4:
            record, end = _read_frame(archive, offset, decompressor)
            yield offset, record
            offset = end
            continue
        content = _read(archive, offset + _HEADER_BYTES, size)
        if magic == _DICTIONARY_FRAME_MAGIC:
            content = (
                zstandard.decompress(content)
                if content.startswith(_DATA_FRAME_MAGIC)
                else content
            )
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(content)
            )
        offset += _HEADER_BYTES + size


def _read(archive: memoryview, offset: int, size: int) -> bytes:
    if offset + size > len(archive):
        raise ValueError(f"The archive is cut off in the frame at byte {offset}")
    return bytes(archive[offset : offset + size])


def _read_frame(
    archive: memoryview, offset: int, decompressor: zstandard.ZstdDecompressor
) -> tuple[bytes, int]:
    stream, chunks = decompressor.decompressobj(), []
    while not stream.eof:
        size = max(min(_READ_BYTES, len(archive) - offset), 1)
        chunks.append(stream.decompress(_read(archive, offset, size)))
        offset += size
    return b"".join(chunks), offset - len(stream.unused_data)


def _train_dictionary(
    records: Sequence[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    total_bytes = sum(map(len, records))
    dict_size = min(max(total_bytes // _SAMPLE_RATIO, 1 << 10), _DICTIONARY_BYTES)
    samples = [
        record[:_DICTIONARY_BYTES]
        for record in records[:: total_bytes // (dict_size * _SAMPLE_RATIO) + 1]
    ]
    # Training fails with too few samples, so repeat them for very small archives.
    samples *= -(-16 // len(samples))
    return zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, split_point=1.0, accel=4, level=level
    )
