"""Batch small fixed-size records into one message row per destination.

Each shuffled row costs about 20 bytes and a microsecond, which is too much overhead to pay for every word
in a corpus.
"""

import numpy as np
import pyarrow as pa
import zstandard

from colophon.llm.arrays import run_offsets
from colophon.llm.texts import Texts

MESSAGE_SCHEMA = "address int, sender int, records binary, text binary"


def build_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array with the length of the first field. Wider integers are truncated to their low bits."""
    records = np.zeros(len(next(iter(fields.values()), ())), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def encode_messages(
    sender: int, addresses: np.ndarray, records: np.ndarray, texts: Texts | None = None
) -> pa.Table:
    """Serialize records into one row per address. If texts are given, both records and texts are compressed."""
    order = np.argsort(addresses, kind="stable")
    group_offsets = run_offsets(addresses[order])
    payloads = Texts(
        records.take(order).view(np.uint8), group_offsets * records.itemsize
    ).to_arrow()
    text = pa.nulls(len(payloads), pa.binary())
    if texts is not None:
        texts = texts.take(order)
        payloads = compress_values(payloads)
        text = compress_values(
            Texts(texts.data, texts.offsets[group_offsets]).to_arrow()
        )
    senders = np.full(len(payloads), sender, np.int32)
    columns = [
        addresses[order[group_offsets[:-1]]].astype(np.int32),
        senders,
        payloads,
        text,
    ]
    return pa.table(columns, ["address", "sender", "records", "text"])


def decode_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the records, the sender of each and their text bytes. Either all messages or none must have texts."""
    texts = decompress_values(messages["text"].drop_null())
    payloads = (
        decompress_values(messages["records"])
        if len(texts)
        else Texts.of(messages["records"])
    )
    senders = np.repeat(
        messages["sender"].to_numpy(), payloads.lengths // dtype.itemsize
    )
    return payloads.data.view(dtype), senders, texts.data


def compress_values(values: pa.Array) -> pa.Array:
    """Compress each value with zstd. The shuffle codec has no entropy coder and compresses short text poorly."""
    return pa.array(
        map(zstandard.ZstdCompressor(level=1).compress, values.to_pylist()), pa.binary()
    )


def decompress_values(values: pa.ChunkedArray) -> Texts:
    return Texts.of(
        pa.array(
            map(zstandard.ZstdDecompressor().decompress, values.to_pylist()),
            pa.large_binary(),
        )
    )
