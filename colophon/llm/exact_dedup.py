"""Exact deduplication using Grace hash partitioning.

Records are spilled to shared storage and hash-partitioned into buckets by content. A bucket that fits
in memory is deduplicated with an open-addressing hash table, which compares the full content.
Oversized buckets are spilled again and repartitioned with a new hash until every bucket fits.

Before each spill, duplicates that are in memory together are pre-aggregated into one record. A heavily
skewed text (say, a third of all rows) therefore shrinks at every level and never has to fit in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from colophon.llm.arrays import to_list_array, run_offsets
from colophon.llm.frames import (
    split_batches,
    document_id,
    select_one_row_per_key,
    text_bytes,
    text_hash,
)
from colophon.llm.scratch import ScratchStore, get_partition_count, temporary_scratch
from colophon.operators.joins import lookup

BUCKET_BYTES = 16 << 20
_RECORD_OVERHEAD_BYTES = 32
_MEMBER_BYTES = 16
# A bucket fits this many records regardless of size; otherwise two very large duplicates could never be compared.
_LEAST_RECORDS = 8
_BUCKETS_PER_TASK = 4


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, treating null as empty.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the largest id in the group), ``group_size``
    (its row count), ``kept``, the ``text_sha256`` of the lowercased text, and a ``text_hash`` that
    distinguishes rows with the same id. A null ``doc_id`` sorts lowest, and all rows tied for the largest
    id are marked ``kept``. A task holds at most ``bucket_bytes``, or eight records of any length.
    Other columns are ignored, and empty input returns no rows.
    """
    member = F.struct(document_id(), text_hash()).alias("member")
    rows = docs.select(
        member, text_bytes().alias("content"), document_id().alias("keep_id")
    )
    rows = rows.withColumn("group_size", F.lit(1).cast("long"))

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "content", bucket_bytes):
            lowercased = pc.ascii_lower(chunk["content"].view(pa.string())).view(
                pa.binary()
            )
            yield from _combine_duplicates(
                pa.table(chunk).drop("content").append_column("content", lowercased)
            ).to_batches()

    with temporary_scratch(docs.sparkSession) as spills:
        records = rows.mapInArrow(
            pre_aggregate, _record_schema("struct<doc_id: long, text_hash: long>")
        )
        results = ScratchStore(docs.sparkSession).store(
            _resolve(records, spills, bucket_bytes, level=0)
        )
    is_kept = F.col("member.doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return results.select(
        "member.doc_id",
        "keep_id",
        "group_size",
        is_kept,
        "text_sha256",
        "member.text_hash",
    )


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return exactly one unchanged row per duplicate group, choosing one with the largest ``doc_id``."""
    dedup_results = find_exact_duplicates(docs, bucket_bytes)
    candidates = dedup_results.filter("kept").groupBy("doc_id", "text_sha256")
    return select_one_row_per_key(
        docs, dedup_results, candidates.agg(F.min("text_hash").alias("text_hash"))
    )


def find_representatives(contents: pa.BinaryArray, hashes: np.ndarray) -> np.ndarray:
    """Map each value to the index of its duplicate group's representative, using a linear-probing hash table."""
    table_size = 1 << (2 * len(contents)).bit_length()
    table = np.full(table_size, -1)
    representatives = np.empty(len(contents), np.int64)
    pending = np.arange(len(contents))
    slots = (hashes % table_size).astype(np.int64)
    while len(pending):
        is_free = table[slots] < 0
        table[slots[is_free]] = pending[is_free]
        representatives[pending] = candidates = table[slots]
        is_resolved = candidates == pending
        hash_matches = np.flatnonzero(
            ~is_resolved & (hashes[candidates] == hashes[pending])
        )
        is_resolved[hash_matches] = pc.equal(
            contents.take(pending[hash_matches]),
            contents.take(candidates[hash_matches]),
        )
        pending = pending[~is_resolved]
        slots = (slots[~is_resolved] + 1) % table_size
    return representatives


def _resolve(
    records: DataFrame, spills: ScratchStore, capacity: int, level: int
) -> DataFrame:
    """Recursively resolve each ``member`` to its group's ``keep_id``, ``group_size`` and ``text_sha256``."""
    record_bytes = (
        F.length("content") + F.size("members") * _MEMBER_BYTES + _RECORD_OVERHEAD_BYTES
    )
    metadata_columns = {
        "record": F.monotonically_increasing_id(),
        "hash": F.xxhash64(F.lit(level), "content"),
        "weight": F.least(record_bytes, F.lit(capacity // _LEAST_RECORDS)),
    }
    spilled, total_weight = spills.store_and_sum(
        records.withColumns(metadata_columns), F.col("weight")
    )
    # Target a 50% load factor so that few buckets overflow by chance.
    buckets = get_partition_count(records.sparkSession, total_weight, capacity // 2)
    spilled = spilled.withColumn("bucket", F.pmod("hash", F.lit(buckets)).cast("int"))
    bucket_loads = spilled.groupBy("bucket").agg(
        F.ceil(F.sum("weight") / capacity).alias("loads")
    )
    oversized_buckets, oversized_count = spills.store_and_sum(
        bucket_loads.filter("loads > 1")
    )
    if not oversized_count:
        return _find_bucket_duplicates(spilled, buckets)

    with_loads = lookup(spilled, oversized_buckets, ["bucket"], "left")
    salt = F.pmod(F.xxhash64("record"), "loads").alias("share")
    overflow = with_loads.filter("loads IS NOT NULL")
    salted = overflow.select(
        "bucket",
        salt,
        F.col("record").alias("member"),
        "content",
        "keep_id",
        "group_size",
    )
    combined = salted.groupBy("bucket", "share").applyInArrow(
        _combine_duplicates, _record_schema("long")
    )
    overflow_results = _resolve(
        combined, spills, capacity, level + 1
    ).withColumnRenamed("member", "record")
    members = spilled.select("record", F.explode("members").alias("member"))
    bucket_results = _find_bucket_duplicates(
        with_loads.filter("loads IS NULL"), buckets
    )
    return bucket_results.unionByName(
        members.join(overflow_results, "record").drop("record")
    )


def _find_bucket_duplicates(spilled: DataFrame, buckets: int) -> DataFrame:
    digest = F.sha2("content", 256).alias("text_sha256")
    records = spilled.select(
        "bucket", "content", "members", "keep_id", "group_size", digest
    )
    schema = records.drop("bucket", "content").schema.toNullable()

    def resolve_bucket(bucket: pa.Table) -> pa.Table:
        order, group_offsets, keep_ids, group_sizes = _group_by_content(bucket)
        group_indices = np.repeat(np.arange(len(group_sizes)), np.diff(group_offsets))
        columns = [
            bucket["members"].take(order),
            keep_ids.take(group_indices),
            group_sizes[group_indices],
        ]
        return pa.table([*columns, bucket["text_sha256"].take(order)], schema.names)

    num_partitions = get_partition_count(
        spilled.sparkSession, buckets, _BUCKETS_PER_TASK
    )
    # Assign buckets round-robin; hash partitioning would give some tasks several times the average load.
    results = (
        records.repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(resolve_bucket, schema)
    )
    return results.select(
        F.explode("members").alias("member"), "keep_id", "group_size", "text_sha256"
    )


def _record_schema(member_type: str) -> str:
    return (
        f"content binary, keep_id long, group_size long, members array<{member_type}>"
    )


def _combine_duplicates(rows: pa.Table) -> pa.Table:
    """Aggregate rows into one record per distinct content, collecting their ``member`` values into a list."""
    order, group_offsets, keep_ids, group_sizes = _group_by_content(rows)
    members = to_list_array(rows["member"].take(order).combine_chunks(), group_offsets)
    content = rows["content"].take(order[group_offsets[:-1]])
    return pa.table(
        {
            "content": content,
            "keep_id": keep_ids,
            "group_size": group_sizes,
            "members": members,
        }
    )


def _group_by_content(
    rows: pa.Table,
) -> tuple[np.ndarray, np.ndarray, pa.ChunkedArray, np.ndarray]:
    """Return sort indices that group rows by content, along with the groups' offsets, largest ids and sizes."""
    contents = rows["content"].combine_chunks()
    hashes = np.array(
        [xxh3_64_intdigest(content) for content in contents.to_pylist()], np.uint64
    )
    representatives = find_representatives(contents, hashes)
    sort_keys = pa.table({"holder": representatives, "keep_id": rows["keep_id"]})
    order = pc.sort_indices(
        sort_keys, [("holder", "ascending"), ("keep_id", "descending")]
    ).to_numpy()
    group_offsets = run_offsets(representatives[order])
    group_sizes = np.add.reduceat(
        rows["group_size"].to_numpy()[order], group_offsets[:-1]
    )
    return (
        order,
        group_offsets,
        rows["keep_id"].take(order[group_offsets[:-1]]),
        group_sizes,
    )
