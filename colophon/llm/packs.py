"""Partition documents into *packs* of a few megabytes that exchange messages to find duplicate windows.

The texts are shuffled into packs once, and every search pass reuses that shuffle output.
A search ends by sending ``VERDICT`` records to the packs, which merge duplicate windows into maximal spans.
Identical rows hash to the same pack, so they are collapsed into one row with a count if they could overflow it.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from colophon.llm.arrays import to_list_array, concat_ranges, slices, to_struct_array
from colophon.llm.frames import document_id, text_bytes
from colophon.llm.parcels import (
    MESSAGE_SCHEMA,
    decode_messages,
    decompress_values,
    compress_values,
)
from colophon.llm.scratch import get_partition_count
from colophon.llm.texts import Texts

PACK_BYTES = 4 << 20
# A run of windows, indexed from the start of its pack, that inherits the duplicate status of the identical run at ``source``.
VERDICT = np.dtype([("first", "<i4"), ("windows", "<i2"), ("source", "<i4")])
# Sentinel ``source`` for windows that are confirmed duplicates.
REPEATED = -1

_ADDRESSES_PER_TASK = 2
_COPIES_PER_BLOCK = 500
_WINDOWS_PER_STEP = 1 << 19
_RESULT_SCHEMA = "doc_id long, n_units long, spans array<struct<start: long, end: long>>, kept binary, copies long"


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts tokenized into units (words or bytes). Text ``i`` has units ``bounds[i]:bounds[i + 1]``.

    ``offsets`` holds the byte offset of each unit in ``texts.data``, or is None if units are bytes.
    """

    texts: Texts
    bounds: np.ndarray
    offsets: np.ndarray | None = None

    def positions(self, unit_indices: np.ndarray) -> np.ndarray:
        return unit_indices if self.offsets is None else self.offsets[unit_indices]

    def text_numbers(self, unit_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, unit_indices, "right") - 1


class Pack:
    """The documents of one partition, sorted so that their order is deterministic across passes and task retries."""

    def __init__(self, rows: pa.Table, tokenize: Callable[[Texts], TokenizedTexts]):
        self._rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.address = rows["address"][0].as_py()
        self.doc_ids = self._rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self.units = tokenize(decompress_values(self._rows["text"]))

    def cleaned(self, verdicts: np.ndarray, window: int) -> pa.Table:
        """Return the documents with every unit covered by a duplicate window removed."""
        units, texts = self.units, self.units.texts
        starts, ends = self._covered_runs(self._repeated_windows(verdicts), window)
        text_indices = units.text_numbers(starts)
        span_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        spans = to_struct_array(
            start=starts - units.bounds[text_indices],
            end=ends - units.bounds[text_indices],
        )

        boundaries = units.positions(np.column_stack([starts, ends]).ravel())
        segment_lengths = np.diff(boundaries, prepend=0, append=len(texts.data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        removed_before = np.append(0, np.cumsum(segment_lengths[1::2]))[span_offsets]
        deduplicated = Texts(texts.data[keep_mask], texts.offsets - removed_before)
        columns = [
            self._rows["doc_id"],
            np.diff(units.bounds),
            to_list_array(spans, span_offsets),
            deduplicated.to_arrow(),
        ]
        return pa.table(
            [*columns, self._rows["copies"]],
            ["doc_id", "n_units", "spans", "kept", "copies"],
        )

    def _repeated_windows(self, verdicts: np.ndarray) -> np.ndarray:
        is_duplicate = np.zeros(self.units.bounds[-1] + 1, bool)
        is_direct = verdicts["source"] == REPEATED
        for batch in _split_into_batches(verdicts[is_direct]):
            is_duplicate[concat_ranges(batch["first"], batch["windows"])] = True
        # Source references can chain, one hop per search round, so propagate until convergence.
        indirect_batches = _split_into_batches(verdicts[~is_direct])
        previous_count = 0
        while (duplicate_count := np.count_nonzero(is_duplicate)) > previous_count:
            previous_count = duplicate_count
            for batch in indirect_batches:
                source_is_duplicate = is_duplicate[
                    concat_ranges(batch["source"], batch["windows"])
                ]
                is_duplicate[
                    concat_ranges(batch["first"], batch["windows"])[source_is_duplicate]
                ] = True
        return is_duplicate

    def _covered_runs(
        self, is_duplicate: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        is_change = np.diff(is_duplicate, prepend=False)
        is_change[self.units.bounds] = True
        changes = np.flatnonzero(is_change)
        runs = np.flatnonzero(is_duplicate[changes])
        starts = changes[runs]
        ends = changes[runs + 1] + window - 1
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
            np.diff(self.units.text_numbers(starts)) > 0
        )
        return starts[is_boundary[:-1]], ends[is_boundary[1:]]


class TextPartitions:
    """Texts hash-partitioned into ``count`` packs, keyed by ``address``. Each method applies ``func`` per key in one pass."""

    def __init__(
        self,
        texts: DataFrame,
        tokenize: Callable[[Texts], TokenizedTexts],
        total_bytes: int,
        pack_bytes: int,
    ):
        self.total_bytes = total_bytes
        self._split = tokenize
        self.count = get_partition_count(texts.sparkSession, total_bytes, pack_bytes)
        partition_id = F.pmod(F.hash("doc_id", "text"), F.lit(self.count)).alias(
            "address"
        )
        compressed_text = F.arrow_udf(compress_values, "binary")("text").alias("text")
        self._packs = self._by_address(
            texts.select(partition_id, "doc_id", "copies", compressed_text)
        )

    def ask(self, func: Callable[[Pack], pa.Table]) -> DataFrame:
        """Apply ``func`` to each pack and return the messages it emits."""
        tokenize = self._split
        return self._packs.applyInArrow(
            lambda rows: func(Pack(rows, tokenize)), MESSAGE_SCHEMA
        )

    def relay(
        self, messages: DataFrame, func: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        """Apply ``func`` to each partition's incoming messages and return those it emits. Does not read the texts."""
        return self._by_address(messages).applyInArrow(
            lambda received: func(received), MESSAGE_SCHEMA
        )

    def deliver(
        self,
        messages: DataFrame,
        func: Callable[[Pack, pa.Table], pa.Table],
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Cogroup each pack with its incoming messages and return the rows that ``func`` produces."""
        tokenize = self._split
        cogrouped = self._packs.cogroup(self._by_address(messages))
        return cogrouped.applyInArrow(
            lambda rows, received: func(Pack(rows, tokenize), received), schema
        )

    def _by_address(self, rows: DataFrame) -> GroupedData:
        n_tasks = get_partition_count(
            rows.sparkSession, self.count, _ADDRESSES_PER_TASK
        )
        return rows.repartitionById(n_tasks, "address").groupBy("address")


def remove_duplicate_spans(
    docs: DataFrame,
    tokenize: Callable[[Texts], TokenizedTexts],
    search: Callable[[TextPartitions], DataFrame],
    window: int,
    pack_bytes: int,
) -> DataFrame:
    """Remove the duplicate windows found by ``search``, which must return messages of ``VERDICT`` records.

    Returns one row per document: ``doc_id``, ``n_units``, the removed ``spans`` in units, and the ``kept`` bytes.
    """
    texts = docs.select(document_id(), text_bytes())
    id_stats = texts.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.sum(F.length("text") + 16).alias("bytes")
    )
    total_bytes, max_duplicate_id_bytes = id_stats.selectExpr(
        "sum(bytes)", "max(bytes) FILTER (WHERE rows > 1)"
    ).first()

    def clean_pack(pack: Pack, messages: pa.Table) -> pa.Table:
        return pack.cleaned(decode_messages(messages, VERDICT)[0], window)

    def deduplicate(rows: DataFrame) -> DataFrame:
        partitions = TextPartitions(rows, tokenize, total_bytes or 0, pack_bytes)
        return partitions.deliver(search(partitions), clean_pack, _RESULT_SCHEMA)

    if (max_duplicate_id_bytes or 0) <= pack_bytes:
        return deduplicate(texts.withColumn("copies", F.lit(1).cast("long"))).drop(
            "copies"
        )
    return _expand_copies(
        deduplicate(texts.groupBy("doc_id", "text").agg(F.count("*").alias("copies")))
    )


def _expand_copies(rows: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, rebalancing blocks of copies first so that no single task writes them all."""
    blocks = rows.selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {_COPIES_PER_BLOCK}L)) AS done"
    ).hint("rebalance")
    copies = blocks.selectExpr(
        "*", f"explode(sequence(1L, least(copies - done, {_COPIES_PER_BLOCK}))) AS copy"
    )
    return copies.drop("copies", "done", "copy")


def _split_into_batches(verdicts: np.ndarray) -> list[np.ndarray]:
    return [verdicts[part] for part in slices(verdicts["windows"], _WINDOWS_PER_STEP)]
