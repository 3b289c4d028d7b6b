"""Byte-level BPE encoding and decoding with a given vocabulary. Neither requires a shuffle."""

import base64
import re
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    slices,
    to_struct_array,
)
from colophon.llm.bpe_merges import PairRanks, merge_pieces
from colophon.llm.frames import broadcast, map_texts, with_struct_fields
from colophon.llm.texts import Texts
from colophon.llm.unicode_classes import post_unicode_16_char_class

# Standard pre-tokenization pattern for byte-level BPE: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Pieces are deduplicated within a batch of this size, so each distinct piece is encoded once.
_ENCODE_BATCH_BYTES = 2 << 20
_DECODE_BATCH_TOKENS = 1 << 20
_NONCHARACTER = chr(0xFFFF)


class Tokenizer:
    """Byte-level BPE tokenizer that uses ranks as token ids and encodes each match of ``pattern`` separately."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairRanks(ranks)
        self._pattern = regex.compile(pattern)
        self._too_new = post_unicode_16_char_class()
        if self._pattern.groups:
            raise ValueError("The split pattern must not have capturing groups")

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: Texts) -> pa.ListArray:
        """Return the token ids of each text."""
        needs_masking = pc.match_substring_regex(
            texts.to_arrow().view(pa.string()), self._too_new
        ).to_pylist()
        matches = list(map(self._split, texts.decoded(), needs_masking))
        pieces = (
            pa.array(list(chain.from_iterable(matches)), pa.string())
            .cast(pa.binary())
            .dictionary_encode()
        )
        ids, starts, counts = self._encode_distinct(pieces.dictionary)
        piece_indices = pieces.indices.to_numpy()
        text_offsets = lengths_to_offsets(counts[piece_indices])[
            lengths_to_offsets(
                np.array([len(text_matches) for text_matches in matches])
            )
        ]
        return to_list_array(
            ids[concat_ranges(starts[piece_indices], counts[piece_indices])],
            text_offsets,
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten()
        id_values = ids.fill_null(-1).to_numpy()
        if ((id_values < 0) | (id_values >= len(self._tokens))).any() or (
            tokens := self._tokens.take(ids)
        ).null_count:
            raise ValueError("A token id is null or not in the vocabulary")
        tokens = Texts.of(tokens)
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        return Texts(tokens.data, tokens.offsets[lengths_to_offsets(counts)]).to_arrow()

    def _split(self, text: str, needs_masking: bool) -> list[str]:
        """Pre-tokenize ``text``, treating letters and digits added after Unicode 16.0 as unassigned."""
        if not needs_masking:
            return self._pattern.findall(text)
        masked = re.sub(self._too_new, _NONCHARACTER, text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _encode_distinct(
        self, pieces: pa.BinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each piece's start offset and token count.

        Pieces that are already in the vocabulary skip the merge step.
        """
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        oov_indices = np.flatnonzero(vocab_ids < 0)
        merged_ids, merged_counts = merge_pieces(
            Texts.of(pieces.take(oov_indices)), self._byte_ids, self._pairs
        )
        starts = np.arange(len(pieces))
        counts = np.ones(len(pieces), np.int64)
        starts[oov_indices], counts[oov_indices] = (
            len(pieces) + lengths_to_offsets(merged_counts)[:-1],
            merged_counts,
        )
        return np.concatenate([vocab_ids, merged_ids]), starts, counts


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``token_ids`` column encoding each full text. Null or empty text yields an empty array.

    Special tokens are treated as ordinary text. Among pairs of equal rank, the leftmost is merged first.
    Letter and digit classes follow the Unicode version of the installed ``regex`` package.
    Rows are encoded independently. Duplicate rows and other columns are preserved, and empty input
    produces empty output.
    """
    tokenizer_bc = broadcast(docs.sparkSession, tokenizer)
    ids = map_texts(
        lambda texts: tokenizer_bc.value.encode(texts),
        "array<int>",
        _ENCODE_BATCH_BYTES,
    )
    return docs.withColumn("token_ids", ids)


def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    A null list decodes to empty bytes. An out-of-vocabulary id fails the job.
    """
    tokenizer_bc = broadcast(df.sparkSession, tokenizer)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slices(
                batch.value_lengths().fill_null(0).to_numpy(), _DECODE_BATCH_TOKENS
            ):
                yield tokenizer_bc.value.decode(batch[chunk])

    return df.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens``, using one Python worker per task instead of two."""
    tokenizer_bc = broadcast(docs.sparkSession, tokenizer)

    def round_trip(texts: Texts) -> pa.StructArray:
        ids = tokenizer_bc.value.encode(texts)
        return to_struct_array(token_ids=ids, decoded=tokenizer_bc.value.decode(ids))

    return with_struct_fields(
        docs,
        map_texts(
            round_trip, "token_ids array<int>, decoded binary", _ENCODE_BATCH_BYTES
        ),
    )
