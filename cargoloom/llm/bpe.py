"""Byte-level BPE encoding and decoding using a given rank table.

Texts are split into pre-tokens, and each distinct pre-token in a batch is looked up in two tiers. A minimal
perfect hash resolves those that match a single token. The rest are merged from their bytes, lowest
rank first, using a heap over a linked list, which takes O(n log n) time for n bytes.
"""

import base64
import os
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoloom.llm.columns import with_struct_fields
from cargoloom.llm.perfect_hash import PerfectHash
from cargoloom.llm.workers import (
    map_column_batches,
    broadcast,
    chunk_by_size,
    lengths_to_offsets,
    to_utf8_bytes,
)

# Pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

_MAX_CACHED_PIECES = 2**19
_MAX_CACHED_PIECE_BYTES = 48
_ENCODE_CHUNK_SIZE = 2 * 1024 * 1024
_ID_BYTES = 4


def read_ranks(
    file_name: str = MULTILINGUAL_RANKS, folder: str | None = None
) -> dict[bytes, int]:
    """Read a file with a Base64-encoded token and its rank on each line. `folder` defaults to `$TOKENIZER_DIR`."""
    lines = (
        Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


class Tokenizer:
    """A byte-level BPE tokenizer built from a vocabulary and a pre-tokenization pattern. A token's rank is its id."""

    def __init__(self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a token for each of the 256 bytes."
            )
        self._merger = _MergeCache(ranks)
        self._splitter = regex.compile(split_pattern)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._hash = PerfectHash.build(list(ranks))
        self._slot_ids = np.empty(len(ranks), np.int32)
        self._slot_ids[self._hash.slots(list(ranks))] = list(ranks.values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids."""
        return pa.concat_arrays(
            [
                self._encode(chunk)
                for chunk in chunk_by_size(texts.to_pylist(), len, _ENCODE_CHUNK_SIZE)
            ]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, returning null if the list is null or contains an invalid id."""
        flat_ids = ids.flatten()
        in_range_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
            ),
            flat_ids,
            None,
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._tokens.take(in_range_ids), mask=ids.is_null()
            ),
            b"",
        )

    def _encode(self, texts: list[bytes]) -> pa.ListArray:
        pieces_per_text = [
            pa.array(self._splitter.findall(text.decode(errors="replace")), pa.binary())
            for text in texts
        ]
        pieces = pa.concat_arrays(pieces_per_text).dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(
                lengths_to_offsets(
                    [len(text_pieces) for text_pieces in pieces_per_text]
                )
            ),
            ids.values,
        )

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        candidate_ids = self._slot_ids[self._hash.slots(pieces.to_pylist())]
        is_miss = pc.not_equal(self._tokens.take(candidate_ids), pieces).to_numpy(
            zero_copy_only=False
        )
        merged = [self._merger[piece] for piece in pieces.filter(is_miss).to_pylist()]
        lengths = np.ones(len(pieces), np.intp)
        lengths[is_miss] = np.fromiter(map(len, merged), np.intp) // _ID_BYTES
        ids = np.repeat(candidate_ids, lengths)
        ids[np.repeat(is_miss, lengths)] = np.frombuffer(b"".join(merged), np.int32)
        return pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids)


class _MergeCache(dict):
    """A bounded cache from pre-tokens to packed token ids, computed on demand. Only short pre-tokens are cached."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)

    def __missing__(self, piece: bytes) -> bytes:
        packed_ids = _byte_pair_merge(piece, self._ranks.get)
        if len(self) >= _MAX_CACHED_PIECES:
            # Evict the newer half, since frequent pre-tokens tend to be cached first.
            for _ in range(_MAX_CACHED_PIECES // 2):
                self.popitem()
        if len(piece) <= _MAX_CACHED_PIECE_BYTES:
            self[piece] = packed_ids
        return packed_ids


def _byte_pair_merge(piece: bytes, get_rank: Callable[[bytes], int | None]) -> bytes:
    """Merge a pre-token's bytes into packed ids. Parts are linked by start offset; ties go to the leftmost pair."""
    size = len(piece)
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(piece[pos : pos + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if not 0 < middle < size or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))
    ids = [get_rank(piece[start:end]) for start, end in enumerate(next_start) if end]
    return pack(f"{len(ids)}i", *ids)


def encode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize the full `text` of each row, adding `token_ids` and `n_tokens` columns without a shuffle.

    Null text produces no tokens. Special-token strings are treated as ordinary text. Invalid UTF-8
    bytes are encoded as the replacement character.
    """
    tokenizer_bc = broadcast(df.sparkSession, tokenizer)
    ids = map_column_batches(
        lambda texts: tokenizer_bc.value.encode(texts),
        to_utf8_bytes("text"),
        "array<int>",
    )
    return with_struct_fields(df, F.struct(ids.alias("token_ids"))).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, which is null if the array is null or has an invalid id."""
    tokenizer_bc = broadcast(df.sparkSession, tokenizer)
    return df.withColumn(
        "decoded",
        map_column_batches(
            lambda ids: tokenizer_bc.value.decode(ids), F.col("token_ids"), "binary"
        ),
    )
