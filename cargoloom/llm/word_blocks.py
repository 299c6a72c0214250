"""Store a corpus as dictionary-encoded blocks of documents, with one dictionary per block.

Word counts and lookups then shuffle one row per block and distinct word, about a tenth of the token
count, and even the most frequent word has at most one row per block.

Texts are ASCII-lowercased, split into tokens on ASCII whitespace and terminated with `END_TOKEN`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.llm.workers import chunk_by_size, map_batches, to_utf8_bytes
from cargoloom.session import scratch_table

END_TOKEN = ""
DOCUMENT_FIELDS = "doc_ids array<long>, is_training array<boolean>, lengths array<long>"

_BLOCK_BYTES = 24 * 1024 * 1024


def build_word_blocks(
    docs: DataFrame, is_training: Column, block_bytes: int = _BLOCK_BYTES
) -> DataFrame:
    """Materialize one row per `block` of roughly `block_bytes` bytes of text.

    Each row holds the document metadata (`DOCUMENT_FIELDS`), the distinct `words`, their frequencies in the
    training documents (`counts`), and the `tokens` of all documents as packed indices into `words`.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(is_training, F.lit(False)).alias("is_training"),
        to_utf8_bytes("text").alias("text"),
    )
    schema = (
        f"{DOCUMENT_FIELDS}, words array<string>, counts array<long>, tokens binary"
    )
    blocks = map_batches(
        texts, partial(_encode_partition, block_bytes=block_bytes), schema
    )
    return scratch_table(blocks.withColumn("block", F.monotonically_increasing_id()))


def single_row_batch(**fields: bytes | np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a single-row record batch, converting each array to a list value."""
    return pa.record_batch(
        {
            name: (
                pa.array([value])
                if isinstance(value, bytes)
                else pa.ListArray.from_arrays([0, len(value)], value)
            )
            for name, value in fields.items()
        }
    )


def pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress unsigned integers below 2^32, exploiting their mostly zero high-order bytes."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), level=1
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decompress integers encoded by `pack`."""
    return (
        np.stack(
            np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1), axis=1
        )
        .view("<u4")
        .ravel()
    )


def _encode_partition(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    yield from map(
        _encode_block, chunk_by_size(batches, lambda batch: batch.nbytes, block_bytes)
    )
    # Workers are reused, so Arrow's memory pool would otherwise retain several times the block size across later tasks.
    pa.default_memory_pool().release_unused()


def _encode_block(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    docs = pa.Table.from_batches(chunk)
    tokens = pa.chunked_array([_tokens(batch["text"]) for batch in chunk])
    lengths = pc.list_value_length(tokens).to_numpy().astype(np.int64)
    encoded = pc.list_flatten(tokens).dictionary_encode().combine_chunks()
    word_indices = encoded.indices.to_numpy()
    is_training = docs["is_training"].to_numpy()
    return single_row_batch(
        doc_ids=docs["doc_id"].combine_chunks(),
        is_training=is_training,
        lengths=lengths,
        words=encoded.dictionary,
        counts=np.bincount(
            word_indices[np.repeat(is_training, lengths)],
            minlength=len(encoded.dictionary),
        ),
        tokens=pack(word_indices),
    )


def _tokens(texts: pa.Array) -> pa.ListArray:
    """Tokenize texts. Appending a space and left-trimming makes the split end in one empty token, `END_TOKEN`."""
    padded = pc.binary_join_element_wise(texts, b"", b" ").view(pa.string())
    return pc.ascii_split_whitespace(pc.ascii_lower(pc.ascii_ltrim_whitespace(padded)))
