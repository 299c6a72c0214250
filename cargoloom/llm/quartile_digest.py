"""A locality-sensitive text fingerprint based on TLSH (Oliver, Cheng and Chen, 2013).

Each byte forms six triplets with the next four bytes, and the triplets are hashed into 256 buckets.
The digest has 142 hex digits: a checksum (8), the log-scaled length (2), the first and second quartiles
of the bucket counts as percentages of the third (2 each), and a two-bit code per bucket giving the
quartile of its count.
"""

import math
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.llm.columns import let, with_struct_fields
from cargoloom.llm.workers import map_column_batches, to_utf8_bytes

# Unrelated texts have a distance of about 420 from their buckets alone.
MAX_DISTANCE = 600

_NUM_BUCKETS = 256
_LOOKAHEAD_BYTES = 4
_STRIDE = 65_536
_LENGTH_STEP = 1.25
# The offsets of each triplet's second and third bytes, and a distinct odd multiplier per triplet.
_SECOND, _THIRD = map(list, zip(*combinations(range(1, _LOOKAHEAD_BYTES + 1), 2)))
_HASH_MULTIPLIERS = np.array(
    [[pow(0x9E3779B1, power, 2**32)] for power in range(1, len(_SECOND) + 1)], np.uint32
)

_CHECKSUM = (1, 8)
_LENGTH = (9, 2)
_FIRST_RATIO = (11, 2)
_SECOND_RATIO = (13, 2)
_BODY_START = 15
_DIGEST_DIGITS = 142
_WORD_DIGITS = 8
_LOW_BITS = 0x55555555


def digest(text: Column | str) -> Column:
    """Compute a deterministic digest of the full text, treating null as an empty string."""
    return map_column_batches(
        lambda texts: pa.array(map(_compute_digest, texts.to_pylist()), pa.string()),
        to_utf8_bytes(text),
        "string",
    )


def with_digests(docs: DataFrame) -> DataFrame:
    """Add a `fingerprint` column with the `digest` of `text`. Rows are processed independently."""
    return with_struct_fields(docs, F.struct(digest("text").alias("fingerprint")))


def digest_distance(left: Column, right: Column) -> Column:
    """Return the distance between two digests, from 0 (identical) to `MAX_DISTANCE`, or null if either is null.

    Each bucket adds the absolute difference of its quartile codes, or 6 if they are 0 and 3. Each length step
    adds 2, each percentage point of difference in a quartile ratio adds 0.5, and a checksum mismatch adds 1.
    """
    raw_distance = let(
        F.array(left, right), lambda pair: _raw_distance(pair[0], pair[1])
    )
    return let(
        raw_distance,
        lambda distance: F.when(distance > MAX_DISTANCE, MAX_DISTANCE).otherwise(
            distance
        ),
    )


def digest_similarity(left: Column, right: Column) -> Column:
    """Convert `digest_distance` to a similarity score from 0 to 1, where 1 means identical digests."""
    return 1 - digest_distance(left, right) / MAX_DISTANCE


def _raw_distance(left: Column, right: Column) -> Column:
    def abs_diff(field: tuple[int, int]) -> Column:
        return F.abs(_parse_hex(left, *field) - _parse_hex(right, *field))

    def add_word(acc: Column, start: Column) -> Column:
        left_word = _parse_hex(left, start, _WORD_DIGITS)
        right_word = _parse_hex(right, start, _WORD_DIGITS)
        return acc + let(
            F.array(left_word, right_word),
            lambda pair: _bucket_distance(pair[0], pair[1]),
        )

    header = (
        F.signum(abs_diff(_CHECKSUM))
        + 2 * abs_diff(_LENGTH)
        + (abs_diff(_FIRST_RATIO) + abs_diff(_SECOND_RATIO)) / 2
    )
    return F.aggregate(
        F.sequence(F.lit(_BODY_START), F.lit(_DIGEST_DIGITS), F.lit(_WORD_DIGITS)),
        header,
        add_word,
    )


def _parse_hex(digits: Column, start: Column | int, length: int) -> Column:
    return F.conv(F.substring(digits, start, length), 16, 10).cast("long")


def _bucket_distance(left: Column, right: Column) -> Column:
    """Sum the distances of 16 bit-packed buckets. Codes that differ in both bits are either 0 and 3 or 1 and 2."""
    diff_bits = left.bitwiseXOR(right)
    low = diff_bits.bitwiseAND(_LOW_BITS)
    high = F.shiftright(diff_bits, 1).bitwiseAND(_LOW_BITS)
    both = low.bitwiseAND(high)
    middle_pairs = both.bitwiseAND(left.bitwiseXOR(F.shiftright(left, 1)))
    return (
        F.bit_count(low)
        + 2 * F.bit_count(high)
        + 3 * F.bit_count(both)
        - 5 * F.bit_count(middle_pairs)
    )


def _compute_digest(text: bytes) -> str:
    counts = _bucket_counts(text)
    q1, q2, q3 = quartiles = np.sort(counts)[
        _NUM_BUCKETS // 4 - 1 : -1 : _NUM_BUCKETS // 4
    ].tolist()
    codes = np.searchsorted(quartiles, counts).reshape(-1, 4) @ (64, 16, 4, 1)
    log_length = int(math.log(len(text) + 1, _LENGTH_STEP))
    header = bytes([log_length, 100 * q1 // max(q3, 1), 100 * q2 // max(q3, 1)])
    return (
        f"{zlib.crc32(text):08x}{header.hex()}{codes.astype(np.uint8).tobytes().hex()}"
    )


def _bucket_counts(text: bytes) -> np.ndarray:
    """Count triplets per bucket. The text is zero-padded so that even its last byte starts six triplets."""
    padded = np.frombuffer(text + bytes(_LOOKAHEAD_BYTES), np.uint8)
    counts = np.zeros(_NUM_BUCKETS, np.int64)
    for start in range(0, len(text), _STRIDE):
        end = min(start + _STRIDE, len(text))
        shifted = np.array(
            [
                padded[start + offset : end + offset]
                for offset in range(_LOOKAHEAD_BYTES + 1)
            ],
            np.uint32,
        )
        hashes = (
            shifted[0] << 16 | shifted[_SECOND] << 8 | shifted[_THIRD]
        ) * _HASH_MULTIPLIERS
        counts += np.bincount((hashes >> 24).ravel(), minlength=_NUM_BUCKETS)
    return counts
