"""Represent sets of topic offsets as bitmaps.

Offsets within a partition are nearly consecutive, so 64 of them fit into one (block, bits) row. These
rows can be partially aggregated before a shuffle, and duplicate deliveries set the same bit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_SHIFT = 6
_SEGMENT_SHIFT = 17


def offset_block() -> Column:
    """Return the index of the 64-offset block that contains the message."""
    return F.shiftright("kafka_offset", BLOCK_SHIFT).alias("offset_block")


def offset_segment() -> Column:
    """Return the index of the message's 131,072-offset segment. Windows span a segment, never a whole partition."""
    return F.shiftright("kafka_offset", _SEGMENT_SHIFT).alias("stretch")


def offset_bit() -> Column:
    """Return the bitmask for the message's offset within its block."""
    return F.expr(f"shiftleft(1L, int(kafka_offset & {2**BLOCK_SHIFT - 1}))")


def count_distinct_messages() -> Column:
    """Count the distinct messages in rows grouped by topic partition and block."""
    return F.bit_count(F.bit_or(offset_bit()))
