"""Filter and deduplicate messages by ID while avoiding payload shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.functions.offsets import offset_bit, offset_block
from cargoloom.operators.skew import Lookup
from cargoloom.schemas import MESSAGE_ID, TOPIC_PARTITION

OFFSET_BLOCK_KEY = [*TOPIC_PARTITION, "offset_block"]


def build_offset_bitmaps(df: DataFrame) -> DataFrame:
    """Aggregate Kafka offsets into one `offset_bits` bitmap per topic partition and offset block."""
    return df.groupBy(*TOPIC_PARTITION, offset_block()).agg(
        F.bit_or(offset_bit()).alias("offset_bits")
    )


def is_in_bitmap() -> Column:
    """Check whether a message's offset bit is set, after joining to `build_offset_bitmaps` on its offset block."""
    return F.zeroifnull("offset_bits").bitwiseAND(offset_bit()) != 0


def filter_by_message_ids(df: DataFrame, message_ids: DataFrame) -> DataFrame:
    """Keep rows matching `message_ids`. The ID bitmaps can usually be broadcast, which avoids shuffling `df`."""
    joined = Lookup(build_offset_bitmaps(message_ids), OFFSET_BLOCK_KEY).join(
        df.select("*", offset_block()), spread_by=["kafka_offset"]
    )
    return joined.filter(is_in_bitmap()).select(*df.columns)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Remove duplicate messages. Redeliveries are detected by ID, so only their payloads are shuffled.

    Falls back to shuffling all messages if the duplicate bitmaps are too large to broadcast.
    """
    duplicate_lookup = Lookup(
        build_offset_bitmaps(messages.groupBy(*MESSAGE_ID).count().filter("count > 1")),
        OFFSET_BLOCK_KEY,
    )
    if not duplicate_lookup.is_broadcast:
        return messages.distinct()
    joined = duplicate_lookup.join(
        messages.select("*", offset_block()), spread_by=["kafka_offset"], how="left"
    )
    unique, duplicates = (
        joined.filter(condition).select(*messages.columns)
        for condition in (~is_in_bitmap(), is_in_bitmap())
    )
    return unique.union(duplicates.distinct())
