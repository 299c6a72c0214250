"""Detect messages in a micro-batch that a job has already consumed.

Usually each partition continues above its high watermark (its highest consumed offset), so no lookup
is needed. Only messages at or below it are checked against the ledger, a table that stores all
consumed offsets as bitmaps.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.functions.offsets import BLOCK_SHIFT, offset_block
from cargoloom.operators.deliveries import OFFSET_BLOCK_KEY, is_in_bitmap
from cargoloom.schemas import TOPIC_PARTITION


class OffsetSpan(NamedTuple):
    """The inclusive offset range, row count and arrival time range of one topic partition within a batch."""

    partition: str
    first: int
    last: int
    rows: int
    oldest_us: int
    newest_us: int

    @property
    def length(self) -> int:
        return self.last - self.first + 1


def collect_spans(df: DataFrame) -> list[OffsetSpan]:
    """Return one offset span for each topic partition in `df`."""
    arrival_us = F.unix_micros("kafka_timestamp")
    spans_df = df.groupBy(_partition_key()).agg(
        F.min("kafka_offset"),
        F.max("kafka_offset"),
        F.count("*"),
        F.min(arrival_us),
        F.max(arrival_us),
    )
    return sorted(OffsetSpan(*row) for row in spans_df.collect())


def with_spans(df: DataFrame, spans: Sequence[OffsetSpan]) -> DataFrame:
    """Add a `span` struct for each row's partition, null if it has none. Broadcasts only one row per partition.

    Besides `first` and `last`, the struct has `start`, the cumulative length of the preceding spans.
    """
    starts = accumulate((span.length for span in spans), initial=0)
    spans_json = json.dumps(
        [{**span._asdict(), "start": start} for span, start in zip(spans, starts)]
    )
    spans_array = F.from_json(
        F.lit(spans_json),
        "array<struct<partition: string, first: bigint, last: bigint, start: bigint>>",
    )
    spans_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(spans_array).alias("span")
    )
    return df.join(
        F.broadcast(spans_df), _partition_key() == F.col("span.partition"), "left"
    )


def find_overlapping_spans(
    spans: Sequence[OffsetSpan], high_watermarks: Mapping[str, int]
) -> list[OffsetSpan]:
    """Return the spans that start at or below their partition's high watermark, truncated to that offset."""
    return [
        span._replace(last=min(span.last, high_watermarks[span.partition]))
        for span in spans
        if span.partition in high_watermarks
        and span.first <= high_watermarks[span.partition]
    ]


def advance_high_watermarks(
    spans: Sequence[OffsetSpan], high_watermarks: Mapping[str, int]
) -> dict[str, int]:
    """Return each partition's high watermark after consuming `spans`."""
    return {
        **high_watermarks,
        **{
            span.partition: max(
                span.last, high_watermarks.get(span.partition, span.last)
            )
            for span in spans
        },
    }


def ledger_name(job: str) -> str:
    """Return the name of the warehouse table that stores a job's offset ledger."""
    return f"_offsets/{job}"


def drop_consumed(
    df: DataFrame, overlaps: Sequence[OffsetSpan], ledger: DataFrame
) -> DataFrame:
    """Drop rows already in the ledger. Only overlapping spans are joined, and each block matches at most 64 rows."""
    consumed_bitmaps = (
        with_spans(
            ledger.filter(
                F.col("offset_block")
                >= min(span.first for span in overlaps) >> BLOCK_SHIFT
            ),
            overlaps,
        )
        .filter(
            f"offset_block BETWEEN shiftright(span.first, {BLOCK_SHIFT}) AND shiftright(span.last, {BLOCK_SHIFT})"
        )
        .groupBy(*OFFSET_BLOCK_KEY)
        .agg(F.bit_or("offset_bits").alias("offset_bits"))
    )
    annotated_df = with_spans(df, overlaps)
    is_in_overlap = F.expr("coalesce(kafka_offset <= span.last, false)")
    unconsumed_df = (
        annotated_df.filter(is_in_overlap)
        .select("*", offset_block())
        .join(consumed_bitmaps.hint("merge"), OFFSET_BLOCK_KEY, "left")
        .filter(~is_in_bitmap())
    )
    return (
        annotated_df.filter(~is_in_overlap)
        .select(*df.columns)
        .union(unconsumed_df.select(*df.columns))
    )


def _partition_key() -> Column:
    return F.concat_ws(":", *TOPIC_PARTITION)
