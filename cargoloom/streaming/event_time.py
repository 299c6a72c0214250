"""Event-time processing: finalized hourly aggregates and an audit of how much lateness they must allow."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargoloom.functions import measures as m
from cargoloom.functions.offsets import offset_segment
from cargoloom.functions.times import HOUR_US, MINUTE_US, parse_event_time, utc_hour
from cargoloom.operators.events import POSITION_COLUMNS, good_events
from cargoloom.operators.rows import evaluate_once
from cargoloom.schemas import TOPIC_PARTITION
from cargoloom.session import cached
from cargoloom.sinks.warehouse import Warehouse
from cargoloom.streaming.keyed import KeyedTable
from cargoloom.streaming.progress import read_committed_table
from cargoloom.streaming.runner import MicroBatch, Run, for_new_messages

CLOSED_HOURS = "closed_hours"
OPEN_HOURS = "open_hours"
UNTIMELY_EVENTS = "untimely_events"
OUT_OF_ORDER_STATS = KeyedTable(
    "partition_disorder",
    key=TOPIC_PARTITION,
    summed=("messages", "timeless", "out_of_order", "beyond_two_hours"),
    greatest=("max_lateness_us", "newest_event_us"),
)

# How far a producer's clock may run ahead of the broker's before its event times are treated as invalid.
MAX_CLOCK_SKEW_MINUTES = 1

_HOUR_SUMS = ("shipment_count", "total_sales")


def start_closed_hours(run: Run, lateness_minutes: int = 120) -> StreamingQuery:
    """Append each finalized event-time hour to CLOSED_HOURS, and excluded events to UNTIMELY_EVENTS.

    Lateness is measured against each message's own arrival time, so it does not depend on batch boundaries
    and a fast producer clock cannot close windows early. The only state is the totals of the open windows.
    If batches are in arrival order, no window closes while it can still receive events; otherwise a message
    whose window has already closed is also routed to UNTIMELY_EVENTS.
    """
    close_after_us = HOUR_US + (lateness_minutes + MAX_CLOCK_SKEW_MINUTES) * MINUTE_US

    def is_closed(hour: Column, max_event_us: int | None) -> Column:
        return F.coalesce(
            F.unix_micros(hour) + close_after_us <= F.lit(max_event_us), F.lit(False)
        )

    def process_batch(batch: MicroBatch) -> None:
        hour = utc_hour("event_time")
        max_event_us = batch.notes.get("newest_event_us")
        df = batch.rows.withColumn(
            "reason",
            F.coalesce("reason", F.when(is_closed(hour, max_event_us), "hour_closed")),
        )
        on_time_events = df.filter("reason IS NULL")
        max_event_us = on_time_events.agg(
            F.greatest(F.max(F.unix_micros("event_time")), F.lit(max_event_us))
        ).first()[0]
        partials = on_time_events.select(hour, F.lit(1).cast("bigint"), "sales").toDF(
            "hour_timestamp", *_HOUR_SUMS
        )
        if batch.previous_stamp:
            partials = partials.unionByName(batch.kept(OPEN_HOURS))
        with cached(
            partials.groupBy("hour_timestamp").agg(*m.summed(*_HOUR_SUMS))
        ) as totals:
            is_final = is_closed(F.col("hour_timestamp"), max_event_us)
            batch.append_all(
                {
                    CLOSED_HOURS: totals.filter(is_final),
                    UNTIMELY_EVENTS: df.filter("reason IS NOT NULL"),
                }
            )
            batch.keep(OPEN_HOURS, totals.filter(~is_final))
        batch.notes["newest_event_us"] = max_event_us

    return for_new_messages(
        run,
        CLOSED_HOURS,
        process_batch,
        narrow=partial(_with_exclusion_reason, lateness_minutes=lateness_minutes),
    )


def start_disorder_audit(run: Run) -> StreamingQuery:
    """Track how far events lag behind their partition's running maximum event time; read with `disorder`.

    Batches must be in offset order per partition, as a topic delivers them; the job fails rather than miscount.
    """

    def process_batch(batch: MicroBatch) -> None:
        if not batch.follows_offsets:
            raise ValueError(
                "The audit needs each partition's messages in offset order."
            )
        prior_stats = (
            batch.warehouse.read(OUT_OF_ORDER_STATS.name, batch.previous_stamp)
            if batch.previous_stamp
            else None
        )
        updates = (
            _with_lateness(batch.rows, prior_stats)
            .groupBy(*TOPIC_PARTITION)
            .agg(
                m.row_count("messages"),
                F.count_if(F.isnull("event_us")).alias("timeless"),
                F.count_if(F.col("lateness_us") > 0).alias("out_of_order"),
                F.count_if(F.col("lateness_us") > 2 * HOUR_US).alias(
                    "beyond_two_hours"
                ),
                F.max("lateness_us").alias("max_lateness_us"),
                F.max("event_us").alias("newest_event_us"),
            )
        )
        OUT_OF_ORDER_STATS.upsert(batch, updates)

    return for_new_messages(
        run, OUT_OF_ORDER_STATS.name, process_batch, narrow=_with_valid_event_time
    )


def disorder(warehouse: Warehouse) -> DataFrame:
    """Return each topic partition's total, invalid-timestamp and out-of-order message counts and maximum lateness."""
    return read_committed_table(warehouse, OUT_OF_ORDER_STATS.name).drop(
        "newest_event_us"
    )


def _with_exclusion_reason(messages: DataFrame, lateness_minutes: int) -> DataFrame:
    """Return valid messages with `event_time` and the `reason`, if any, for excluding them from hourly aggregates."""
    arrival_delay_us = F.unix_micros("kafka_timestamp") - F.unix_micros("event_time")
    reason = (
        F.when(F.isnull("event_time"), "timeless")
        .when(arrival_delay_us > lateness_minutes * MINUTE_US, "late")
        .when(arrival_delay_us < -MAX_CLOCK_SKEW_MINUTES * MINUTE_US, "future")
    )
    return (
        good_events(messages, ("shipment_id", "event_timestamp", "sales"))
        .select("*", evaluate_once(event_time=parse_event_time("event_timestamp")))
        .withColumn("reason", reason)
    )


def _with_valid_event_time(messages: DataFrame) -> DataFrame:
    """Return valid messages with their event time as `event_us`, null if unparseable or too far in the future."""
    is_within_skew = (
        F.col("event_us")
        <= F.unix_micros("kafka_timestamp") + MAX_CLOCK_SKEW_MINUTES * MINUTE_US
    )
    return (
        good_events(messages, ("event_timestamp",))
        .withColumn("event_us", F.unix_micros(parse_event_time("event_timestamp")))
        .select(
            *POSITION_COLUMNS,
            F.when(is_within_skew, F.col("event_us")).alias("event_us")
        )
    )


def _with_lateness(event_times: DataFrame, prior_stats: DataFrame | None) -> DataFrame:
    """Add `lateness_us`, each event's lag behind the running maximum event time in offset order.

    The maximum combines three parts: previous batches, preceding offset segments and the row's own segment.
    """
    segment_key = [*TOPIC_PARTITION, "stretch"]
    segmented = event_times.select("*", offset_segment())
    maxima = segmented.groupBy(*segment_key).agg(
        F.max("event_us").alias("newest_event_us")
    )
    if prior_stats is not None:
        maxima = maxima.unionByName(
            prior_stats.select(*TOPIC_PARTITION, "newest_event_us"),
            allowMissingColumns=True,
        )
    partition_window = Window.partitionBy(*TOPIC_PARTITION).orderBy(
        F.asc_nulls_first("stretch")
    )
    preceding_window = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_maxima = maxima.select(
        *segment_key,
        F.max("newest_event_us").over(preceding_window).alias("carried_us")
    )
    return (
        segmented.withColumn(
            "peak_us",
            F.max("event_us").over(
                Window.partitionBy(*segment_key).orderBy("kafka_offset")
            ),
        )
        .join(prefix_maxima.hint("merge"), segment_key)
        .withColumn(
            "lateness_us",
            F.expr("coalesce(greatest(peak_us, carried_us) - event_us, 0)"),
        )
    )
