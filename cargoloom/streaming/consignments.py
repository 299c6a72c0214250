"""Sessionize each shipment's item events into consignments, across topic partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargoloom.functions import measures as m
from cargoloom.functions.times import MINUTE_US, period_index
from cargoloom.session import cached
from cargoloom.sinks.warehouse import Warehouse
from cargoloom.streaming.progress import Progress
from cargoloom.streaming.runner import MicroBatch, Run, for_new_events

CLOSED = "closed_consignments"
OPEN = "open_consignments"

_JOB = "consignments"


def start_consignments(run: Run, quiet_minutes: int = 30) -> StreamingQuery:
    """Sessionize each shipment's messages by arrival time with a `quiet_minutes` gap; read with `consignments`.

    Each batch is merged with the OPEN table only, and expired sessions move to CLOSED. Unlike a
    watermarked session window, this exposes open consignments and never drops late data.
    """

    def process_batch(batch: MicroBatch) -> None:
        partial_sessions = _build_partial_sessions(batch.rows, quiet_minutes)
        open_sessions = batch.kept(OPEN)
        if open_sessions is not None:
            partial_sessions = partial_sessions.unionByName(open_sessions)
        is_expired = F.unix_micros("last_item_at") + quiet_minutes * MINUTE_US < F.lit(
            batch.clock_us
        )
        with cached(_merge_sessions(partial_sessions, quiet_minutes)) as sessions:
            batch.append(CLOSED, sessions.filter(is_expired))
            batch.keep(OPEN, sessions.filter(~is_expired))
        batch.notes["quiet_minutes"] = quiet_minutes
        if not batch.follows_arrivals:
            batch.notes["had_stragglers"] = True

    return for_new_events(
        run, _JOB, ("shipment_id", "sales", "late_delivery_risk"), process_batch
    )


def consignments(warehouse: Warehouse) -> DataFrame:
    """Return all closed and open consignments, re-merging sessions if any messages arrived out of order."""
    progress = Progress(warehouse, _JOB)
    closed_sessions = warehouse.read(CLOSED, through=progress.finished)
    sessions = closed_sessions.unionByName(
        warehouse.read_batches(OPEN, [progress.finished])
    )
    return (
        _merge_sessions(sessions, progress.notes["quiet_minutes"])
        if progress.notes.get("had_stragglers")
        else sessions
    )


def _build_partial_sessions(item_events: DataFrame, quiet_minutes: int) -> DataFrame:
    """Pre-aggregate items into time buckets one session gap long, so even a very large shipment yields few rows."""
    return (
        item_events.filter("shipment_id IS NOT NULL")
        .groupBy(
            "shipment_id",
            period_index("kafka_timestamp", quiet_minutes * 60).alias("period"),
        )
        .agg(
            F.min("kafka_timestamp").alias("first_item_at"),
            F.max("kafka_timestamp").alias("last_item_at"),
            m.row_count("item_events"),
            m.total_sales(),
            F.bool_or(m.is_late()).alias("any_late"),
        )
        .drop("period")
    )


def _merge_sessions(partial_sessions: DataFrame, quiet_minutes: int) -> DataFrame:
    """Merge each partial session with those that start within its duration plus the session gap."""
    duration_seconds_sql = (
        "(unix_micros(last_item_at) - unix_micros(first_item_at)) * 0.000001"
    )
    gap_duration = F.expr(
        f"make_interval(0, 0, 0, 0, 0, {quiet_minutes}, {duration_seconds_sql})"
    )
    return (
        partial_sessions.groupBy(
            "shipment_id", F.session_window("first_item_at", gap_duration)
        )
        .agg(
            F.min("first_item_at").alias("first_item_at"),
            F.max("last_item_at").alias("last_item_at"),
            *m.summed("item_events", "total_sales"),
            F.bool_or("any_late").alias("any_late"),
        )
        .drop("session_window")
    )
