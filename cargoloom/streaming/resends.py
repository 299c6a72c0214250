"""Deduplicate events that a producer resent with new offsets and timestamps after a retry or restart."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargoloom.functions.times import HOUR_SECONDS, HOUR_US, period_index
from cargoloom.operators.deliveries import filter_by_message_ids
from cargoloom.operators.events import fingerprint
from cargoloom.operators.skew import Lookup
from cargoloom.schemas import ARRIVAL_ORDER, EVENT_FIELDS, MESSAGE_ID
from cargoloom.session import cached
from cargoloom.streaming.runner import MicroBatch, Run, for_new_events

log = logging.getLogger(__name__)

CLEAN_EVENTS = "clean_events"
SIGHTINGS = "event_sightings"


def start_resend_filter(run: Run, horizon_hours: int = 24) -> StreamingQuery:
    """Append each event to CLEAN_EVENTS unless a duplicate, kept or dropped, arrived in the preceding `horizon_hours`.

    Events are duplicates if all fields except the producer timestamp match. Each resend extends the
    deduplication horizon, which dropDuplicatesWithinWatermark does not do, so the job retains one horizon
    of fingerprints in SIGHTINGS and checks each batch against them. Batches should be in arrival order;
    otherwise a resend may go undetected, but no event is lost. `notes["dropped"]` counts all dropped resends.
    """
    horizon_us = horizon_hours * HOUR_US

    def deduplicate_batch(batch: MicroBatch) -> None:
        with cached(_aggregate_sightings(batch.rows, horizon_hours)) as sightings:
            batch.fold_earlier(
                [SIGHTINGS],
                is_needed=F.col("last_us") + horizon_us
                >= F.lit(batch.previous_clock_us),
            )
            batch.append(SIGHTINGS, sightings.drop("first"))
            if batch.previous_stamp:
                fingerprint_lookup = Lookup(
                    sightings.select("fingerprint").distinct(), ["fingerprint"]
                )
                history = fingerprint_lookup.join(
                    batch.warehouse.read(SIGHTINGS, batch.previous_stamp),
                    spread_by=["last_us"],
                )
                sightings = sightings.unionByName(history, allowMissingColumns=True)
            deduplicated = filter_by_message_ids(
                batch.rows, _first_ids_after_gap(sightings, horizon_us)
            )
            dropped_count = (
                batch.row_count - batch.append(CLEAN_EVENTS, deduplicated).count()
            )
        batch.notes["dropped"] = batch.notes.get("dropped", 0) + dropped_count
        log.info("Dropped %d of %d events as resends", dropped_count, batch.row_count)

    return for_new_events(run, CLEAN_EVENTS, list(EVENT_FIELDS), deduplicate_batch)


def _aggregate_sightings(events: DataFrame, horizon_hours: int) -> DataFrame:
    """Return the `first` message and the last arrival time for each fingerprint and arrival-time bucket.

    Buckets are one horizon long, so only the first message in each can be kept. A burst of resends
    is therefore reduced to one row per bucket before any shuffle or sort.
    """
    return events.groupBy(
        fingerprint(name for name in EVENT_FIELDS if name != "event_timestamp"),
        period_index("kafka_timestamp", horizon_hours * HOUR_SECONDS).alias("period"),
    ).agg(
        F.max(F.unix_micros("kafka_timestamp")).alias("last_us"),
        F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
    )


def _first_ids_after_gap(sightings: DataFrame, horizon_us: int) -> DataFrame:
    """Return the IDs of the `first` messages that have no duplicate within the preceding horizon."""
    fingerprint_window = Window.partitionBy("fingerprint").orderBy(
        "period", F.asc_nulls_first("first"), "last_us"
    )
    return (
        sightings.withColumn(
            "silence_us",
            F.unix_micros("first.kafka_timestamp")
            - F.lag("last_us").over(fingerprint_window),
        )
        .filter(
            f"first IS NOT NULL AND (silence_us IS NULL OR silence_us > {horizon_us})"
        )
        .select(*[f"first.{name}" for name in MESSAGE_ID])
    )
