"""Topic-to-warehouse ingestion: the main job and standalone jobs for its individual stages."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoloom.operators import events
from cargoloom.schemas import MESSAGE_ID, ORIGIN
from cargoloom.sinks.warehouse import Warehouse
from cargoloom.sources import tables
from cargoloom.sources.topics import BATCH_LIMIT
from cargoloom.streaming.ingest import (
    Sinks,
    message_destinations,
    sink_coverage,
    start_archive,
    start_ingest,
    start_quarantine,
    ingest_backlog,
)
from cargoloom.streaming.runner import Run, finish


def stream_ingest_all_sinks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the main job: ingest the topic into every collection and serving table, and report coverage per sink."""
    run = Run(tables.topic(spark, data_dir), Warehouse(spark, out_dir))
    finish(start_ingest(run))
    return sink_coverage(run.warehouse)


def stream_backlog_catch_up(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    planned_batches: int = 40,
) -> DataFrame:
    """Ingest the topic backlog in bounded batches and return each message's sink and batch number."""
    run = Run(tables.topic(spark, data_dir), Warehouse(spark, out_dir))
    backlog_size = run.topic.read().select(*MESSAGE_ID).distinct().count()
    limit = max(BATCH_LIMIT, math.ceil(backlog_size / planned_batches))
    ingest_backlog(run, Sinks(tables=(), raw_events=False), limit)
    batch_limit = F.lit(limit).cast("bigint").alias("batch_limit")
    return message_destinations(run.warehouse).select(
        *MESSAGE_ID, "sink", batch_limit, "batch_no"
    )


def raw_event_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive each raw message exactly once, with its partition and offset, for auditing and reprocessing."""
    run = Run(tables.topic(spark, data_dir), Warehouse(spark, out_dir))
    finish(start_archive(run))
    return run.warehouse.read("raw_events").drop("headers")


def decode_shipment_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode valid topic messages into the flat, typed shipment detail table."""
    run = Run(tables.topic(spark, data_dir), Warehouse(spark, out_dir))
    finish(start_ingest(run, Sinks(tables=(), raw_events=False)))
    return run.warehouse.read("shipments").drop("record_id", ORIGIN)


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine undecodable messages, including their payloads, and list them with their rejection reasons."""
    run = Run(tables.topic(spark, data_dir), Warehouse(spark, out_dir))
    finish(start_quarantine(run))
    return run.warehouse.read("quarantine").drop("raw_value")


def recover_quoted_numbers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover events from messages quarantined only because numeric fields were encoded as strings."""
    run = Run(tables.topic(spark, data_dir), Warehouse(spark, out_dir))
    finish(start_quarantine(run))
    return run.warehouse.replace(
        "recovered_events", events.recover_events(run.warehouse.read("quarantine"))
    )
