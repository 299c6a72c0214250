"""Main ingest job: load the topic into the raw archive, the shipment detail table and the per-batch tables."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargoloom.operators import events
from cargoloom.operators.batch_tables import (
    BATCH_TABLES,
    SERVING_TABLES,
    BatchTable,
    derive_tables,
)
from cargoloom.operators.ranking import with_global_rank
from cargoloom.operators.skew import Lookup
from cargoloom.schemas import EVENT_FIELDS, MESSAGE_ID
from cargoloom.session import cached, run_concurrently
from cargoloom.sinks.documents import DOCUMENT_KEYS, DocumentDatabase
from cargoloom.sinks.relational import ServingDatabase
from cargoloom.sinks.warehouse import UNBATCHED_STAMP, Warehouse
from cargoloom.sources.topics import BATCH_LIMIT
from cargoloom.streaming.offsets import ledger_name, with_spans
from cargoloom.streaming.progress import Progress, snapshot_reader
from cargoloom.streaming.runner import (
    MicroBatch,
    Run,
    append_messages,
    finish,
    for_new_messages,
)

log = logging.getLogger(__name__)

INGEST = "ingest"

# Sink -> SQL expressions for a row's shipment count and its sales (None if the sink is not meant to report sales).
_COVERAGE = {
    "raw_events": ("1", None),
    "quarantine": ("1", None),
    "shipments": ("1", "sales"),
    "carrier_aggregations": ("shipment_count", "total_sales"),
    "category_aggregations": ("shipment_count", "total_sales"),
    "shipment_stats": ("total_shipments", None),
    "carrier_performance": ("total_shipments", None),
    "route_analytics": ("shipment_count", "total_sales"),
    "city_stats": ("total_shipments", "total_sales"),
    "category_analytics": ("total_shipments", "total_sales"),
    "delayed_shipments": ("1", None),
    "hourly_shipments": ("shipment_count", "total_sales"),
    "shipping_mode_stats": ("total_shipments", "total_sales"),
}
# Tables written by every full ingest: those with roughly one row per message, and the much smaller summaries.
MESSAGE_TABLES = ("raw_events", "shipments", "quarantine")
SUMMARY_TABLES = (
    *[name for table in BATCH_TABLES for name in table.stored_names],
    ledger_name(INGEST),
)


@dataclass(frozen=True)
class Sinks:
    """Ingest outputs in addition to the shipments and quarantine tables, and the databases to replicate to."""

    tables: Sequence[BatchTable] = BATCH_TABLES
    raw_events: bool = True
    database: ServingDatabase | None = None
    documents: DocumentDatabase | None = None


def start_ingest(run: Run, sinks: Sinks = Sinks()) -> StreamingQuery:
    """Decode each micro-batch once and write it to every sink.

    The detail table is written first. The per-batch tables are derived from its files, each reading only
    the columns it needs, and the databases are then loaded from the written files. Any failed write fails
    the batch, and the retry overwrites the failed attempt's output.
    """
    if sinks.database:
        sinks.database.create_tables()

    def write_batch(batch: MicroBatch) -> None:
        written_tables = _write_messages(batch, sinks)
        if sinks.tables:
            batch.fold_earlier(
                [name for table in sinks.tables for name in table.stored_names]
            )
            with derive_tables(
                written_tables["shipments"], sinks.tables
            ) as derived_tables:
                written_tables |= batch.append_all(derived_tables)
        run_concurrently(
            batch.warehouse.spark, _database_loads(batch, sinks, written_tables)
        )
        quarantined = batch.notes["quarantined"]
        log.info(
            "Stored %d shipment lines and quarantined %d messages",
            batch.row_count - quarantined,
            quarantined,
        )

    return for_new_messages(run, INGEST, write_batch)


def ingest_backlog(
    run: Run, sinks: Sinks = Sinks(), batch_limit: int = BATCH_LIMIT
) -> None:
    """Ingest the topic's backlog from the earliest offsets, with at most `batch_limit` messages per batch."""
    with run.topic.in_batches_of(batch_limit) as limited_topic:
        finish(start_ingest(replace(run, topic=limited_topic, interval=None), sinks))


def start_archive(run: Run) -> StreamingQuery:
    """Write only the raw_events archive table, for a warehouse that will be reprocessed later."""

    def write_batch(batch: MicroBatch) -> None:
        batch.append("raw_events", events.to_archive_records(batch.rows, batch.time))

    return for_new_messages(run, "archive", write_batch)


def start_quarantine(run: Run) -> StreamingQuery:
    """Write only invalid messages, to the quarantine table. Valid messages are never cached."""
    return append_messages(
        run,
        "quarantine",
        lambda messages: events.select_quarantined(events.decode(messages, fields=())),
    )


def ingest_snapshot_reader(warehouse: Warehouse) -> Callable[[str], DataFrame]:
    """Return a function that reads tables by name, pinned to ingest's last committed batch at call time."""
    return snapshot_reader(warehouse, INGEST)


def exclusive_snapshot_reader(warehouse: Warehouse) -> Callable[[str], DataFrame]:
    """Like `ingest_snapshot_reader`, for a job that overwrites ingested tables and so needs ingest to be stopped.

    A running ingest is fenced off: it fails at its next step instead of committing a batch that would be lost.
    """
    Progress(warehouse, INGEST).take_over()
    return ingest_snapshot_reader(warehouse)


def message_destinations(warehouse: Warehouse) -> DataFrame:
    """Return each ingested message's ID, the `sink` it was written to and its 1-based `batch_no`."""
    shipments, quarantine = (
        warehouse.spark.read.parquet(warehouse.location(sink)).select(
            *MESSAGE_ID, F.lit(sink).alias("sink"), "batch"
        )
        for sink in ("shipments", "quarantine")
    )
    messages = shipments.union(quarantine).filter(
        F.col("batch") <= Progress(warehouse, INGEST).finished
    )
    batch_ranks = Lookup(
        with_global_rank(messages.select("batch").distinct(), ["batch"]), ["batch"]
    )
    return batch_ranks.join(messages, spread_by=MESSAGE_ID).selectExpr(
        *MESSAGE_ID, "sink", "bigint(list_rank) AS batch_no"
    )


def sink_coverage(warehouse: Warehouse) -> DataFrame:
    """Return the shipment count and total sales covered by each sink of a full ingest."""
    read_table = ingest_snapshot_reader(warehouse)

    def compute_coverage(
        sink: str, shipments_sql: str, sales_sql: str | None
    ) -> DataFrame:
        return read_table(sink).selectExpr(
            f"'{sink}' AS sink",
            f"zeroifnull(sum({shipments_sql})) AS shipments_covered",
            (
                f"zeroifnull(sum({sales_sql})) AS total_sales"
                if sales_sql
                else "double(NULL) AS total_sales"
            ),
        )

    return reduce(
        DataFrame.union,
        [compute_coverage(sink, *measures) for sink, measures in _COVERAGE.items()],
    )


def _write_messages(batch: MicroBatch, sinks: Sinks) -> dict[str, DataFrame]:
    """Write shipments, quarantine and, if enabled, the raw archive; return them as read back from storage.

    Counting the invalid messages first also materializes the cache, so concurrent writes do not each decode.
    """
    with cached(events.decode_for_cache(batch.rows)) as decoded:
        quarantine = events.select_quarantined(decoded)
        batch.notes["quarantined"] = quarantine.count()
        shipments = _with_record_ids(decoded.filter("reason IS NULL"), batch).select(
            "record_id",
            *MESSAGE_ID,
            *EVENT_FIELDS,
            batch.time.alias("inserted_at"),
            events.origin_from_headers(),
        )
        archive = (
            {"raw_events": events.to_archive_records(batch.rows, batch.time)}
            if sinks.raw_events
            else {}
        )
        return batch.append_all(
            {"shipments": shipments, "quarantine": quarantine, **archive}
        )


def _with_record_ids(df: DataFrame, batch: MicroBatch) -> DataFrame:
    """Add unique IDs that increase with batch and offset. Each span gets a range, so tasks need no coordination."""
    first_id = batch.notes.get("next_record_id") or _next_record_id(batch.warehouse)
    batch.notes["next_record_id"] = first_id + sum(span.length for span in batch.spans)
    index_in_batch = F.expr("kafka_offset - span.first + span.start")
    return with_spans(df, batch.spans).withColumn(
        "record_id", index_in_batch + first_id
    )


def _next_record_id(warehouse: Warehouse) -> int:
    """Return the first record ID after any historical data loaded before the stream started."""
    if UNBATCHED_STAMP not in warehouse.stamps("shipments"):
        return 1
    return (
        warehouse.read_batches("shipments", [UNBATCHED_STAMP])
        .agg(F.max("record_id"))
        .first()[0]
        or 0
    ) + 1


def _database_loads(
    batch: MicroBatch, sinks: Sinks, written_tables: Mapping[str, DataFrame]
) -> list[Callable[[], object]]:
    tasks = []
    serving_tables = [table for table in SERVING_TABLES if table.name in written_tables]
    if sinks.database and serving_tables:
        tasks += [
            partial(
                sinks.database.load_batch,
                table,
                written_tables[table.name],
                batch.stamp,
            )
            for table in serving_tables
        ]
        tasks.append(
            partial(
                batch.append,
                "refused_rows",
                sinks.database.refused_rows(written_tables),
            )
        )
    if sinks.documents:
        tasks += [
            partial(sinks.documents.load, name, df)
            for name, df in written_tables.items()
            if name in DOCUMENT_KEYS
        ]
    return tasks
