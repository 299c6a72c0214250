"""Streaming job runners that write to a warehouse with exactly-once semantics.

- `for_new_messages` and `for_new_events` track consumed offsets in the warehouse. This handles batch
  retries, redeliveries after any delay, and replays from a new checkpoint.
- `append_results` is for Spark's stateful operators, whose output no longer has offsets. It deduplicates
  by batch id, so it depends on the checkpoint just as the operator state does.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargoloom.operators.deliveries import build_offset_bitmaps, deduplicate_messages
from cargoloom.operators.events import POSITION_COLUMNS, good_events
from cargoloom.operators.skew import has_few_tasks
from cargoloom.schemas import MESSAGE_ID
from cargoloom.session import (
    cached,
    core_count,
    default_settings,
    is_single_process,
    run_concurrently,
)
from cargoloom.sinks.warehouse import Tables, Warehouse
from cargoloom.sources.topics import Topic
from cargoloom.streaming import offsets
from cargoloom.streaming.progress import Progress

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

# Number of batches between checks for whether a job's tables need compaction.
FOLD_INTERVAL = 16

# A checkpoint permanently fixes the partition count, and a cluster may start with only a few of its executors.
_MIN_CLUSTER_PARTITIONS = 200
# Store state on disk rather than on the heap, and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Run:
    """Source, sink and trigger configuration for a streaming job.

    Without an `interval`, the job processes all available messages and stops. Each job has its own
    checkpoint directory under `checkpoints`, which defaults to a location inside the warehouse.
    """

    topic: Topic
    warehouse: Warehouse
    checkpoints: str | None = None
    interval: str | None = None

    def start(
        self,
        job_name: str,
        rows: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str,
    ) -> StreamingQuery:
        """Start a checkpointed query that calls `process_batch` on each micro-batch of `rows`."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = (
            f"{self.checkpoints or self.warehouse.path('_checkpoints')}/{job_name}"
        )
        writer = (
            rows.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        min_partitions = (
            0 if is_single_process(rows.sparkSession) else _MIN_CLUSTER_PARTITIONS
        )
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(
                max(min_partitions, 2 * core_count(rows.sparkSession))
            )
        }
        with default_settings(
            rows.sparkSession, {**_STATE_SETTINGS, **shuffle_settings}
        ):
            return writer.start(checkpointLocation=checkpoint_path)


class MicroBatch:
    """A batch of previously unprocessed messages (`rows`), with methods for writing its output.

    `clock_us` is the latest arrival time the job has seen, including this batch. `notes` holds
    metadata that is persisted when the batch commits and passed to the next batch.
    """

    def __init__(
        self,
        rows: DataFrame,
        spans: list[offsets.OffsetSpan],
        warehouse: Warehouse,
        progress: Progress,
    ):
        self.rows = rows
        self.spans = spans
        self.warehouse = warehouse
        self.number: int = progress.notes.get("batches", 0) + 1
        self.row_count = sum(span.rows for span in spans)
        self.previous_stamp = progress.finished
        self.stamp = progress.unfinished
        self.previous_clock_us: int | None = progress.notes.get("clock_us")
        arrival_times = [self.previous_clock_us, *[span.newest_us for span in spans]]
        self.clock_us = max(
            (arrival for arrival in arrival_times if arrival is not None), default=None
        )
        self._highest_before = progress.notes.get("highest_offsets", {})
        self.notes = {
            **progress.notes,
            "batches": self.number,
            "rows": self.row_count,
            "clock_us": self.clock_us,
            "highest_offsets": offsets.advance_high_watermarks(
                spans, self._highest_before
            ),
        }

    @property
    def follows_offsets(self) -> bool:
        """Whether every offset is above its partition's high watermark from earlier batches."""
        return not offsets.find_overlapping_spans(self.spans, self._highest_before)

    @property
    def follows_arrivals(self) -> bool:
        """Whether every message arrived at or after the latest arrival time of earlier batches."""
        return self.previous_clock_us is None or all(
            span.oldest_us >= self.previous_clock_us for span in self.spans
        )

    @property
    def time(self) -> Column:
        """The timestamp shared by all writes in this batch. It strictly increases from batch to batch."""
        return F.timestamp_micros(F.lit(self.stamp))

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append this batch's rows to a table and return them, read back from storage."""
        return self.append_all({table: rows})[table]

    def append_all(self, tables: Tables) -> dict[str, DataFrame]:
        """Like `append`, but write several tables concurrently."""
        return self.warehouse.put_batch(self.stamp, tables)

    def fold_earlier(
        self, tables: Sequence[str], is_needed: Column | None = None
    ) -> None:
        """Periodically compact batch directories to limit their number; see `Warehouse.fold`. Call before appending."""
        if self.number % FOLD_INTERVAL == 0:
            self.warehouse.fold(tables, self.previous_stamp, is_needed)

    def keep(self, table: str, rows: DataFrame) -> DataFrame:
        """Write a full snapshot of a table as of this batch and return it, read back from storage."""
        return self.warehouse.put_version(self.stamp, table, rows)

    def kept(self, table: str) -> DataFrame | None:
        """Return the snapshot the previous batch wrote with `keep`, or None in a job's first batch."""
        return (
            self.warehouse.read_batches(table, [self.previous_stamp])
            if self.previous_stamp
            else None
        )


def for_new_messages(
    run: Run,
    job_name: str,
    handler: Callable[[MicroBatch], object],
    narrow: Transform = lambda messages: messages,
) -> StreamingQuery:
    """Start a query that passes each message (position, arrival time, raw_value and headers) to `handler` once.

    `narrow` may filter rows and replace payloads before they are cached. Batches with no new
    messages are skipped, except for a job's first batch, which creates its tables.
    """
    progress = Progress(run.warehouse, job_name)
    ledger_table = offsets.ledger_name(job_name)

    @contextmanager
    def filter_new_messages(
        delivered_df: DataFrame,
    ) -> Iterator[tuple[DataFrame, list[offsets.OffsetSpan]]]:
        with cached(delivered_df):
            spans = offsets.collect_spans(delivered_df)
            overlapping_spans = offsets.find_overlapping_spans(
                spans, progress.notes.get("highest_offsets", {})
            )
            if not overlapping_spans:
                yield delivered_df, spans
                return
            consumed_offsets = run.warehouse.read(
                ledger_table, through=progress.finished
            )
            with cached(
                offsets.drop_consumed(delivered_df, overlapping_spans, consumed_offsets)
            ) as rows:
                yield rows, offsets.collect_spans(rows)

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        deduplicated_df = (
            deduplicate_messages(messages) if run.topic.may_repeat else messages
        )
        with filter_new_messages(
            narrow(
                deduplicated_df.repartition(*MESSAGE_ID)
                if has_few_tasks(messages)
                else deduplicated_df
            )
        ) as (rows, spans):
            if progress.finished and not spans:
                log.info("%s: batch %d has no new messages", job_name, batch_id)
                return
            progress.begin()
            batch = MicroBatch(rows, spans, run.warehouse, progress)
            batch.fold_earlier([ledger_table])
            record_offsets = partial(
                batch.append, ledger_table, build_offset_bitmaps(rows)
            )
            run_concurrently(
                rows.sparkSession, [partial(handler, batch), record_offsets]
            )
        progress.finish(**batch.notes)
        log.info(
            "%s: batch %d finished with %d messages",
            job_name,
            batch_id,
            batch.row_count,
        )

    return run.start(
        job_name,
        run.topic.stream().select(*POSITION_COLUMNS, "raw_value", "headers"),
        process_batch,
        "append",
    )


def for_new_events(
    run: Run,
    job_name: str,
    fields: Sequence[str],
    handler: Callable[[MicroBatch], object],
) -> StreamingQuery:
    """Like `for_new_messages`, but keep only valid messages and replace the payload with the given event fields."""
    return for_new_messages(
        run, job_name, handler, narrow=partial(good_events, fields=fields)
    )


def append_messages(run: Run, table: str, transform: Transform) -> StreamingQuery:
    """Start a query that transforms each message and appends the resulting row, if any, to a table exactly once."""
    return for_new_messages(
        run, table, lambda batch: batch.append(table, batch.rows), narrow=transform
    )


def append_results(
    run: Run, table: str, results_df: DataFrame, output_mode: str
) -> StreamingQuery:
    """Start a stateful query in the given output mode that appends each micro-batch to a table exactly once."""
    progress = Progress(run.warehouse, table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if progress.notes.get("query_id", query_id) != query_id:
            raise RuntimeError(
                f"{table} was fed from another checkpoint; restore that or use a new warehouse."
            )
        if batch_id <= progress.notes.get("batch_id", -1):
            # This batch is already written, but it must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        run.warehouse.put_batch(progress.begin(), {table: batch_df})
        progress.finish(query_id=query_id, batch_id=batch_id)

    return run.start(table, results_df, process_batch, output_mode)


def finish(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its exception."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
