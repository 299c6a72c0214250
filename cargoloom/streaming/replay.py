"""Publish CSV exports as shipment events, resuming safely after an interruption at any point.

All pending files are published as one batch (a "wave"). Their names are saved to a manifest table before
anything is sent, and every message carries its file name and line number in its headers. On restart,
the interrupted wave is resumed and only the lines not yet in the topic are sent.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cargoloom.functions import measures as m
from cargoloom.functions.times import HOUR_US
from cargoloom.operators import events
from cargoloom.operators.exports import LINE_ID, Exports, rejected_events
from cargoloom.session import cached
from cargoloom.sinks.warehouse import Warehouse
from cargoloom.sources.exports import ExportSource
from cargoloom.sources.topics import FolderTopic, Topic
from cargoloom.streaming.progress import Progress

log = logging.getLogger(__name__)

PUBLISHED_FILES = "published_files"
REJECTED_LINES = "rejected_lines"

_WAVE = "_wave_files"
# Clock skew tolerance: how far the clocks that timestamp messages may lag behind the one that timestamps waves.
_CLOCK_MARGIN_US = HOUR_US


@dataclass(frozen=True)
class ReplayCounts:
    """Counts of processed files, processed data lines and rejected lines."""

    files: int = 0
    total: int = 0
    errors: int = 0

    @property
    def sent(self) -> int:
        return self.total - self.errors

    def __add__(self, other: "ReplayCounts") -> "ReplayCounts":
        return ReplayCounts(
            self.files + other.files,
            self.total + other.total,
            self.errors + other.errors,
        )


def warehouse_topic(warehouse: Warehouse) -> FolderTopic:
    """Return a folder topic inside the warehouse. Its single publisher assigns every message a unique offset."""
    return FolderTopic(warehouse.spark, warehouse.path("topic"), may_repeat=False)


class Publisher:
    """Publishes each line of the source files to the topic exactly once and tracks progress in the warehouse.

    Each file is read once and in full, so it must be complete when it appears.
    """

    def __init__(self, source: ExportSource, topic: Topic, warehouse: Warehouse):
        self._source = source
        self._topic = topic
        self._warehouse = warehouse
        self._progress = Progress(warehouse, "publish")

    def publish_all(self) -> ReplayCounts:
        """Resume the interrupted wave, if any, then publish all currently pending files."""
        counts = self.publish_wave() if self._progress.unfinished else ReplayCounts()
        counts += self.publish_wave()
        log.info(
            "%d files: %d lines, %d sent, %d in error",
            counts.files,
            counts.total,
            counts.sent,
            counts.errors,
        )
        return counts

    def publish_wave(self, max_files: int | None = None) -> ReplayCounts:
        """Resume the interrupted wave, if any; otherwise publish pending files (the first `max_files` by name, if set)."""
        is_resumed = self._progress.unfinished is not None
        files = (
            self._warehouse.read(_WAVE)
            if is_resumed
            else self._warehouse.replace(_WAVE, self._waiting(max_files))
        )
        if self._progress.finished and not is_resumed and files.isEmpty():
            return ReplayCounts()
        self._topic.ensure_exists()
        stamp = self._progress.begin()
        exports = Exports(self._source.lines(files))
        lines = exports.events().select(
            *LINE_ID, "reason", "field_name", "line_text", events.encode_event()
        )
        with cached(lines):
            audit_tables = {
                PUBLISHED_FILES: exports.files,
                REJECTED_LINES: rejected_events(lines),
            }
            error_count = self._warehouse.put_batch(stamp, audit_tables)[
                REJECTED_LINES
            ].count()
            outgoing = lines.filter("reason IS NULL")
            if is_resumed:
                outgoing = outgoing.join(
                    self._sent_lines(stamp - _CLOCK_MARGIN_US),
                    list(LINE_ID),
                    "left_anti",
                )
            self._topic.publish(
                outgoing.select("raw_value", events.trace_headers(*LINE_ID))
            )
        self._progress.finish()
        return ReplayCounts(
            *exports.files.selectExpr(
                "count(*)", "zeroifnull(sum(data_lines))"
            ).first(),
            error_count
        )

    def audit(self) -> DataFrame:
        """Return per-file reconciliation counts: `data_lines`, messages found in the topic (`sent`) and `errors`."""
        return (
            self._warehouse.read(PUBLISHED_FILES)
            .selectExpr("file_name", "data_lines", "0 AS sent", "0 AS errors")
            .union(self._sent_lines().selectExpr("file_name", "0", "1", "0"))
            .union(
                self._warehouse.read(REJECTED_LINES).selectExpr(
                    "file_name", "0", "0", "1"
                )
            )
            .groupBy("file_name")
            .agg(*m.summed("data_lines", "sent", "errors"))
            .filter("file_name IS NOT NULL")
        )

    def _waiting(self, max_files: int | None) -> DataFrame:
        pending_files = self._source.file_names()
        if self._progress.finished:
            pending_files = pending_files.join(
                self._warehouse.read(PUBLISHED_FILES), "file_name", "left_anti"
            )
        return (
            pending_files
            if max_files is None
            else pending_files.orderBy("file_name").limit(max_files)
        )

    def _sent_lines(self, since_us: int | None = None) -> DataFrame:
        messages = self._topic.read(since_us)
        return messages.select(
            events.header_value("file_name"), events.header_value("line_no", "bigint")
        )
