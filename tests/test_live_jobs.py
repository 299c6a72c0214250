"""Tests that stateful streaming jobs give the same results across batch boundaries and restarts."""

import dataclasses
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cargoloom.operators.events import POSITION_COLUMNS
from cargoloom.schemas import ARRIVAL_ORDER
from cargoloom.sinks.warehouse import Warehouse
from cargoloom.sources import tables
from cargoloom.streaming import alerts, consignments, event_time, live_tables, resends
from cargoloom.streaming.progress import Progress
from cargoloom.streaming.runner import Run, finish
from tests.awkward import make_edge_case_tables
from tests.builders import (
    START,
    TICK,
    at,
    deliver,
    message,
    scripted_topic,
    write_tables,
)
from tests.compare import values

# Map each plan name to a reader for its output. Jobs in the first group accept messages in any order.
ORDER_INDEPENDENT_JOBS = {
    "stream_city_totals_upsert": live_tables.city_totals,
    "stream_current_status_upsert": live_tables.current_status,
    "stream_sliding_carrier_health": live_tables.carrier_health,
    "stream_daily_top_categories": live_tables.category_leaderboard,
    "stream_shipment_sessions": consignments.consignments,
    "stream_route_baseline_alerts": lambda warehouse: warehouse.read(
        alerts.ROUTE_ALERTS
    ),
}
ORDER_DEPENDENT_JOBS = {
    "stream_shipment_sessions": consignments.consignments,
    "stream_delayed_alerts": lambda warehouse: warehouse.read(alerts.DELAY_ALERTS),
    "stream_hourly_closed_windows": lambda warehouse: warehouse.read(
        event_time.CLOSED_HOURS
    ),
    "stream_dedupe_resent_events": lambda warehouse: warehouse.read(
        resends.CLEAN_EVENTS
    ).select(*POSITION_COLUMNS, "shipment_id", "product_name"),
}
TABLES = make_edge_case_tables(seed=4)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("data"), **TABLES)


def run_streaming_jobs(
    spark, base_dir: Path, sort_columns: tuple[str, ...], start_jobs
) -> Warehouse:
    """Run the jobs over three slightly overlapping batches, restarting before the last one."""
    run = Run(scripted_topic(spark, base_dir / "topic"), Warehouse(spark))
    messages = sorted(
        TABLES["shipment_topic"], key=lambda row: [row[name] for name in sort_columns]
    )
    deliver(run.topic, *messages[:400])
    deliver(run.topic, *messages[390:900])
    finish(*start_jobs(run))
    deliver(run.topic, *messages[:10], *messages[890:])
    restarted_run = Run(run.topic, Warehouse(spark, run.warehouse.root.path))
    finish(*start_jobs(restarted_run))
    return restarted_run.warehouse


@pytest.fixture(scope="module")
def streamed_in_any_order(spark, tmp_path_factory, data_dir) -> Warehouse:
    def start_jobs(run: Run) -> list:
        return [
            live_tables.start_city_totals(run),
            live_tables.start_current_status(run),
            live_tables.start_carrier_health(run),
            live_tables.start_category_leaderboard(run),
            consignments.start_consignments(run),
            alerts.start_route_alerts(run, tables.shipments(spark, data_dir)),
        ]

    return run_streaming_jobs(
        spark, tmp_path_factory.mktemp("any_order"), (), start_jobs
    )


@pytest.fixture(scope="module")
def streamed_by_arrival(spark, tmp_path_factory) -> Warehouse:
    def start_jobs(run: Run) -> list:
        return [
            consignments.start_consignments(run),
            alerts.start_delay_alerts(run),
            event_time.start_closed_hours(run),
            resends.start_resend_filter(run),
        ]

    return run_streaming_jobs(
        spark, tmp_path_factory.mktemp("by_arrival"), ARRIVAL_ORDER, start_jobs
    )


def test_disorder_audit_fails_on_out_of_order_offsets(run):
    deliver(run.topic, message(2))
    deliver(run.topic, message(1))
    with pytest.raises(StreamingQueryException, match="offset order"):
        finish(event_time.start_disorder_audit(run))


def test_hourly_window_closes_at_watermark_and_quarantines_late_or_invalid_events(run):
    def make_event(offset, event_time, arrival):
        return message(
            offset, arrival, event_timestamp=event_time.isoformat(), sales=1.0
        )

    window_close_time = at(hours=1, minutes=121)
    deliver(
        run.topic,
        make_event(1, START, arrival=at(hours=2)),
        make_event(2, START, arrival=at(hours=2) + TICK),
        make_event(3, at(days=9), arrival=START),
        message(4),
        make_event(5, window_close_time - TICK, arrival=window_close_time),
    )
    finish(event_time.start_closed_hours(run))
    assert values(run.warehouse.read(event_time.CLOSED_HOURS)) == []
    deliver(run.topic, make_event(6, window_close_time, arrival=window_close_time))
    deliver(run.topic, make_event(7, START, arrival=START))
    finish(event_time.start_closed_hours(run))
    assert values(run.warehouse.read(event_time.CLOSED_HOURS)) == [(START, 1, 1.0)]
    quarantined_events = values(
        run.warehouse.read(event_time.UNTIMELY_EVENTS), "kafka_offset", "reason"
    )
    assert quarantined_events == [
        (2, "late"),
        (3, "future"),
        (4, "timeless"),
        (7, "hour_closed"),
    ]


def test_each_duplicate_extends_deduplication_window(run, monkeypatch):
    monkeypatch.setattr("cargoloom.streaming.runner.FOLD_INTERVAL", 2)
    for offset, arrival in enumerate(
        [START, at(days=1), at(days=2), at(days=3) + TICK]
    ):
        deliver(
            run.topic,
            message(
                offset, arrival, shipment_id="1", event_timestamp=arrival.isoformat()
            ),
        )
    finish(resends.start_resend_filter(run))
    assert values(run.warehouse.read(resends.CLEAN_EVENTS), "kafka_offset") == [0, 3]
    assert Progress(run.warehouse, resends.CLEAN_EVENTS).notes["dropped"] == 2
    assert run.warehouse.read(resends.SIGHTINGS).count() == 3


def test_detects_duplicates_in_uncompacted_state(run, join_strategy):
    for offset, shipment_id in enumerate("122"):
        deliver(run.topic, message(offset, shipment_id=shipment_id))
    finish(resends.start_resend_filter(run))
    assert len(run.warehouse.stamps(resends.SIGHTINGS)) == 3
    assert values(run.warehouse.read(resends.CLEAN_EVENTS), "kafka_offset") == [0, 1]


@pytest.mark.parametrize(
    "is_recorded", [False, True], ids=["before the record", "after the record"]
)
def test_batch_retry_is_idempotent_after_post_write_failure(
    run, monkeypatch, is_recorded
):
    original_finish = Progress.finish

    def failing_finish(progress, **metadata):
        if is_recorded:
            original_finish(progress, **metadata)
        raise OSError("crashed")

    jobs = (live_tables.start_current_status, alerts.start_delay_alerts)
    deliver(run.topic, message(1, shipment_id="1", late_delivery_risk=1))
    finish(*[start_job(run) for start_job in jobs])
    deliver(
        run.topic,
        *[
            message(offset + 1, shipment_id=str(offset), late_delivery_risk=1)
            for offset in (1, 2)
        ],
    )
    with monkeypatch.context() as patch:
        patch.setattr(Progress, "finish", failing_finish)
        for query in [start_job(run) for start_job in jobs]:
            with pytest.raises(StreamingQueryException, match="crashed"):
                finish(query)
    assert values(live_tables.current_status(run.warehouse), "events_seen") == (
        [1, 2] if is_recorded else [1]
    )
    finish(*[start_job(run) for start_job in jobs])
    assert values(
        live_tables.current_status(run.warehouse), "shipment_id", "events_seen"
    ) == [("1", 2), ("2", 1)]
    assert values(
        run.warehouse.read(alerts.DELAY_ALERTS), "shipment_id", "kafka_offset"
    ) == [("1", 1), ("2", 3)]


def test_new_checkpoint_fails_without_duplicating_alerts(run, tmp_path):
    deliver(run.topic, message(1, shipment_id="1", late_delivery_risk=1))
    finish(alerts.start_delay_alerts(run))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        finish(
            alerts.start_delay_alerts(
                dataclasses.replace(run, checkpoints=str(tmp_path / "new"))
            )
        )
    assert values(run.warehouse.read(alerts.DELAY_ALERTS), "shipment_id") == ["1"]


def test_upsert_keeps_table_current_and_writes_only_changed_keys(
    spark, run, monkeypatch
):
    monkeypatch.setattr("cargoloom.streaming.runner.FOLD_INTERVAL", 3)
    reader = Warehouse(spark, run.warehouse.root.path)
    table_name = live_tables.CURRENT_STATUS.name
    event_counts = Counter()
    for batch_id, ids in enumerate([range(1000), range(1), range(3000), range(1)]):
        deliver(
            run.topic,
            *[message(batch_id * 10_000 + id_, shipment_id=str(id_)) for id_ in ids],
        )
        finish(live_tables.start_current_status(run))
        event_counts.update(map(str, ids))
        assert values(reader.read(table_name), "shipment_id", "events_seen") == sorted(
            event_counts.items()
        )
        assert reader.read_batches(
            table_name, reader.stamps(table_name)[-1:]
        ).count() == len(ids)
    assert len(reader.stamps(table_name)) == 3
