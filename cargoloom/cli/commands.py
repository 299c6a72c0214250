"""CLI command handlers. Each handler's docstring is used as its help text."""

import inspect
import json
import time
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cargoloom.functions.json_text import row_json
from cargoloom.maintenance import backfill, copies, layout, orders, resend
from cargoloom.operators import dashboard, reports
from cargoloom.operators.batch_tables import SERVING_TABLES
from cargoloom.operators.exports import Exports
from cargoloom.plans.catalog import plans
from cargoloom.session import build_session
from cargoloom.sinks.documents import DocumentDatabase
from cargoloom.sinks.relational import JDBC_SETTINGS, ServingDatabase
from cargoloom.sinks.warehouse import Warehouse
from cargoloom.sources.exports import CsvFolder
from cargoloom.sources.summaries import summary
from cargoloom.sources.topics import BATCH_LIMIT, FolderTopic, KafkaTopic, Topic
from cargoloom.streaming import (
    alerts,
    consignments,
    event_time,
    ingest,
    live_tables,
    resends,
    scoring,
)
from cargoloom.streaming.progress import (
    Progress,
    read_committed_table,
    list_started_jobs,
)
from cargoloom.streaming.replay import Publisher
from cargoloom.streaming.runner import Run, finish


class ReportSpec(NamedTuple):
    """A report function, the tables passed as its leading arguments, and its default top-N limit (`best`)."""

    answer: Callable[..., DataFrame]
    tables: Sequence[str]
    best: int | None = None


class StreamingJob(NamedTuple):
    """A streaming job's start function and its result, given as a table name or a function that reads the warehouse."""

    start: Callable
    result: str | Callable[[Warehouse], DataFrame]

    def read(self, warehouse: Warehouse) -> DataFrame:
        return (
            read_committed_table(warehouse, self.result)
            if isinstance(self.result, str)
            else self.result(warehouse)
        )


REPORTS = {
    "stats": ReportSpec(reports.latest_stats, ["shipment_stats"], 1),
    "kpis": ReportSpec(reports.kpi_cards, ["shipment_stats", "carrier_performance"]),
    "carriers": ReportSpec(reports.carriers, ["carrier_performance"]),
    "carriers-by-batch-means": ReportSpec(
        reports.carriers_by_batch_means, ["carrier_performance"]
    ),
    "categories": ReportSpec(
        reports.categories, ["category_analytics"], reports.TOP_CATEGORIES
    ),
    "categories-by-batch-means": ReportSpec(
        reports.categories_by_batch_means,
        ["category_analytics"],
        reports.TOP_CATEGORIES,
    ),
    "cities": ReportSpec(reports.cities, ["city_stats"], reports.TOP_CITIES),
    "routes": ReportSpec(reports.routes, ["route_analytics"]),
    "hourly": ReportSpec(reports.hourly_series, ["hourly_shipments"]),
    "recent": ReportSpec(reports.recent_shipments, ["shipments"]),
    "delayed": ReportSpec(
        reports.longest_delays, ["delayed_shipments"], reports.LONGEST_DELAYS
    ),
    "shipment": ReportSpec(reports.shipment_lines, ["shipments"]),
}
STREAMING_JOBS = {
    "city-totals": StreamingJob(live_tables.start_city_totals, live_tables.city_totals),
    "current-status": StreamingJob(
        live_tables.start_current_status, live_tables.current_status
    ),
    "carrier-health": StreamingJob(
        live_tables.start_carrier_health, live_tables.carrier_health
    ),
    "leaderboard": StreamingJob(
        live_tables.start_category_leaderboard, live_tables.category_leaderboard
    ),
    "consignments": StreamingJob(
        consignments.start_consignments, consignments.consignments
    ),
    "disorder": StreamingJob(event_time.start_disorder_audit, event_time.disorder),
    "closed-hours": StreamingJob(
        event_time.start_closed_hours, event_time.CLOSED_HOURS
    ),
    "clean-events": StreamingJob(resends.start_resend_filter, resends.CLEAN_EVENTS),
    "delay-alerts": StreamingJob(alerts.start_delay_alerts, alerts.DELAY_ALERTS),
    "route-alerts": StreamingJob(alerts.start_route_alerts, alerts.ROUTE_ALERTS),
    "scores": StreamingJob(scoring.start_scoring, scoring.SCORES),
    "online-scores": StreamingJob(scoring.start_online_scoring, scoring.ONLINE_SCORES),
}

MAX_PRINTED_ROWS = 100_000

# Converters for --set values, keyed by the type of the parameter's default.
_PARAM_CONVERTERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    tuple: lambda text: tuple(text.split(",")),
}
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def check_headers(arguments: Namespace) -> None:
    """Print the required event headers missing from each CSV export."""
    _output_result(
        Exports(
            CsvFolder(_create_session(arguments), arguments.exports).lines()
        ).header_check(),
        arguments,
    )


def load_orders(arguments: Namespace) -> None:
    """Upsert CSV exports into the warehouse's typed order_lines table, keeping the latest line for each id."""
    warehouse = _warehouse(arguments)
    orders.update_order_lines(
        warehouse, CsvFolder(warehouse.spark, arguments.exports).lines()
    )


def publish(arguments: Namespace) -> None:
    """Publish CSV export lines to the topic as events, processing each file once."""
    warehouse = _warehouse(arguments)
    publisher = Publisher(
        CsvFolder(warehouse.spark, arguments.exports),
        _topic(warehouse.spark, arguments),
        warehouse,
    )
    publisher.publish_all()
    while arguments.watch:
        time.sleep(arguments.watch)
        publisher.publish_all()


def resend_orders(arguments: Namespace) -> None:
    """Resend warehouse orders with no lines in the shipments table to the topic, once each."""
    warehouse = _warehouse(arguments)
    read_table = ingest.ingest_snapshot_reader(warehouse)
    resend.resend_lost_orders(
        _topic(warehouse.spark, arguments),
        read_table("order_lines"),
        read_table("shipments"),
    )


def republish(arguments: Namespace) -> None:
    """Republish the warehouse's shipments to a topic, once each."""
    warehouse = _warehouse(arguments)
    resend.republish(
        _topic(warehouse.spark, arguments),
        ingest.ingest_snapshot_reader(warehouse)("shipments"),
    )


def ingest_topic(arguments: Namespace) -> None:
    """Ingest the topic into the warehouse and any configured databases."""
    run = _build_stream_run(arguments)
    document_db = (
        DocumentDatabase({"database": arguments.mongo_database})
        if arguments.mongo_database
        else None
    )
    sinks = ingest.Sinks(
        database=ServingDatabase.configured(run.warehouse.spark), documents=document_db
    )
    finish(ingest.start_ingest(run, sinks))


def follow(arguments: Namespace) -> None:
    """Consume the topic with a streaming job other than ingest."""
    finish(
        _call_with_params(
            STREAMING_JOBS[arguments.job].start, arguments, _build_stream_run(arguments)
        )
    )


def report(arguments: Namespace) -> None:
    """Print a report, or a streaming job's result, as JSON lines."""
    warehouse = _warehouse(arguments)
    read_table = (
        _make_table_reader(warehouse, arguments)
        if arguments.from_database
        else ingest.ingest_snapshot_reader(warehouse)
    )
    if arguments.name in STREAMING_JOBS:
        result_df = _call_with_params(
            STREAMING_JOBS[arguments.name].read, arguments, warehouse
        )
    elif arguments.name in REPORTS:
        report_func, table_names, _ = REPORTS[arguments.name]
        result_df = _call_with_params(
            report_func, arguments, *map(read_table, table_names)
        )
    else:
        result_df = _call_with_params(dashboard.panels, arguments, read_table)
    _output_result(result_df, arguments)


def status(arguments: Namespace) -> None:
    """Print each job's progress as JSON lines."""
    warehouse = _warehouse(arguments)
    for job in list_started_jobs(warehouse):
        progress = Progress(warehouse, job)
        job_status = {
            "job": job,
            "last_batch_at": _micros_to_iso(progress.finished),
            "last_batch_messages": progress.notes.get("rows"),
            "last_batch_quarantined": progress.notes.get("quarantined"),
            "newest_arrival": _micros_to_iso(progress.notes.get("clock_us")),
            "open_batch_since": _micros_to_iso(progress.unfinished),
        }
        print(json.dumps(job_status))


def import_history(arguments: Namespace) -> None:
    """Bootstrap a new warehouse from historical shipments so that ingest can continue from them."""
    warehouse = _warehouse(arguments)
    backfill.import_history(
        warehouse, warehouse.spark.read.parquet(arguments.shipments)
    )


def backfill_tables(arguments: Namespace) -> None:
    """Recompute all per-batch tables from the warehouse's shipments. Stop ingest first."""
    warehouse = _warehouse(arguments)
    backfill.backfill(
        warehouse, ingest.exclusive_snapshot_reader(warehouse)("shipments")
    )


def rebuild(arguments: Namespace) -> None:
    """Rebuild the mode, category, city and route tables from deduplicated events. Stop ingest first."""
    warehouse = _warehouse(arguments)
    copies.rebuild_tables(
        warehouse, ingest.exclusive_snapshot_reader(warehouse)("shipments")
    )


def load_database(arguments: Namespace) -> None:
    """Overwrite the relational database's serving tables with warehouse data. Stop ingest first."""
    warehouse = _warehouse(arguments)
    database = _get_database(warehouse.spark)
    read_table = ingest.exclusive_snapshot_reader(warehouse)
    stored_tables = {
        name: read_table(name)
        for table in SERVING_TABLES
        for name in table.stored_names
    }
    _print_json(
        backfill.load_serving_tables(
            warehouse, database, stored_tables, ServingDatabase.replace
        )
    )


def compact(arguments: Namespace) -> None:
    """Compact all batches of the per-batch tables now, optionally including large tables. Stop ingest first."""
    warehouse = _warehouse(arguments)
    read_table = ingest.exclusive_snapshot_reader(warehouse)
    table_names = [
        name
        for name in (*ingest.SUMMARY_TABLES, *arguments.also)
        if warehouse.has(name)
    ]
    layout.compact_small_files(
        warehouse, {name: read_table(name) for name in table_names}
    )


def train(arguments: Namespace) -> None:
    """Train a late-delivery risk model on the warehouse's shipments and print the model_path for 'follow scores'."""
    warehouse = _warehouse(arguments)
    print(
        scoring.train_on_history(
            ingest.ingest_snapshot_reader(warehouse)("shipments"), warehouse
        )
    )


def run_plan(arguments: Namespace) -> None:
    """Run a plan on a data folder and show the first rows of its result."""
    result_df = _call_with_params(
        plans()[arguments.plan], arguments, _create_session(arguments), arguments.data
    )
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show()


def list_plans(arguments: Namespace) -> None:
    """List the available plans and their descriptions."""
    for name, plan in plans().items():
        print(f"{name:36} {inspect.getdoc(plan)}")


def _create_session(arguments: Namespace) -> SparkSession:
    return build_session(arguments.master, dict(arguments.conf))


def _warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse(_create_session(arguments), arguments.warehouse)


def _topic(
    spark: SparkSession, arguments: Namespace, batch_limit: int | None = None
) -> Topic:
    if arguments.kafka:
        options = dict(arguments.kafka_option)
        return KafkaTopic(
            spark, arguments.kafka, arguments.topic, batch_limit or BATCH_LIMIT, options
        )
    return FolderTopic(spark, arguments.topic_dir, arguments.topic, batch_limit)


def _build_stream_run(arguments: Namespace) -> Run:
    warehouse = _warehouse(arguments)
    topic = _topic(warehouse.spark, arguments, arguments.batch_limit)
    return Run(topic, warehouse, arguments.checkpoints, arguments.interval)


def _get_database(spark: SparkSession) -> ServingDatabase:
    database = ServingDatabase.configured(spark)
    if database is None:
        raise ValueError(f"Name the database in the setting {JDBC_SETTINGS}url.")
    return database


def _make_table_reader(
    warehouse: Warehouse, arguments: Namespace
) -> Callable[[str], DataFrame]:
    """Return a reader that aggregates serving tables in the database and reads other tables from the warehouse."""
    top_n = (
        REPORTS[arguments.name].best
        if arguments.name in REPORTS
        else dashboard.PANEL_LINES
    )
    top_n = top_n and max(top_n, int(dict(arguments.set).get("limit", 0)))
    database = _get_database(warehouse.spark)
    read_snapshot = ingest.ingest_snapshot_reader(warehouse)
    serving_tables = {table.name: table for table in SERVING_TABLES}
    return lambda name: (
        summary(database, serving_tables[name], top_n)
        if name in serving_tables
        else read_snapshot(name)
    )


def _call_with_params(func: Callable, arguments: Namespace, *positional_args: object):
    """Call `func` with the positional arguments and --set parameters. Raise ValueError on a signature mismatch."""
    signature = inspect.signature(func)
    raw_params = dict(arguments.set)
    try:
        signature.bind(*positional_args, **raw_params)
    except TypeError as error:
        raise ValueError(f"--set does not fit {func.__name__}: {error}") from None
    defaults = {
        name: parameter.default for name, parameter in signature.parameters.items()
    }
    return func(
        *positional_args,
        **{
            name: _PARAM_CONVERTERS.get(type(defaults[name]), str)(text)
            for name, text in raw_params.items()
        },
    )


def _output_result(df: DataFrame, arguments: Namespace) -> None:
    if arguments.save:
        df.write.parquet(arguments.save)
    else:
        _print_json(df)


def _print_json(df: DataFrame) -> None:
    lines = df.select(row_json()).take(MAX_PRINTED_ROWS + 1)
    if len(lines) > MAX_PRINTED_ROWS:
        raise ValueError(
            f"The result has more than {MAX_PRINTED_ROWS} rows. Write it to a folder with --save."
        )
    for (line,) in lines:
        print(line)


def _micros_to_iso(micros: int | None) -> str | None:
    return (_EPOCH + timedelta(microseconds=micros)).isoformat() if micros else None
