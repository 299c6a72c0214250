"""Streaming alerts for delayed shipments and for shipment lines much slower than their route's baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargoloom.functions import measures as m
from cargoloom.operators.events import good_events
from cargoloom.operators.skew import Lookup
from cargoloom.schemas import ARRIVAL_ORDER, MESSAGE_ID
from cargoloom.streaming.runner import MicroBatch, Run, append_results, for_new_events

DELAY_ALERTS = "delay_alerts"
ROUTE_ALERTS = "route_alerts"


def start_delay_alerts(run: Run) -> StreamingQuery:
    """Append one row per shipment to DELAY_ALERTS, in the batch that contains its first delayed line.

    The state store holds that line and the batch timestamp for each alerted shipment. A batch therefore
    touches only its own shipments, regardless of the number of past alerts, and a shipment's lines
    are partially aggregated before the shuffle. The state has no TTL because an alert must never
    fire twice, no matter how much time has passed.
    """
    detail_cols = (
        "customer_fname",
        "customer_city",
        "shipping_mode",
        "days_for_shipping_real",
    )
    alerts = (
        good_events(
            run.topic.stream(), ("shipment_id", "late_delivery_risk", *detail_cols)
        )
        .filter(F.isnotnull("shipment_id") & m.is_late())
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("shipment_id")
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER, *detail_cols)).alias("first"),
            F.min("batch_time").alias("raised_at"),
        )
        .filter(F.col("raised_at") == F.current_timestamp())
        .selectExpr(
            "shipment_id",
            "first.kafka_timestamp AS detected_at",
            "first.kafka_partition",
            "first.kafka_offset",
            "first.customer_fname AS customer_name",
            "first.customer_city",
            "first.shipping_mode",
            "first.days_for_shipping_real AS delay_days",
        )
    )
    return append_results(run, DELAY_ALERTS, alerts, "update")


def start_route_alerts(
    run: Run,
    history: DataFrame | None = None,
    least_history: int = 5,
    tolerated_days: int = 2,
) -> StreamingQuery:
    """Append to ROUTE_ALERTS each line that exceeds its route's mean shipping days by more than `tolerated_days`.

    Baselines are computed once at startup from `history`, which defaults to the warehouse's
    shipments table.
    """
    if history is None:
        history = run.warehouse.read("shipments")
    route_cols = ["order_city", "customer_city"]
    route_stats = (
        history.dropna(subset=route_cols)
        .groupBy(*route_cols)
        .agg(*m.delivery_days_partials())
    )
    baselines = Lookup(
        route_stats.filter(F.col("days_count") >= least_history), route_cols
    )

    def process_batch(batch: MicroBatch) -> None:
        alerts = (
            baselines.join(batch.rows, spread_by=MESSAGE_ID)
            .filter(
                f"(bigint(days_for_shipping_real) - {tolerated_days}) * days_count > days_sum"
            )
            .select(
                *MESSAGE_ID,
                "shipment_id",
                *m.route_key(),
                "days_for_shipping_real",
                F.expr("days_sum / days_count AS baseline_days"),
                F.expr("days_count AS history_rows"),
            )
        )
        batch.append(ROUTE_ALERTS, alerts)

    return for_new_events(
        run,
        ROUTE_ALERTS,
        ("shipment_id", *route_cols, "days_for_shipping_real"),
        process_batch,
    )
