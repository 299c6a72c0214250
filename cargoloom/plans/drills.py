"""Recovery drills: interrupt a job on real data and storage, resume it, and reconcile row counts.

Run these on a new cluster or file system before relying on the jobs' exactly-once guarantee.
"""

import dataclasses
import math
from contextlib import AbstractContextManager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from cargoloom.functions import measures as m
from cargoloom.functions.numbers import weighted_mean
from cargoloom.operators.batch_tables import CARRIER_AGGREGATIONS, CATEGORY_AGGREGATIONS
from cargoloom.schemas import MESSAGE_ID
from cargoloom.session import new_folder
from cargoloom.sinks.warehouse import Warehouse
from cargoloom.sources import tables
from cargoloom.sources.topics import DUMP_BATCH_LIMIT, FolderTopic
from cargoloom.streaming.ingest import INGEST, Sinks, start_ingest
from cargoloom.streaming.progress import Progress
from cargoloom.streaming.replay import Publisher, warehouse_topic
from cargoloom.streaming.runner import Run, finish

_OUTAGE_MESSAGE = "Recovery drill: the aggregate table is unavailable."


def replay_resume_after_stop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stop publishing after one batch of files, resume, and reconcile line counts per file."""
    warehouse = Warehouse(spark, out_dir)
    source = tables.exports(spark, data_dir)
    topic = warehouse_topic(warehouse)
    first_batch_size = math.ceil(source.file_names().count() / 2)
    Publisher(source, topic, warehouse).publish_wave(first_batch_size)
    restarted_publisher = Publisher(source, topic, warehouse)
    restarted_publisher.publish_all()
    return restarted_publisher.audit()


def stream_restart_from_checkpoint(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fail a batch between the detail and aggregate writes, restart from the checkpoint, and reconcile per carrier."""
    warehouse = Warehouse(spark, out_dir)

    def fail_after_first_batch(detail: DataFrame) -> DataFrame:
        if Progress(warehouse, INGEST).finished:
            raise OSError(_OUTAGE_MESSAGE)
        return CARRIER_AGGREGATIONS.build(detail)

    failing_table = dataclasses.replace(
        CARRIER_AGGREGATIONS, build=fail_after_first_batch
    )
    with _split_into_batches(tables.topic(spark, data_dir)) as topic:
        run = Run(topic, warehouse)
        try:
            finish(start_ingest(run, Sinks(tables=[failing_table], raw_events=False)))
        except StreamingQueryException as exc:
            if _OUTAGE_MESSAGE not in str(exc):
                raise
        finish(
            start_ingest(run, Sinks(tables=[CARRIER_AGGREGATIONS], raw_events=False))
        )

    return _group_detail_with_aggregates(
        warehouse, CARRIER_AGGREGATIONS.name, "shipping_mode"
    ).agg(
        F.count("kafka_offset").alias("detail_rows"),
        F.count_distinct(*MESSAGE_ID).alias("distinct_messages"),
        F.sum("shipment_count").alias("aggregated_shipments"),
        *m.summed("total_sales"),
        weighted_mean("days_sum", "days_count").alias("avg_delivery_days"),
    )


def stream_replay_after_lost_checkpoint(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Re-ingest the topic with a new checkpoint and different batch boundaries, and reconcile per category."""
    topic = tables.topic(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    sinks = Sinks(tables=[CATEGORY_AGGREGATIONS], raw_events=False)
    finish(start_ingest(Run(topic, warehouse), sinks))
    with _split_into_batches(topic) as replay_topic:
        finish(
            start_ingest(
                Run(
                    replay_topic,
                    warehouse,
                    checkpoints=new_folder(spark, "checkpoints"),
                ),
                sinks,
            )
        )

    return _group_detail_with_aggregates(
        warehouse, CATEGORY_AGGREGATIONS.name, "category_name"
    ).agg(
        F.count("kafka_offset").alias("detail_rows"),
        *m.summed("shipment_count", "total_sales"),
        weighted_mean("quantity_sum", "quantity_count").alias("avg_quantity"),
    )


def _split_into_batches(topic: FolderTopic) -> AbstractContextManager[FolderTopic]:
    message_count = topic.read().select(*MESSAGE_ID).distinct().count()
    return topic.in_order(
        most_messages=min(max(math.ceil(message_count / 2), 1), DUMP_BATCH_LIMIT)
    )


def _group_detail_with_aggregates(
    warehouse: Warehouse, aggregate_table: str, group_key: str
) -> GroupedData:
    """Union the detail table's message IDs with an aggregate table and group by their shared key."""
    detail = warehouse.read("shipments").select(group_key, *MESSAGE_ID)
    return detail.unionByName(
        warehouse.read(aggregate_table), allowMissingColumns=True
    ).groupBy(group_key)
