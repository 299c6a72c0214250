"""Republish stored rows. Each message carries its row's key in a header, so reruns are idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoloom.operators import events, orders
from cargoloom.operators.skew import Lookup
from cargoloom.schemas import ORIGIN
from cargoloom.sources.topics import Topic


def resend_lost_orders(
    topic: Topic, order_lines: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Publish the lines of orders missing from `shipments` and return all messages this job has sent."""
    line_key = F.concat_ws("/", "order_id", "order_item_id")
    missing_lines = orders.find_missing_order_lines(order_lines, shipments)
    traced_events = missing_lines.select(
        line_key.alias("resent_line"),
        line_key.alias(ORIGIN),
        *events.order_line_event()
    )
    return _publish_once(topic, traced_events, "resent_line", "string")


def republish(topic: Topic, shipments: DataFrame) -> DataFrame:
    """Publish stored shipments with their origin and return all messages this job has sent, with record_id."""
    return _publish_once(topic, shipments, "record_id", "bigint")


def _publish_once(topic: Topic, df: DataFrame, key: str, key_type: str) -> DataFrame:
    def read_published() -> DataFrame:
        return (
            topic.read()
            .select("*", events.header_value(key, key_type))
            .filter(F.isnotnull(key))
        )

    topic.ensure_exists()
    unsent = Lookup(read_published().select(key).distinct(), [key]).join(
        df, spread_by=[key], how="left_anti"
    )
    topic.publish(
        unsent.select(events.encode_event(), events.trace_headers(key, ORIGIN))
    )
    return (
        read_published()
        if topic.publishes_once
        else read_published().dropDuplicates([key])
    )
