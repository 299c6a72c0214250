"""Feed health monitoring: offset gaps, volume anomalies, payload schema drift and ingestion lag."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cargoloom.functions import measures as m
from cargoloom.functions.json_text import (
    json_kind,
    mark_strings,
    parse_payload,
    get_parsed_object,
    decode_payload,
    unmark_string,
)
from cargoloom.functions.offsets import (
    count_distinct_messages,
    offset_block,
    offset_segment,
)
from cargoloom.functions.times import (
    HOUR_SECONDS,
    parse_event_time,
    period_index,
    utc_hour,
)
from cargoloom.operators.rows import evaluate_once
from cargoloom.operators.skew import running_total, repartition_if_needed
from cargoloom.schemas import EVENT_FIELDS, MESSAGE_ID, TOPIC_PARTITION, json_key
from cargoloom.session import cut_lineage

BASELINE_HOURS = 24
BURST_FACTOR = 3
DROP_FACTOR = 4


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the offset ranges missing between consecutive messages of each Kafka partition.

    Messages are compared in two steps: within each offset segment, and then between the last
    message of each segment and the first of the next.
    """
    segment_key = (*TOPIC_PARTITION, "stretch")
    offsets = (
        messages.groupBy(*MESSAGE_ID)
        .agg(F.min("kafka_timestamp").alias("time"))
        .select(
            *TOPIC_PARTITION,
            offset_segment(),
            F.expr("struct(kafka_offset AS offset, time) AS message"),
        )
        .repartition(*segment_key)
    )
    segment_bounds = offsets.groupBy(*segment_key).agg(
        F.min("message").alias("first"), F.max("message").alias("last")
    )

    def pair_with_previous(
        df: DataFrame, lower_col: str, higher_col: str, window: WindowSpec
    ) -> DataFrame:
        return df.select(
            *TOPIC_PARTITION,
            F.lag(lower_col).over(window).alias("lower"),
            F.col(higher_col).alias("higher"),
        )

    segment_pairs = pair_with_previous(
        offsets,
        "message",
        "message",
        Window.partitionBy(*segment_key).orderBy("message"),
    )
    boundary_pairs = pair_with_previous(
        segment_bounds,
        "last",
        "first",
        Window.partitionBy(*TOPIC_PARTITION).orderBy("stretch"),
    )
    return (
        segment_pairs.union(boundary_pairs)
        .filter("higher.offset - 1 > lower.offset")
        .selectExpr(
            *TOPIC_PARTITION,
            "lower.offset + 1 AS first_missing",
            "higher.offset - 1 AS last_missing",
            "higher.offset - lower.offset - 1 AS missing_messages",
            "lower.time AS time_before",
            "higher.time AS time_after",
        )
    )


def detect_volume_anomalies(messages: DataFrame) -> DataFrame:
    """Classify each hour's message count, including empty hours, against the mean of the preceding 24 hours.

    The unpartitioned windows process only one row per hour.
    """
    active_hour = period_index("kafka_timestamp", HOUR_SECONDS).alias("busy_hour")
    hourly_counts = (
        messages.groupBy(active_hour, *TOPIC_PARTITION, offset_block())
        .agg(count_distinct_messages().alias("messages"))
        .groupBy("busy_hour")
        .agg(*m.summed("messages"))
    )
    baseline_window = Window.orderBy("hour").rowsBetween(-BASELINE_HOURS, -1)
    has_full_baseline = F.count("*").over(baseline_window) == BASELINE_HOURS
    volume_status = (
        F.when(F.isnull("day_total"), "unknown")
        .when(
            F.col("messages") * BASELINE_HOURS > F.col("day_total") * BURST_FACTOR,
            "burst",
        )
        .when(
            F.col("messages") * (BASELINE_HOURS * DROP_FACTOR) < F.col("day_total"),
            "drop",
        )
        .otherwise("normal")
    )
    return (
        hourly_counts.withColumn(
            "next_busy_hour", F.lead("busy_hour").over(Window.orderBy("busy_hour"))
        )
        .withColumn(
            "hour",
            F.expr(
                "explode(sequence(busy_hour, coalesce(next_busy_hour - 1, busy_hour)))"
            ),
        )
        .withColumn("messages", F.expr("if(hour = busy_hour, messages, 0)"))
        .withColumn(
            "day_total",
            F.when(has_full_baseline, F.sum("messages").over(baseline_window)),
        )
        .select(
            F.timestamp_seconds(F.col("hour") * HOUR_SECONDS).alias("hour_timestamp"),
            "messages",
            (F.col("day_total") / BASELINE_HOURS).alias("baseline"),
            volume_status.alias("verdict"),
        )
    )


def payload_drift(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last seen times for each top-level payload key and JSON type.

    Most consecutive messages have the same shape (keys and types), so messages are counted per shape
    and only the distinct shapes are exploded. If a payload repeats a key, the last value is used.
    """
    payload_fields = get_parsed_object("parsed")
    shape_counts = (
        repartition_if_needed(messages, by=[*TOPIC_PARTITION, offset_block()])
        .withColumn("parsed", parse_payload(mark_strings(decode_payload("raw_value"))))
        .select(
            "*",
            evaluate_once(
                keys=F.map_keys(payload_fields),
                kinds=F.transform(F.map_values(payload_fields), json_kind),
            ),
        )
        .groupBy(*TOPIC_PARTITION, offset_block(), "keys", "kinds")
        .agg(
            count_distinct_messages().alias("messages"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
    )
    usage_aggs = [
        *m.summed("messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    return (
        shape_counts.groupBy("keys", "kinds")
        .agg(*usage_aggs)
        .select("*", F.posexplode("keys").alias("place", "key"))
        .filter("array_position(reverse(keys), key) = size(keys) - place")
        .groupBy(
            unmark_string(F.col("key")).alias("field_name"),
            F.expr("kinds[place] AS json_kind"),
        )
        .agg(*usage_aggs)
        .withColumn(
            "in_schema",
            F.col("field_name").isin([json_key(name) for name in EVENT_FIELDS]),
        )
    )


def ingest_lag(shipments: DataFrame) -> DataFrame:
    """Return batch sizes and the exact median, 95th percentile and maximum lag for each ingestion hour."""
    lag_us = F.unix_micros("inserted_at") - F.unix_micros(
        parse_event_time("event_timestamp")
    )
    lag_counts = cut_lineage(
        shipments.groupBy("inserted_at", lag_us.alias("lag")).agg(m.row_count("rows"))
    )
    lag_counts = lag_counts.withColumn("hour_timestamp", utc_hour("inserted_at"))
    batch_stats = (
        lag_counts.groupBy("hour_timestamp", "inserted_at")
        .agg(
            F.sum("rows").alias("rows"),
            F.expr("sum(if(lag IS NULL, rows, 0)) AS unreadable"),
        )
        .groupBy("hour_timestamp")
        .agg(
            m.row_count("batches"),
            F.sum("rows").alias("row_count"),
            F.max("rows").alias("largest_batch"),
            F.sum("unreadable").alias("unreadable_rows"),
        )
    )
    quantiles = (
        running_total(
            lag_counts.filter("lag IS NOT NULL"),
            ["hour_timestamp"],
            ["lag", "inserted_at"],
            "rows",
        )
        .groupBy("hour_timestamp")
        .agg(
            F.expr(
                "min(lag) FILTER (WHERE 100 * running >= 50 * total) AS median_lag_us"
            ),
            F.expr("min(lag) FILTER (WHERE 100 * running >= 95 * total) AS p95_lag_us"),
            F.max("lag").alias("max_lag_us"),
        )
    )
    return batch_stats.join(quantiles, "hour_timestamp", "left")
