"""Reconcile stored shipments with the messages still retained in the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoloom.operators import events
from cargoloom.operators.skew import Lookup, repartition_if_needed
from cargoloom.schemas import EVENT_FIELDS, MESSAGE_ID, ORIGIN
from cargoloom.session import cached
from cargoloom.sinks.warehouse import Warehouse


def find_missing_events(shipments: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the distinct candidate events that match no stored row. Non-finite numbers are treated as null.

    Shipments span years but the topic retains only days, so only stored rows sent on a candidate's date
    are shuffled. Both sides are unioned and grouped, so partial aggregation deduplicates before the shuffle.
    """
    sent_day = F.coalesce(
        F.substring_index("event_timestamp", "T", 1), F.lit("")
    ).alias("sent_day")
    day_lookup = Lookup(candidates.select(sent_day).distinct(), ["sent_day"])
    same_day_shipments = day_lookup.join(
        shipments.select("*", sent_day), spread_by=["record_id"]
    )
    key_columns = events.identifying_columns(shipments)
    key_exprs = [
        events.sanitize_event_field(name).alias(name) if name in EVENT_FIELDS else name
        for name in key_columns
    ]
    return (
        candidates.select(*key_exprs, F.lit(False).alias("is_stored"))
        .union(same_day_shipments.select(*key_exprs, F.lit(True)))
        .groupBy(*key_columns)
        .agg(F.bool_or("is_stored").alias("is_stored"))
        .filter("NOT is_stored")
        .drop("is_stored")
    )


def catch_up(
    warehouse: Warehouse, shipments: DataFrame, messages: DataFrame
) -> DataFrame:
    """Write the shipments, plus any topic events missing from them, to the shipments_merged table.

    New rows get record ids above the current maximum; invalid messages go to unmerged_messages. Returns
    the merged table with an is_inserted column.
    """
    max_record_id = shipments.agg(F.max("record_id")).first()[0] or 0
    existing = shipments.select(
        "record_id", *events.identifying_columns(shipments), "inserted_at"
    )
    origin_columns = (
        [events.origin_from_headers()] if ORIGIN in shipments.columns else []
    )
    payloads = repartition_if_needed(
        messages.select(*events.POSITION_COLUMNS, "raw_value", *origin_columns),
        by=MESSAGE_ID,
    )
    with cached(events.decode_for_cache(payloads)) as decoded:
        inserted = find_missing_events(
            existing, decoded.filter("reason IS NULL")
        ).withColumns(
            {
                "record_id": F.monotonically_increasing_id() + (max_record_id + 1),
                "inserted_at": F.current_timestamp(),
            }
        )
        quarantined = events.select_quarantined(decoded).distinct()
        written_tables = warehouse.replace_all(
            {
                "shipments_merged": existing.unionByName(inserted),
                "unmerged_messages": quarantined,
            }
        )
    return written_tables["shipments_merged"].withColumn(
        "is_inserted", F.col("record_id") > max_record_id
    )
