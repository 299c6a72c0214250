"""Data quality checks for stored shipments: consistency rules, serving constraints, status corrections, profiling."""

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.functions import measures as m
from cargoloom.functions.numbers import finite
from cargoloom.functions.times import (
    HOUR_US,
    parse_event_time,
    parse_order_time,
    time_id_sort_key,
)
from cargoloom.operators import batch_tables
from cargoloom.operators.rows import evaluate_once
from cargoloom.operators.skew import Lookup
from cargoloom.schemas import DELIVERY_STATUSES, EVENT_FIELDS, LATE, SHIPPING_MODES

_HALF_CENT = 0.005

# The event fields that may change when a line is resent.
_CORRECTABLE_FIELDS = (
    "shipping_date",
    "delivery_date",
    "days_for_shipping_real",
    "delivery_status",
    "late_delivery_risk",
    "event_timestamp",
)

# Serving table constraints per event field: (required, maximum length, applies only to late lines).
_SERVED_FIELDS = {
    "shipping_mode": (True, batch_tables.MAX_MODE_LENGTH, False),
    "category_name": (True, batch_tables.MAX_CATEGORY_LENGTH, False),
    "customer_city": (True, batch_tables.MAX_PLACE_LENGTH, False),
    "customer_state": (False, batch_tables.MAX_PLACE_LENGTH, False),
    "customer_country": (False, batch_tables.MAX_PLACE_LENGTH, False),
    "order_city": (True, batch_tables.MAX_PLACE_LENGTH, False),
    "shipment_id": (True, batch_tables.MAX_ID_LENGTH, True),
    "order_id": (False, batch_tables.MAX_ID_LENGTH, True),
    "customer_fname": (False, batch_tables.MAX_NAME_LENGTH, True),
    "delivery_status": (False, batch_tables.MAX_STATUS_LENGTH, True),
}


def rules() -> dict[str, Column]:
    """Return each rule's predicate by name: true if violated, null if a required field is missing or invalid."""
    risk = F.col("late_delivery_risk")
    status = F.col("delivery_status")
    days = F.col("days_for_shipping_real")
    within_schedule = days <= F.col("days_for_shipment_scheduled")
    expected_sales = finite("product_price") * F.col("order_item_quantity")
    return {
        "risk_not_binary": ~risk.isin(0, 1),
        "unknown_status": ~status.isin(*DELIVERY_STATUSES),
        "unknown_mode": ~F.col("shipping_mode").isin(*SHIPPING_MODES),
        "risk_status_mismatch": (risk == 1) != (status == LATE),
        "late_within_schedule": F.when(
            risk.isNotNull() & within_schedule.isNotNull(),
            (risk == 1) & within_schedule,
        ),
        "negative_days": days < 0,
        "sales_mismatch": F.abs(finite("sales") - expected_sales) > _HALF_CENT,
        "shipped_before_ordered": parse_order_time("shipping_date")
        < parse_order_time("order_date"),
    }


def evaluate_rules(shipments: DataFrame) -> DataFrame:
    """Return one result column per rule, with the count of matching shipments in `rows`.

    Rows that violate a rule keep their record_id. The rest are aggregated into a few rows with a null record_id.
    """
    rule_exprs = rules()
    return (
        shipments.select("record_id", evaluate_once(**rule_exprs))
        .groupBy(
            F.when(F.greatest(*rule_exprs), F.col("record_id")).alias("record_id"),
            *rule_exprs,
        )
        .agg(m.row_count("rows"))
    )


def rule_violations(rule_results: DataFrame) -> DataFrame:
    """Return the record_id and rule_name of every violation in the output of `evaluate_rules`."""
    unpivoted = rule_results.unpivot(
        ["record_id", "rows"], None, "rule_name", "is_broken"
    )
    return unpivoted.filter("is_broken").select("record_id", "rule_name")


def rule_summary(rule_results: DataFrame) -> DataFrame:
    """Count the checked, skipped and violating rows per rule from the output of `evaluate_rules`."""
    rule_counts = [
        F.struct(
            F.lit(name).alias("rule_name"),
            _count_rows_where(F.isnotnull(name)).alias("checked_rows"),
            _count_rows_where(F.isnull(name)).alias("skipped_rows"),
            _count_rows_where(F.col(name)).alias("violations"),
        )
        for name in rule_results.drop("record_id", "rows").columns
    ]
    return rule_results.agg(F.array(*rule_counts).alias("rules")).select(
        F.inline("rules")
    )


def constraint_violations(shipments: DataFrame) -> DataFrame:
    """Return one row per value that a serving table would reject as a null key or as too long."""

    def build_check_sql(
        name: str, required: bool, max_length: int, only_if_late: bool
    ) -> str:
        exempt_clause = (
            "WHEN NOT late_delivery_risk <=> 1 THEN NULL" if only_if_late else ""
        )
        null_clause = f"WHEN {name} IS NULL THEN 'null_key'" if required else ""
        # Check the cheap byte length first, which skips the character count for nearly all values.
        length_clause = f"WHEN octet_length({name}) > {max_length} AND length({name}) > {max_length} THEN 'too_long'"
        return f"CASE {exempt_clause} {null_clause} {length_clause} END"

    checks = {
        name: build_check_sql(name, *constraint)
        for name, constraint in _SERVED_FIELDS.items()
    }
    result_structs = ", ".join(
        f"struct('{name}' AS field_name, {check_sql} AS violation, length({name}) AS value_length)"
        for name, check_sql in checks.items()
    )
    return (
        shipments.filter(f"coalesce({', '.join(checks.values())}) IS NOT NULL")
        .selectExpr("record_id", f"inline(array({result_structs}))")
        .filter("violation IS NOT NULL")
    )


def status_corrections(shipments: DataFrame) -> DataFrame:
    """Aggregate the lines whose first and last events differ in status, by first_status and last_status.

    Rows belong to the same line if they match on all fields known at order time. They are ordered by event
    time, so replayed duplicates and late-arriving originals cannot hide a correction; ingestion time is the
    fallback if event time is unparseable. Deduplication keeps both versions of a corrected line, so these counts
    show how much totals remain overstated. Statuses are hashed to avoid Spark's sort-based aggregation of strings.
    """
    valid_events = shipments.filter(
        "shipment_id IS NOT NULL AND delivery_status IS NOT NULL"
    )
    status_hash = F.xxhash64("delivery_status")
    version_key = time_id_sort_key("sent_at", "record_id")
    corrections = (
        valid_events.withColumn(
            "sent_at", F.coalesce(parse_event_time("event_timestamp"), "inserted_at")
        )
        .groupBy(*[name for name in EVENT_FIELDS if name not in _CORRECTABLE_FIELDS])
        .agg(
            F.min_by(status_hash, version_key).alias("first"),
            F.max_by(status_hash, version_key).alias("last"),
            (
                (F.unix_micros(F.max("sent_at")) - F.unix_micros(F.min("sent_at")))
                / HOUR_US
            ).alias("hours_between"),
        )
        .filter("first != last")
        .groupBy("first", "last")
        .agg(
            m.row_count("corrected_lines"),
            m.total_sales(),
            F.avg("hours_between").alias("avg_hours_between"),
        )
    )
    status_lookup = Lookup(
        valid_events.select("delivery_status")
        .distinct()
        .withColumn("hash", status_hash),
        ["hash"],
    )
    for hash_col, other_hash_col in permutations(("first", "last")):
        with_status = status_lookup.join(
            corrections.withColumn("hash", F.col(hash_col)), spread_by=[other_hash_col]
        )
        corrections = with_status.withColumnRenamed(
            "delivery_status", f"{hash_col}_status"
        )
    return corrections.select(
        "first_status",
        "last_status",
        "corrected_lines",
        "total_sales",
        "avg_hours_between",
    )


def field_profile(shipments: DataFrame) -> DataFrame:
    """Profile each event field: nulls, placeholders ('nan', '', NaN, infinities), distinct valid values and ranges.

    Counting per field and value first gives exact cardinalities for all fields with one shuffle,
    and partial aggregation combines frequent values before that shuffle.
    """
    stack_args = ", ".join(
        (
            f"'{name}', {name}, double(NULL)"
            if data_type == "string"
            else f"'{name}', string(NULL), double({name})"
        )
        for name, data_type in EVENT_FIELDS.items()
    )
    value_counts = (
        shipments.selectExpr(
            f"stack({len(EVENT_FIELDS)}, {stack_args}) AS (field_name, text, number)"
        )
        .groupBy("field_name", "text", "number")
        .agg(m.row_count("rows"))
    )
    zero_counts = shipments.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(EVENT_FIELDS))).alias("field_name"), F.lit(0).alias("rows")
    )
    is_null = F.expr("text IS NULL AND number IS NULL")
    is_valid = F.coalesce(~F.col("text").isin("nan", ""), finite("number").isNotNull())
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            _count_rows_where(is_null).alias("null_rows"),
            _count_rows_where(~is_null & ~is_valid).alias("placeholder_rows"),
            _count_rows_where(is_valid).alias("real_rows"),
            F.count_if(is_valid).alias("distinct_values"),
            F.min(finite("number")).alias("min_value"),
            F.max(finite("number")).alias("max_value"),
            F.max(F.when(is_valid, F.length("text"))).alias("max_length"),
        )
    )


def _count_rows_where(condition: Column) -> Column:
    """Return an aggregate that sums the `rows` column where the condition holds, or 0 if nothing matches."""
    return F.zeroifnull(F.sum(F.when(condition, F.col("rows"))))
