"""Schemas for an order line as a CSV record, a JSON event, a topic message and a stored row."""

from collections.abc import Mapping

# Shipment event fields and their types, in message order. Each event represents one order line.
EVENT_FIELDS = {
    "shipment_id": "string",
    "order_id": "string",
    "order_date": "string",
    "shipping_date": "string",
    "delivery_date": "string",
    "product_name": "string",
    "category_name": "string",
    "product_price": "double",
    "order_item_quantity": "int",
    "customer_fname": "string",
    "customer_lname": "string",
    "customer_city": "string",
    "customer_state": "string",
    "customer_country": "string",
    "shipping_mode": "string",
    "order_city": "string",
    "order_state": "string",
    "order_country": "string",
    "days_for_shipment_scheduled": "int",
    "days_for_shipping_real": "int",
    "delivery_status": "string",
    "late_delivery_risk": "int",
    "sales": "double",
    "order_item_discount": "double",
    "order_item_profit_ratio": "double",
    "event_timestamp": "string",
    "event_type": "string",
}
NUMERIC_EVENT_FIELDS = sorted(
    name for name, dtype in EVENT_FIELDS.items() if dtype != "string"
)

# Schema of a stored event. Rows with the same inserted_at were written by the same micro-batch.
SHIPMENT_FIELDS = {"record_id": "bigint", **EVENT_FIELDS, "inserted_at": "timestamp"}

# Order line fields and their types, as exported by the order system.
ORDER_FIELDS = {
    "order_item_id": "bigint",
    "order_id": "bigint",
    "order_date": "timestamp",
    "shipping_date": "timestamp",
    "payment_type": "string",
    "order_status": "string",
    "delivery_status": "string",
    "days_for_shipment_scheduled": "int",
    "days_for_shipping_real": "int",
    "late_delivery_risk": "int",
    "customer_id": "bigint",
    "order_customer_id": "bigint",
    "customer_fname": "string",
    "customer_lname": "string",
    "customer_email": "string",
    "customer_password": "string",
    "customer_segment": "string",
    "customer_street": "string",
    "customer_zipcode": "string",
    "customer_city": "string",
    "customer_state": "string",
    "customer_country": "string",
    "latitude": "double",
    "longitude": "double",
    "order_city": "string",
    "order_state": "string",
    "order_country": "string",
    "order_region": "string",
    "market": "string",
    "order_item_quantity": "int",
    "order_item_product_price": "double",
    "sales": "double",
    "order_item_discount_rate": "double",
    "order_item_discount": "double",
    "order_item_total": "double",
    "sales_per_customer": "double",
    "order_item_profit_ratio": "double",
    "order_profit_per_order": "double",
    "benefit_per_order": "double",
    "product_card_id": "bigint",
    "order_item_cardprod_id": "bigint",
    "product_name": "string",
    "product_description": "string",
    "product_image": "string",
    "product_price": "double",
    "product_status": "int",
    "category_id": "bigint",
    "product_category_id": "bigint",
    "category_name": "string",
    "department_id": "bigint",
    "department_name": "string",
    "shipping_mode": "string",
}

# Maps each event field to its source order field. The producer sets event_timestamp and event_type.
EVENT_SOURCES = {
    name: {"shipment_id": "order_id", "delivery_date": "delivery_status"}.get(
        name, name
    )
    for name in EVENT_FIELDS
    if name not in ("event_timestamp", "event_type")
}

# Shipment detail column that identifies an event's source order line, if the producer supplied it.
ORIGIN = "origin"

# Common message schema used by all jobs, regardless of the topic implementation.
MESSAGE_FIELDS = {
    "topic": "string",
    "kafka_partition": "int",
    "kafka_offset": "bigint",
    "kafka_timestamp": "timestamp",
    "kafka_key": "binary",
    "raw_value": "binary",
}
MESSAGE_FIELDS_WITH_HEADERS = {
    **MESSAGE_FIELDS,
    "headers": "array<struct<key: string, value: binary>>",
}
TOPIC_PARTITION = ("topic", "kafka_partition")
MESSAGE_ID = (*TOPIC_PARTITION, "kafka_offset")
ARRIVAL_ORDER = ("kafka_timestamp", *MESSAGE_ID)

# Status, carrier and event type values used by the order system.
ADVANCE = "Advance shipping"
ON_TIME = "Shipping on time"
LATE = "Late delivery"
CANCELED = "Shipping canceled"
DELIVERY_STATUSES = (ADVANCE, ON_TIME, LATE, CANCELED)
SHIPPING_MODES = ("Standard Class", "Second Class", "First Class", "Same Day")
SUSPECTED_FRAUD = "SUSPECTED_FRAUD"
SHIPMENT_CREATED = "SHIPMENT_CREATED"


def json_key(field: str) -> str:
    """Return the JSON payload key for an event field."""
    return "timestamp" if field == "event_timestamp" else field


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of field names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())
