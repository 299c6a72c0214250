WITH members AS (
    SELECT kafka_timestamp, member.key, member.type
    FROM {{messages}} AS message, json_each(message.doc) AS member
    QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset, member.key ORDER BY member.id DESC) = 1
)
SELECT
    key AS field_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type)
    END AS json_kind,
    count(*) AS messages,
    min(kafka_timestamp) AS first_seen,
    max(kafka_timestamp) AS last_seen,
    key IN (
        'shipment_id', 'order_id', 'order_date', 'shipping_date', 'delivery_date', 'product_name', 'category_name',
        'product_price', 'order_item_quantity', 'customer_fname', 'customer_lname', 'customer_city',
        'customer_state', 'customer_country', 'shipping_mode', 'order_city', 'order_state', 'order_country',
        'days_for_shipment_scheduled', 'days_for_shipping_real', 'delivery_status', 'late_delivery_risk', 'sales',
        'order_item_discount', 'order_item_profit_ratio', 'timestamp', 'event_type'
    ) AS in_schema
FROM members
GROUP BY key, json_kind
