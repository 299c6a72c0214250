-- The decoded events of the good messages, with event_time where the sender's time is readable.
SELECT
    topic, kafka_partition, kafka_offset, kafka_timestamp,
    doc ->> '$.shipment_id' AS shipment_id,
    doc ->> '$.order_id' AS order_id,
    doc ->> '$.order_date' AS order_date,
    doc ->> '$.shipping_date' AS shipping_date,
    doc ->> '$.delivery_date' AS delivery_date,
    doc ->> '$.product_name' AS product_name,
    doc ->> '$.category_name' AS category_name,
    list_filter([try_cast(doc ->> '$.product_price' AS DOUBLE)], lambda x: isfinite(x))[1] AS product_price,
    try_cast(doc ->> '$.order_item_quantity' AS INTEGER) AS order_item_quantity,
    doc ->> '$.customer_fname' AS customer_fname,
    doc ->> '$.customer_lname' AS customer_lname,
    doc ->> '$.customer_city' AS customer_city,
    doc ->> '$.customer_state' AS customer_state,
    doc ->> '$.customer_country' AS customer_country,
    doc ->> '$.shipping_mode' AS shipping_mode,
    doc ->> '$.order_city' AS order_city,
    doc ->> '$.order_state' AS order_state,
    doc ->> '$.order_country' AS order_country,
    try_cast(doc ->> '$.days_for_shipment_scheduled' AS INTEGER) AS days_for_shipment_scheduled,
    try_cast(doc ->> '$.days_for_shipping_real' AS INTEGER) AS days_for_shipping_real,
    doc ->> '$.delivery_status' AS delivery_status,
    try_cast(doc ->> '$.late_delivery_risk' AS INTEGER) AS late_delivery_risk,
    list_filter([try_cast(doc ->> '$.sales' AS DOUBLE)], lambda x: isfinite(x))[1] AS sales,
    list_filter([try_cast(doc ->> '$.order_item_discount' AS DOUBLE)], lambda x: isfinite(x))[1] AS order_item_discount,
    list_filter([try_cast(doc ->> '$.order_item_profit_ratio' AS DOUBLE)], lambda x: isfinite(x))[1]
        AS order_item_profit_ratio,
    doc ->> '$.timestamp' AS event_timestamp,
    doc ->> '$.event_type' AS event_type,
    CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
        THEN try_cast(event_timestamp AS TIMESTAMP) END AS event_time
FROM {{messages}}
WHERE reason IS NULL
