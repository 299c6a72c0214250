-- Each message once, with its JSON object as doc and the reason why it is bad, if it is.
WITH texts AS (
    SELECT DISTINCT
        topic, kafka_partition, kafka_offset, make_timestamp(epoch_us(kafka_timestamp)) AS kafka_timestamp,
        octet_length(raw_value) AS payload_bytes, try(decode(raw_value)) AS payload
    FROM shipment_topic
), objects AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS doc FROM texts
), checked AS (
    SELECT *, list_sort(list_concat(
        list_filter(
            ['order_item_quantity', 'days_for_shipment_scheduled', 'days_for_shipping_real', 'late_delivery_risk'],
            lambda name: json_type(doc, name) != 'NULL'
                AND (json_type(doc, name) NOT IN ('BIGINT', 'UBIGINT') OR try_cast(doc ->> name AS INTEGER) IS NULL)
        ),
        list_filter(
            ['product_price', 'sales', 'order_item_discount', 'order_item_profit_ratio'],
            lambda name: json_type(doc, name) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        )
    )) AS mistyped
    FROM objects
)
SELECT
    * EXCLUDE (mistyped),
    CASE
        WHEN payload_bytes IS NULL THEN 'no_value'
        WHEN doc IS NULL THEN 'not_json_object'
        WHEN len(mistyped) > 0 THEN 'wrong_type'
    END AS reason,
    nullif(array_to_string(mistyped, ','), '') AS bad_fields
FROM checked
