WITH history AS (
    SELECT
        order_city, customer_city,
        avg(days_for_shipping_real) AS baseline_days, count(days_for_shipping_real) AS history_rows
    FROM shipments
    GROUP BY ALL
)
SELECT
    topic, kafka_partition, kafka_offset, shipment_id, order_city AS origin_city, customer_city AS destination_city,
    days_for_shipping_real, baseline_days, history_rows
FROM {{good_messages}}
JOIN history USING (order_city, customer_city)
WHERE history_rows >= 5 AND days_for_shipping_real - baseline_days > 2
