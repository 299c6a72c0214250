SELECT
    shipment_id, kafka_timestamp AS detected_at, kafka_partition, kafka_offset, customer_fname AS customer_name,
    customer_city, shipping_mode, days_for_shipping_real AS delay_days
FROM {{good_messages}}
WHERE shipment_id IS NOT NULL AND late_delivery_risk = 1
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY kafka_timestamp, topic, kafka_partition, kafka_offset) = 1
