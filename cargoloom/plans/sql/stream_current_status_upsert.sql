SELECT
    shipment_id, event_time, delivery_status, shipping_mode, days_for_shipping_real, late_delivery_risk,
    count(*) OVER (PARTITION BY shipment_id) AS events_seen
FROM {{good_messages}}
WHERE shipment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY shipment_id
    ORDER BY event_time DESC NULLS LAST, kafka_timestamp DESC, topic DESC, kafka_partition DESC, kafka_offset DESC
) = 1
