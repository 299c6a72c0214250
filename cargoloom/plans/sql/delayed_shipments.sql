SELECT
    record_id, shipment_id, order_id, customer_fname AS customer_name, customer_city, shipping_mode,
    days_for_shipping_real AS delay_days, days_for_shipping_real::BIGINT - days_for_shipment_scheduled AS days_late,
    delivery_status, late_delivery_risk, inserted_at AS detected_at
FROM {{stored}}
WHERE late_delivery_risk = 1 AND shipment_id IS NOT NULL
