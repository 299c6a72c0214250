SELECT
    row_number() OVER (ORDER BY days_for_shipping_real DESC NULLS LAST, shipment_id, record_id)::INTEGER AS list_rank,
    record_id, shipment_id, customer_fname AS customer_name, customer_city,
    days_for_shipping_real AS delay_days, inserted_at AS detected_at
FROM {{stored}}
WHERE late_delivery_risk = 1 AND shipment_id IS NOT NULL
QUALIFY list_rank <= 50
