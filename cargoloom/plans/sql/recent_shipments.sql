SELECT
    row_number() OVER (ORDER BY inserted_at DESC, record_id DESC)::INTEGER AS list_rank,
    record_id, shipment_id, customer_fname, customer_lname, customer_city, shipping_mode, delivery_status,
    late_delivery_risk, inserted_at, if(coalesce(late_delivery_risk, 0) = 0, 'success', 'danger') AS badge
FROM {{stored}}
QUALIFY list_rank <= 20
