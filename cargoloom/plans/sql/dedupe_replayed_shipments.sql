SELECT
    first(record_id ORDER BY stored_at, record_id) AS record_id, shipment_id, min(stored_at) AS inserted_at,
    count(*) AS copies, max(stored_at) AS last_inserted_at
FROM (SELECT *, make_timestamp(epoch_us(inserted_at)) AS stored_at FROM shipments)
GROUP BY
    shipment_id, order_id, order_date, shipping_date, delivery_date, product_name, category_name, product_price,
    order_item_quantity, customer_fname, customer_lname, customer_city, customer_state, customer_country,
    shipping_mode, order_city, order_state, order_country, days_for_shipment_scheduled, days_for_shipping_real,
    delivery_status, late_delivery_risk, sales, order_item_discount, order_item_profit_ratio, event_timestamp,
    event_type
