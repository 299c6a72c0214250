SELECT
    shipment_id, count(*) AS item_events,
    count(DISTINCT product_name) AS distinct_products, count(DISTINCT shipping_mode) AS distinct_carriers,
    sum(order_item_quantity)::BIGINT AS units, sum(sales) AS total_sales, max(days_for_shipping_real) AS slowest_days,
    count(*) FILTER (late_delivery_risk = 1) > 0 AS any_late,
    count(*) FILTER (delivery_status = 'Shipping on time') = count(*) AS all_on_time
FROM {{distinct_events}}
WHERE shipment_id IS NOT NULL
GROUP BY shipment_id
