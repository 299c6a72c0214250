SELECT
    shipping_mode, order_city AS origin_city, customer_city AS destination_city,
    count(*) AS shipment_count,
    count(*) FILTER (late_delivery_risk = 1) AS delayed,
    100 * delayed / shipment_count AS delayed_pct
FROM shipments
WHERE shipping_mode IS NOT NULL AND order_city IS NOT NULL AND customer_city IS NOT NULL
GROUP BY shipping_mode, order_city, customer_city
