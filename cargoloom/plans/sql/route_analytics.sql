SELECT
    inserted_at AS updated_at, order_city AS origin_city, customer_city AS destination_city,
    count(*) AS shipment_count, avg(days_for_shipping_real) AS avg_delivery_days, sum(sales) AS total_sales
FROM {{stored}}
WHERE order_city IS NOT NULL AND customer_city IS NOT NULL
GROUP BY ALL
