SELECT
    inserted_at AS updated_at, shipping_mode,
    count(*) AS shipment_count, avg(days_for_shipping_real) AS avg_delivery_days, sum(sales) AS total_sales
FROM {{stored}}
GROUP BY ALL
