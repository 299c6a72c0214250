SELECT
    inserted_at AS updated_at, shipping_mode,
    count(*) AS total_shipments, avg(days_for_shipping_real) AS avg_delivery_days, sum(sales) AS total_sales
FROM {{stored}}
WHERE shipping_mode IS NOT NULL
GROUP BY ALL
