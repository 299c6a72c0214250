SELECT
    inserted_at AS updated_at, customer_city AS city_name, customer_state AS state, customer_country AS country,
    count(*) AS total_shipments, sum(sales) AS total_sales, avg(days_for_shipping_real) AS avg_delivery_days
FROM {{stored}}
WHERE customer_city IS NOT NULL
GROUP BY ALL
