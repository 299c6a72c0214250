SELECT
    customer_city AS city_name, customer_state AS state, customer_country AS country,
    count(*) AS total_shipments, count(*) FILTER (late_delivery_risk = 1) AS delayed, sum(sales) AS total_sales,
    avg(days_for_shipping_real) AS avg_delivery_days, max(kafka_timestamp) AS last_message_at
FROM {{good_messages}}
WHERE customer_city IS NOT NULL
GROUP BY ALL
