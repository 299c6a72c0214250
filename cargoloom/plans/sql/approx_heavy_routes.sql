SELECT
    order_city AS origin_city, customer_city AS destination_city,
    count(*) AS approx_shipments, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM shipments
WHERE order_city IS NOT NULL AND customer_city IS NOT NULL
GROUP BY order_city, customer_city
QUALIFY 200 * approx_shipments >= total_rows
