SELECT
    row_number() OVER (
        ORDER BY count(*) DESC, customer_city, customer_state NULLS LAST, customer_country NULLS LAST
    )::INTEGER AS list_rank,
    customer_city AS city_name, customer_state AS state, customer_country AS country,
    count(*) AS total_shipments, sum(sales) AS total_sales
FROM {{stored}}
WHERE customer_city IS NOT NULL
GROUP BY customer_city, customer_state, customer_country
QUALIFY list_rank <= 10
