SELECT
    customer_city AS city_name, customer_state AS state, customer_country AS country,
    row_number() OVER (city ORDER BY count(*) DESC, category_name)::INTEGER AS list_rank,
    category_name, count(*) AS total_shipments, sum(sales) AS total_sales,
    100 * count(*) / sum(count(*)) OVER city AS share_pct
FROM {{stored}}
WHERE customer_city IS NOT NULL AND category_name IS NOT NULL
GROUP BY customer_city, customer_state, customer_country, category_name
WINDOW city AS (PARTITION BY customer_city, customer_state, customer_country)
QUALIFY list_rank <= 3
