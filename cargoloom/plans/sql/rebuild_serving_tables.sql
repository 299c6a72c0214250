WITH sides AS (
    SELECT *, true AS is_before FROM {{stored}}
    UNION ALL BY NAME
    SELECT *, false AS is_before FROM {{distinct_events}}
), keyed AS (
    SELECT 'shipping_mode_stats' AS table_name, shipping_mode AS key_1, NULL AS key_2, NULL AS key_3, sales, is_before
    FROM sides
    UNION ALL SELECT 'category_analytics', category_name, NULL, NULL, sales, is_before FROM sides
    UNION ALL SELECT 'city_stats', customer_city, customer_state, customer_country, sales, is_before FROM sides
    UNION ALL SELECT 'route_analytics', order_city, customer_city, NULL, sales, is_before FROM sides
        WHERE customer_city IS NOT NULL
)
SELECT
    table_name, key_1, key_2, key_3,
    count(*) FILTER (is_before) AS shipments_before, count(*) FILTER (NOT is_before) AS shipments_after,
    sum(sales) FILTER (is_before) AS sales_before, sum(sales) FILTER (NOT is_before) AS sales_after
FROM keyed
WHERE key_1 IS NOT NULL
GROUP BY ALL
