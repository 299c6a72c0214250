SELECT
    ['city', 'state', 'country', 'all'][
        1 + grouping(customer_country) + grouping(customer_state) + grouping(customer_city)
    ] AS geo_level,
    customer_country AS country, customer_state AS state, customer_city AS city_name,
    count(*) AS total_shipments, count(DISTINCT shipment_id) AS distinct_shipments,
    count(*) FILTER (late_delivery_risk = 1) AS delayed, sum(sales) AS total_sales,
    avg(days_for_shipping_real) AS avg_delivery_days
FROM {{stored}}
GROUP BY ROLLUP (customer_country, customer_state, customer_city)
