WITH described AS (
    SELECT order_id::VARCHAR AS order_id, min(market) AS market, min(customer_segment) AS customer_segment
    FROM order_lines
    GROUP BY ALL
), enriched AS (
    SELECT
        coalesce(market, 'unknown') AS market, coalesce(customer_segment, 'unknown') AS customer_segment,
        coalesce(shipping_mode, 'unknown') AS shipping_mode, late_delivery_risk, sales, days_for_shipping_real
    FROM {{stored}}
    LEFT JOIN described USING (order_id)
)
SELECT
    market, customer_segment, shipping_mode,
    count(*) AS total_shipments, count(*) FILTER (late_delivery_risk = 1) AS delayed,
    sum(sales) AS total_sales, avg(days_for_shipping_real) AS avg_delivery_days
FROM enriched
GROUP BY CUBE (market, customer_segment, shipping_mode)
