WITH lost AS (
    SELECT order_id::VARCHAR AS order_id, sales
    FROM order_lines
    ANTI JOIN shipments ON shipments.order_id = order_lines.order_id::VARCHAR
    WHERE order_lines.order_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_lines.order_id, order_item_id
        ORDER BY days_for_shipping_real DESC NULLS LAST, delivery_status DESC NULLS LAST, sales DESC NULLS LAST
    )
)
SELECT order_id, count(*) AS resent_lines, sum(sales) FILTER (isfinite(sales)) AS total_sales
FROM lost
GROUP BY order_id
