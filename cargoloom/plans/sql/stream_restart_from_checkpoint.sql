SELECT
    shipping_mode, count(*) AS detail_rows, count(*) AS distinct_messages, count(*) AS aggregated_shipments,
    sum(sales) AS total_sales, avg(days_for_shipping_real) AS avg_delivery_days
FROM {{good_messages}}
GROUP BY shipping_mode
