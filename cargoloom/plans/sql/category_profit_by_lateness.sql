SELECT
    category_name, coalesce(late_delivery_risk = 1, false) AS is_late,
    count(*) AS total_shipments, sum(sales) AS gross_sales, sum(order_item_discount) AS discounts,
    sum(sales - order_item_discount) AS net_sales,
    sum((sales - order_item_discount) * order_item_profit_ratio) AS profit,
    CASE WHEN round(net_sales, 2) != 0 THEN 100 * profit / net_sales END AS margin_pct
FROM {{stored}}
WHERE category_name IS NOT NULL
    AND sales + order_item_discount + order_item_profit_ratio IS NOT NULL
    AND delivery_status IS DISTINCT FROM 'Shipping canceled'
GROUP BY category_name, is_late
