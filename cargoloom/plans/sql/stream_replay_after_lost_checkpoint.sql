SELECT
    category_name, count(*) AS detail_rows, count(*) AS shipment_count,
    sum(sales) AS total_sales, avg(order_item_quantity) AS avg_quantity
FROM {{good_messages}}
GROUP BY category_name
