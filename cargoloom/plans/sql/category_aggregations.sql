SELECT
    inserted_at AS updated_at, category_name,
    count(*) AS shipment_count, sum(sales) AS total_sales, avg(order_item_quantity) AS avg_quantity
FROM {{stored}}
GROUP BY ALL
