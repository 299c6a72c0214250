SELECT
    inserted_at::DATE AS batch_day, category_name,
    count(DISTINCT inserted_at) AS batches, count(*) AS total_shipments, sum(sales) AS total_sales,
    sum(order_item_quantity)::BIGINT AS quantity_sum, count(order_item_quantity) AS quantity_count,
    sum(product_price) AS price_sum, count(product_price) AS price_count
FROM {{stored}}
WHERE category_name IS NOT NULL
GROUP BY ALL
