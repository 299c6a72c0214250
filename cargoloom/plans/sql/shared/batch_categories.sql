SELECT
    inserted_at AS updated_at,
    category_name,
    count(*) AS total_shipments,
    sum(sales) AS total_sales,
    avg(order_item_quantity) AS avg_quantity,
    round(sum((product_price::VARCHAR::DECIMAL(28, 2) * 100)::HUGEINT) / count(product_price)) / 100 AS avg_price
FROM {{stored}}
WHERE category_name IS NOT NULL
GROUP BY inserted_at, category_name
