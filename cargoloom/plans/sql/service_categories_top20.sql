SELECT
    category_name,
    sum(total_shipments)::BIGINT AS total_shipments,
    sum(total_sales) AS total_sales,
    avg(avg_quantity) AS avg_quantity,
    avg(avg_price) AS avg_price,
    row_number() OVER (ORDER BY round(sum(total_sales), 2) DESC NULLS LAST, category_name)::INTEGER AS list_rank
FROM {{batch_categories}}
GROUP BY category_name
QUALIFY list_rank <= 20
