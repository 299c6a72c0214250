WITH ranked AS (
    SELECT
        category_name, count(*) AS total_shipments, sum(sales) AS total_sales,
        avg(order_item_quantity) AS avg_quantity, avg(product_price) AS avg_price,
        row_number() OVER (ORDER BY round(sum(sales), 2) DESC NULLS LAST, category_name)::INTEGER AS list_rank
    FROM {{stored}}
    WHERE category_name IS NOT NULL
    GROUP BY category_name
)
SELECT *, CASE WHEN list_rank <= 6
    THEN 100 * total_sales / (SELECT nullif(round(sum(total_sales), 6), 0) FROM ranked WHERE list_rank <= 6)
END AS chart_share_pct
FROM ranked
WHERE list_rank <= 20
