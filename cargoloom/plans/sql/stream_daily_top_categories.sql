SELECT
    arrival_day,
    row_number() OVER (
        PARTITION BY arrival_day ORDER BY round(sum(sales), 2) DESC NULLS LAST, category_name
    )::INTEGER AS list_rank,
    category_name, count(*) AS total_shipments, sum(sales) AS total_sales
FROM (SELECT *, kafka_timestamp::DATE AS arrival_day FROM {{good_messages}})
WHERE category_name IS NOT NULL
GROUP BY arrival_day, category_name
QUALIFY list_rank <= 6
