SELECT *, row_number() OVER (ORDER BY hour_timestamp)::INTEGER AS list_rank
FROM (
    SELECT date_trunc('hour', inserted_at) AS hour_timestamp, count(*) AS shipment_count, sum(sales) AS total_sales
    FROM {{stored}}
    GROUP BY ALL
)
