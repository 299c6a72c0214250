SELECT
    time_basis, inserted_at AS created_at, date_trunc('hour', instant) AS hour_timestamp,
    count(*) AS shipment_count, sum(sales) AS total_sales
FROM (
    SELECT inserted_at, sales, unnest(['processing', 'event']) AS time_basis, unnest([inserted_at, event_at]) AS instant
    FROM {{stored}}
)
WHERE instant IS NOT NULL
GROUP BY ALL
