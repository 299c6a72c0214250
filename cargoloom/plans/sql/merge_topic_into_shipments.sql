WITH kept AS (
    SELECT * EXCLUDE (record_id, inserted_at, ordered_at, shipped_at, event_at) FROM {{stored}}
), inserted AS (
    SELECT * EXCLUDE (topic, kafka_partition, kafka_offset, kafka_timestamp, event_time) FROM {{good_messages}}
    EXCEPT
    SELECT * FROM kept
)
SELECT
    shipping_mode, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_inserted,
    count(*) AS rows_after, sum(sales) AS total_sales
FROM (SELECT *, false AS is_new FROM kept UNION ALL SELECT *, true FROM inserted)
GROUP BY shipping_mode
