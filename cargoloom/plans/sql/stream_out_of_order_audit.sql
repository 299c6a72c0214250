WITH usable AS (
    SELECT *, CASE WHEN event_time <= kafka_timestamp + INTERVAL 1 MINUTE THEN epoch_us(event_time) END AS event_us
    FROM {{good_messages}}
), measured AS (
    SELECT *, max(event_us) OVER earlier - event_us AS lateness
    FROM usable
    WINDOW earlier AS (
        PARTITION BY topic, kafka_partition ORDER BY kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    topic, kafka_partition, count(*) AS messages, count(*) - count(event_us) AS timeless,
    count(*) FILTER (lateness > 0) AS out_of_order, count(*) FILTER (lateness > 7200000000) AS beyond_two_hours,
    greatest(max(lateness), 0) AS max_lateness_us
FROM measured
GROUP BY topic, kafka_partition
