WITH busy AS (
    SELECT date_trunc('hour', kafka_timestamp) AS hour_timestamp, count(*) AS arrivals FROM {{messages}} GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(hour_timestamp), max(hour_timestamp), INTERVAL 1 HOUR)) AS hour_timestamp FROM busy
)
SELECT
    hour_timestamp,
    coalesce(arrivals, 0) AS messages,
    CASE WHEN count(*) OVER day_before = 24 THEN avg(coalesce(arrivals, 0)) OVER day_before END AS baseline,
    CASE
        WHEN baseline IS NULL THEN 'unknown'
        WHEN messages > 3 * baseline THEN 'burst'
        WHEN messages < baseline / 4 THEN 'drop'
        ELSE 'normal'
    END AS verdict
FROM calendar
LEFT JOIN busy USING (hour_timestamp)
WINDOW day_before AS (ORDER BY hour_timestamp ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
