WITH accepted AS (
    SELECT event_time, sales
    FROM {{good_messages}}
    WHERE event_time BETWEEN kafka_timestamp - INTERVAL 120 MINUTE AND kafka_timestamp + INTERVAL 1 MINUTE
)
SELECT date_trunc('hour', event_time) AS hour_timestamp, count(*) AS shipment_count, sum(sales) AS total_sales
FROM accepted
GROUP BY hour_timestamp
HAVING hour_timestamp + INTERVAL 1 HOUR <= (SELECT max(event_time) FROM accepted) - INTERVAL 121 MINUTE
