WITH paused AS (
    SELECT *, kafka_timestamp - lag(kafka_timestamp) OVER (PARTITION BY shipment_id ORDER BY kafka_timestamp) AS pause
    FROM {{good_messages}}
    WHERE shipment_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY shipment_id ORDER BY kafka_timestamp) AS number
    FROM paused
)
SELECT
    shipment_id, min(kafka_timestamp) AS first_item_at, max(kafka_timestamp) AS last_item_at,
    count(*) AS item_events, sum(sales) AS total_sales, count(*) FILTER (late_delivery_risk = 1) > 0 AS any_late
FROM numbered
GROUP BY shipment_id, number
