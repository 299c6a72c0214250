SELECT
    date_trunc('hour', kafka_timestamp) - to_hours(hours_back) AS window_start,
    shipping_mode,
    count(*) AS total_shipments,
    count(*) FILTER (late_delivery_risk = 1) AS delayed,
    100 * count(*) FILTER (late_delivery_risk = 0) / total_shipments AS on_time_rate,
    if(on_time_rate > 80, 'success', 'warning') AS badge
FROM (SELECT *, unnest(range(6)) AS hours_back FROM {{good_messages}})
WHERE shipping_mode IS NOT NULL
GROUP BY window_start, shipping_mode
