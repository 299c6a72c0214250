SELECT
    inserted_at AS updated_at,
    shipping_mode AS carrier_name,
    count(*) AS total_shipments,
    avg(days_for_shipping_real) AS avg_delivery_days,
    sum(late_delivery_risk)::BIGINT AS delayed_shipments,
    100 * delayed_shipments / total_shipments AS late_rate,
    100 * count(*) FILTER (late_delivery_risk = 0) / total_shipments AS on_time_rate
FROM {{stored}}
WHERE shipping_mode IS NOT NULL
GROUP BY inserted_at, shipping_mode
