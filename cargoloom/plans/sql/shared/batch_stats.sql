SELECT
    inserted_at AS stats_timestamp,
    count(*) AS total_shipments,
    count(*) FILTER (delivery_status = 'Shipping on time') AS delivered,
    total_shipments - delivered AS in_transit,
    count(*) FILTER (late_delivery_risk = 1) AS delayed,
    coalesce(avg(days_for_shipping_real), 0) AS avg_delivery_days,
    100 * delivered / total_shipments AS on_time_delivery_rate
FROM {{stored}}
GROUP BY inserted_at
