SELECT
    shipping_mode AS carrier_name,
    count(*) AS total_shipments,
    avg(days_for_shipping_real) AS avg_delivery_days,
    sum(late_delivery_risk)::BIGINT AS delayed_shipments,
    100 * delayed_shipments / total_shipments AS late_rate,
    row_number() OVER (ORDER BY count(*) DESC, shipping_mode)::INTEGER AS list_rank
FROM {{export_events}}
WHERE reason IS NULL AND shipping_mode IS NOT NULL
GROUP BY shipping_mode
