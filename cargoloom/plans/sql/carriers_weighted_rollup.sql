SELECT
    shipping_mode AS carrier_name,
    count(*) AS total_shipments,
    avg(days_for_shipping_real) AS avg_delivery_days,
    sum(sales) AS total_sales,
    sum(late_delivery_risk)::BIGINT AS delayed_shipments,
    100 * delayed_shipments / total_shipments AS late_rate,
    100 * count(*) FILTER (late_delivery_risk = 0) / total_shipments AS on_time_rate,
    if(on_time_rate > 80, 'success', 'warning') AS badge,
    row_number() OVER (ORDER BY count(*) DESC, shipping_mode)::INTEGER AS list_rank
FROM {{stored}}
WHERE shipping_mode IS NOT NULL
GROUP BY shipping_mode
