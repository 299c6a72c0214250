SELECT
    shipping_mode, days_late,
    count(*) AS shipment_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY shipping_mode) AS share_pct,
    100 * any_value(share_up_to) AS cumulative_pct
FROM (
    SELECT
        shipping_mode, days_for_shipping_real::BIGINT - days_for_shipment_scheduled AS days_late,
        cume_dist() OVER (PARTITION BY shipping_mode ORDER BY days_late) AS share_up_to
    FROM shipments
    WHERE shipping_mode IS NOT NULL AND days_late IS NOT NULL
)
GROUP BY shipping_mode, days_late
