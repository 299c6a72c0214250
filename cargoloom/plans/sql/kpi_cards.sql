WITH covered AS (
    SELECT 'all_time' AS kpi_scope, * FROM shipments
    UNION ALL
    SELECT 'latest_batch', * FROM shipments WHERE inserted_at = (SELECT max(inserted_at) FROM shipments)
)
SELECT
    kpi_scope,
    count(record_id) AS total_shipments,
    100 * count(*) FILTER (delivery_status = 'Shipping on time') / greatest(total_shipments, 1) AS delivered_pct,
    100 * count(*) FILTER (late_delivery_risk = 1) / greatest(total_shipments, 1) AS delayed_pct,
    coalesce(avg(days_for_shipping_real), 0) AS avg_delivery_days,
    (SELECT count(DISTINCT shipping_mode) FROM shipments) AS active_carriers
FROM (SELECT unnest(['latest_batch', 'all_time']) AS kpi_scope)
LEFT JOIN covered USING (kpi_scope)
GROUP BY kpi_scope
