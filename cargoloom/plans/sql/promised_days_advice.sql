SELECT
    shipping_mode,
    order_country AS origin_country,
    count(*) AS shipment_count,
    avg(days_for_shipment_scheduled) AS avg_promised_days,
    100 * count(*) FILTER (days_for_shipping_real <= days_for_shipment_scheduled) / count(*) AS promise_kept_pct,
    list_sort(list(days_for_shipping_real))[(90 * count(*) + 99) // 100] AS advised_days
FROM shipments
WHERE shipping_mode IS NOT NULL AND order_country IS NOT NULL AND days_for_shipment_scheduled IS NOT NULL
    AND days_for_shipping_real >= 0 AND delivery_status IS DISTINCT FROM 'Shipping canceled'
GROUP BY shipping_mode, order_country
