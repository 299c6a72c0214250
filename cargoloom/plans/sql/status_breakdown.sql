SELECT
    shipping_mode, delivery_status,
    count(*) AS shipment_count,
    count(*) FILTER (late_delivery_risk = 1) AS flagged_late,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY shipping_mode) AS share_pct,
    sum(sales) AS total_sales,
    if(delivery_status = 'Shipping on time', 'delivered', 'in_transit') AS headline_bucket
FROM {{stored}}
GROUP BY shipping_mode, delivery_status
