SELECT
    origin_city, destination_city,
    count(*)::INTEGER AS candidates,
    first(shipping_mode ORDER BY delayed_pct, shipment_count DESC, shipping_mode) AS best_carrier,
    min(delayed_pct) AS best_delayed_pct,
    first(shipping_mode ORDER BY shipment_count DESC, shipping_mode) AS usual_carrier,
    first(delayed_pct ORDER BY shipment_count DESC, shipping_mode) AS usual_delayed_pct
FROM {{carrier_routes}}
WHERE shipment_count >= 5
GROUP BY origin_city, destination_city
HAVING count(*) >= 2
