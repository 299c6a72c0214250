SELECT
    shipping_mode,
    row_number() OVER (
        PARTITION BY shipping_mode ORDER BY delayed_pct DESC, shipment_count DESC, origin_city, destination_city
    )::INTEGER AS list_rank,
    * EXCLUDE (shipping_mode)
FROM (
    SELECT *, 100 * sum(delayed) OVER carrier / sum(shipment_count) OVER carrier AS carrier_delayed_pct
    FROM {{carrier_routes}}
    WINDOW carrier AS (PARTITION BY shipping_mode)
)
WHERE shipment_count >= 5 AND delayed >= 1
QUALIFY list_rank <= 10
