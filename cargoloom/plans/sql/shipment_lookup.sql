SELECT * REPLACE (make_timestamp(epoch_us(inserted_at)) AS inserted_at)
FROM shipments
WHERE shipment_id = (
    SELECT shipment_id
    FROM shipments
    WHERE shipment_id IS NOT NULL
    GROUP BY inserted_at, shipment_id
    ORDER BY inserted_at DESC, count(*) DESC, shipment_id
    LIMIT 1
)
