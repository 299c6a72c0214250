WITH stored AS {{stored}}, by_metric AS (
    SELECT 'stats' AS panel, 'total_shipments' AS label, count(*)::DOUBLE AS metric, 1 AS entries
    FROM stored WHERE inserted_at = (SELECT max(inserted_at) FROM stored)
    UNION ALL
    SELECT 'carriers', shipping_mode, count(*), NULL FROM stored WHERE shipping_mode IS NOT NULL GROUP BY shipping_mode
    UNION ALL
    SELECT 'categories', category_name, coalesce(round(sum(sales), 2), 0), 6
    FROM stored WHERE category_name IS NOT NULL GROUP BY category_name
    UNION ALL
    SELECT 'cities', customer_city, count(*), 10
    FROM stored WHERE customer_city IS NOT NULL GROUP BY customer_city, customer_state, customer_country
    UNION ALL
    SELECT 'delayed', shipment_id, days_for_shipping_real, 10
    FROM stored WHERE late_delivery_risk = 1 AND shipment_id IS NOT NULL
)
SELECT
    panel, row_number() OVER (PARTITION BY panel ORDER BY metric DESC NULLS LAST, label)::INTEGER AS list_rank,
    label, metric
FROM by_metric
QUALIFY entries IS NULL OR list_rank <= entries
UNION ALL
SELECT 'hourly', row_number() OVER (ORDER BY label)::INTEGER, label, count(*)
FROM (SELECT strftime(inserted_at, '%Y-%m-%d %H') AS label FROM stored)
GROUP BY label
UNION ALL
SELECT
    'recent', row_number() OVER (ORDER BY inserted_at DESC, record_id DESC)::INTEGER AS place,
    shipment_id, late_delivery_risk
FROM stored
QUALIFY place <= 10
