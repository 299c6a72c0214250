-- Each stored event once.
SELECT * REPLACE (CASE WHEN isfinite(sales) THEN sales END AS sales)
FROM (SELECT DISTINCT * EXCLUDE (record_id, inserted_at) FROM shipments)
