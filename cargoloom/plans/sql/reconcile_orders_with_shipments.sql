WITH ordered AS (
    SELECT order_id::VARCHAR AS order_id, count(DISTINCT order_item_id) AS lines FROM order_lines GROUP BY ALL
), arrived AS (
    SELECT order_id, count(*) AS arrivals, max(inserted_at) AS last_inserted_at FROM {{stored}} GROUP BY ALL
)
SELECT
    order_id,
    coalesce(lines, 0) AS expected_lines,
    coalesce(arrivals, 0) AS stored_rows,
    CASE
        WHEN arrivals IS NULL THEN 'missing'
        WHEN lines IS NULL THEN 'unknown'
        WHEN arrivals < lines THEN 'short'
        ELSE 'surplus'
    END AS finding,
    last_inserted_at
FROM ordered
FULL JOIN arrived USING (order_id)
WHERE order_id IS NOT NULL AND lines IS DISTINCT FROM arrivals
