SELECT
    shipping_mode, ordered_at::DATE + age::INTEGER AS backlog_day, count(*) AS open_lines,
    count(*) FILTER (age >= days_for_shipment_scheduled) AS overdue_lines, max(age)::INTEGER AS oldest_age_days
FROM (
    SELECT *, unnest(range(shipped_at::DATE - ordered_at::DATE)) AS age
    FROM {{stored}}
    WHERE shipping_mode IS NOT NULL AND delivery_status IS DISTINCT FROM 'Shipping canceled'
)
GROUP BY shipping_mode, backlog_day
