SELECT
    coalesce(strftime(ordered_at, '%Y-%m'), 'unknown') AS order_month,
    count(*) AS row_count,
    min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at,
    max(shipped_at) AS last_shipped_at, max(event_at) AS last_event_at,
    count(*) - count(shipped_at) AS unreadable_shipping_dates, count(*) - count(event_at) AS unreadable_event_times
FROM {{stored}}
GROUP BY order_month
