WITH months AS (
    SELECT
        shipping_mode, date_trunc('month', ordered_at)::DATE AS order_month,
        count(*) AS total_shipments, count(*) FILTER (late_delivery_risk = 1) AS delayed,
        100 * delayed / total_shipments AS delayed_pct
    FROM {{stored}}
    WHERE shipping_mode IS NOT NULL AND ordered_at IS NOT NULL
    GROUP BY shipping_mode, order_month
)
SELECT
    this.*,
    max(recent.delayed_pct) FILTER (recent.order_month = this.order_month - INTERVAL 1 MONTH) AS previous_delayed_pct,
    100 * sum(recent.delayed) / sum(recent.total_shipments) AS three_month_delayed_pct
FROM months AS this
JOIN months AS recent
    ON recent.shipping_mode = this.shipping_mode
    AND recent.order_month BETWEEN this.order_month - INTERVAL 2 MONTH AND this.order_month
GROUP BY ALL
