WITH lines AS (
    SELECT
        customer_id, order_id,
        max(make_timestamp(epoch_us(order_date)))::DATE AS order_day,
        bool_or(late_delivery_risk = 1) AS is_late,
        coalesce((max(order_item_total) FILTER (isfinite(order_item_total)))::VARCHAR::DECIMAL(28, 2), 0) AS amount
    FROM order_lines
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id, order_id, order_item_id
), customers AS (
    SELECT
        customer_id,
        (max(max(order_day)) OVER () - max(order_day))::INTEGER AS recency_days,
        count(DISTINCT order_id) AS order_count,
        count(DISTINCT order_id) FILTER (is_late) AS late_orders,
        sum(amount)::DOUBLE AS net_sales
    FROM lines
    GROUP BY customer_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY net_sales) - 1) // count(*) OVER ())::INTEGER AS spend_score,
    concat(recency_score, frequency_score, spend_score) AS value_segment
FROM customers
