WITH placed AS (
    SELECT
        customer_id, order_id, make_timestamp(epoch_us(min(order_date))) AS placed_at,
        count(*) FILTER (late_delivery_risk = 1) > 0 AS is_late
    FROM order_lines
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id, order_id
), numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY customer_id ORDER BY placed_at, order_id) AS place,
        row_number() OVER (PARTITION BY customer_id, is_late ORDER BY placed_at, order_id) AS place_among_alike,
        count(*) OVER (PARTITION BY customer_id) AS last_place
    FROM placed
)
SELECT
    customer_id, arg_min(order_id, place) AS first_order_id, count(*) AS late_orders,
    min(placed_at) AS started_at, max(placed_at) AS ended_at, bool_or(place = last_place) AS is_ongoing
FROM numbered
WHERE is_late
GROUP BY customer_id, place - place_among_alike
HAVING count(*) >= 3
