WITH sent AS (
    SELECT shipments.*, coalesce(stored.event_at, stored.inserted_at) AS sent_at
    FROM shipments JOIN {{stored}} AS stored USING (record_id)
), lines AS (
    SELECT
        sales,
        first(delivery_status ORDER BY sent_at, record_id) AS first_status,
        last(delivery_status ORDER BY sent_at, record_id) AS last_status,
        (epoch_us(max(sent_at)) - epoch_us(min(sent_at))) / 3600e6 AS hours_between
    FROM sent
    WHERE shipment_id IS NOT NULL AND delivery_status IS NOT NULL
    GROUP BY
        shipment_id, order_id, order_date, product_name, category_name, product_price, order_item_quantity,
        customer_fname, customer_lname, customer_city, customer_state, customer_country, shipping_mode,
        order_city, order_state, order_country, days_for_shipment_scheduled, sales, order_item_discount,
        order_item_profit_ratio, event_type
)
SELECT
    first_status, last_status,
    count(*) AS corrected_lines,
    sum(sales) FILTER (isfinite(sales)) AS total_sales,
    avg(hours_between) AS avg_hours_between
FROM lines
WHERE first_status != last_status
GROUP BY first_status, last_status
