WITH versions AS (
    SELECT order_item_id, days_for_shipping_real, delivery_status, sales, NULL AS file_name, NULL AS line_no
    FROM order_lines
    UNION ALL
    SELECT
        integers['order item id'], try_cast(integers['days for shipping (real)'] AS INTEGER),
        texts['delivery status'], doubles['sales'], file_name, line_no
    FROM {{export_values}}
    WHERE surplus_cells = 0 AND integers['order item id'] = doubles['order item id']
)
SELECT
    order_item_id,
    CASE
        WHEN file_name IS NULL THEN 'kept'
        WHEN order_item_id IN (SELECT order_item_id FROM order_lines) THEN 'replaced'
        ELSE 'inserted'
    END AS outcome,
    days_for_shipping_real, delivery_status, sales, file_name
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY file_name DESC NULLS LAST, line_no DESC, days_for_shipping_real DESC NULLS LAST,
        delivery_status DESC NULLS LAST, sales DESC NULLS LAST
) = 1
