WITH limits(field_name, is_required, most, only_if_late) AS (
    VALUES
        ('shipping_mode', true, 50, false), ('category_name', true, 150, false), ('customer_city', true, 100, false),
        ('customer_state', false, 100, false), ('customer_country', false, 100, false), ('order_city', true, 100, false),
        ('shipment_id', true, 100, true), ('order_id', false, 100, true), ('customer_fname', false, 200, true),
        ('delivery_status', false, 50, true)
), cells AS (
    FROM shipments UNPIVOT INCLUDE NULLS (cell FOR field_name IN (
        shipping_mode, category_name, customer_city, customer_state, customer_country, order_city,
        shipment_id, order_id, customer_fname, delivery_status
    ))
)
SELECT record_id, field_name, if(cell IS NULL, 'null_key', 'too_long') AS violation, length(cell)::INTEGER AS value_length
FROM cells
JOIN limits USING (field_name)
WHERE (NOT only_if_late OR late_delivery_risk = 1) AND (is_required AND cell IS NULL OR length(cell) > most)
