-- The data lines as events, with the reason and field that reject them, if any.
WITH faults AS (
    SELECT
        *,
        list_filter(numeric_fields, lambda field: texts[field[2]] IS NOT NULL AND if(
            field[3] = 'int', try_cast(integers[field[2]] AS INTEGER), doubles[field[2]]
        ) IS NULL)[1][1] AS not_a_number,
        list_filter(numeric_fields, lambda field:
            field[3] = 'int' AND field[2] IN headers AND texts[field[2]] IS NULL
        )[1][1] AS missing_integer
    FROM (
        SELECT *, [
            ['days_for_shipment_scheduled', 'days for shipment (scheduled)', 'int'],
            ['days_for_shipping_real', 'days for shipping (real)', 'int'],
            ['late_delivery_risk', 'late_delivery_risk', 'int'],
            ['order_item_discount', 'order item discount', 'double'],
            ['order_item_profit_ratio', 'order item profit ratio', 'double'],
            ['order_item_quantity', 'order item quantity', 'int'],
            ['product_price', 'product price', 'double'],
            ['sales', 'sales', 'double']
        ] AS numeric_fields
        FROM {{export_values}}
    )
)
SELECT
    file_name, line_no, line_text,
    CASE
        WHEN surplus_cells > 0 THEN 'surplus_cells'
        WHEN not_a_number IS NOT NULL THEN 'not_a_number'
        WHEN missing_integer IS NOT NULL THEN 'missing_integer'
    END AS reason,
    CASE WHEN surplus_cells <= 0 THEN coalesce(not_a_number, missing_integer) END AS field_name,
    if('order id' IN headers, texts['order id'], '') AS shipment_id,
    if('order id' IN headers, texts['order id'], '') AS order_id,
    if('order date (dateorders)' IN headers, texts['order date (dateorders)'], '') AS order_date,
    if('shipping date (dateorders)' IN headers, texts['shipping date (dateorders)'], '') AS shipping_date,
    if('delivery status' IN headers, texts['delivery status'], '') AS delivery_date,
    if('product name' IN headers, texts['product name'], '') AS product_name,
    if('category name' IN headers, texts['category name'], '') AS category_name,
    if('product price' IN headers, doubles['product price'], 0) AS product_price,
    if('order item quantity' IN headers, integers['order item quantity'], 0) AS order_item_quantity,
    if('customer fname' IN headers, texts['customer fname'], '') AS customer_fname,
    if('customer lname' IN headers, texts['customer lname'], '') AS customer_lname,
    if('customer city' IN headers, texts['customer city'], '') AS customer_city,
    if('customer state' IN headers, texts['customer state'], '') AS customer_state,
    if('customer country' IN headers, texts['customer country'], '') AS customer_country,
    if('shipping mode' IN headers, texts['shipping mode'], '') AS shipping_mode,
    if('order city' IN headers, texts['order city'], '') AS order_city,
    if('order state' IN headers, texts['order state'], '') AS order_state,
    if('order country' IN headers, texts['order country'], '') AS order_country,
    if('days for shipment (scheduled)' IN headers, integers['days for shipment (scheduled)'], 0)
        AS days_for_shipment_scheduled,
    if('days for shipping (real)' IN headers, integers['days for shipping (real)'], 0) AS days_for_shipping_real,
    if('delivery status' IN headers, texts['delivery status'], '') AS delivery_status,
    if('late_delivery_risk' IN headers, integers['late_delivery_risk'], 0) AS late_delivery_risk,
    if('sales' IN headers, doubles['sales'], 0) AS sales,
    if('order item discount' IN headers, doubles['order item discount'], 0) AS order_item_discount,
    if('order item profit ratio' IN headers, doubles['order item profit ratio'], 0) AS order_item_profit_ratio
FROM faults
