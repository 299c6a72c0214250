SELECT
    file_name,
    line_no,
    integers['order item id'] AS order_item_id,
    integers['order id'] AS order_id,
    times['order date (dateorders)'] AS order_date,
    times['shipping date (dateorders)'] AS shipping_date,
    texts['type'] AS payment_type,
    texts['order status'] AS order_status,
    texts['delivery status'] AS delivery_status,
    try_cast(integers['days for shipment (scheduled)'] AS INTEGER) AS days_for_shipment_scheduled,
    try_cast(integers['days for shipping (real)'] AS INTEGER) AS days_for_shipping_real,
    try_cast(integers['late_delivery_risk'] AS INTEGER) AS late_delivery_risk,
    integers['customer id'] AS customer_id,
    integers['order customer id'] AS order_customer_id,
    texts['customer fname'] AS customer_fname,
    texts['customer lname'] AS customer_lname,
    texts['customer email'] AS customer_email,
    texts['customer password'] AS customer_password,
    texts['customer segment'] AS customer_segment,
    texts['customer street'] AS customer_street,
    texts['customer zipcode'] AS customer_zipcode,
    texts['customer city'] AS customer_city,
    texts['customer state'] AS customer_state,
    texts['customer country'] AS customer_country,
    doubles['latitude'] AS latitude,
    doubles['longitude'] AS longitude,
    texts['order city'] AS order_city,
    texts['order state'] AS order_state,
    texts['order country'] AS order_country,
    texts['order region'] AS order_region,
    texts['market'] AS market,
    try_cast(integers['order item quantity'] AS INTEGER) AS order_item_quantity,
    doubles['order item product price'] AS order_item_product_price,
    doubles['sales'] AS sales,
    doubles['order item discount rate'] AS order_item_discount_rate,
    doubles['order item discount'] AS order_item_discount,
    doubles['order item total'] AS order_item_total,
    doubles['sales per customer'] AS sales_per_customer,
    doubles['order item profit ratio'] AS order_item_profit_ratio,
    doubles['order profit per order'] AS order_profit_per_order,
    doubles['benefit per order'] AS benefit_per_order,
    integers['product card id'] AS product_card_id,
    integers['order item cardprod id'] AS order_item_cardprod_id,
    texts['product name'] AS product_name,
    texts['product description'] AS product_description,
    texts['product image'] AS product_image,
    doubles['product price'] AS product_price,
    try_cast(integers['product status'] AS INTEGER) AS product_status,
    integers['category id'] AS category_id,
    integers['product category id'] AS product_category_id,
    texts['category name'] AS category_name,
    integers['department id'] AS department_id,
    texts['department name'] AS department_name,
    texts['shipping mode'] AS shipping_mode
FROM {{export_values}}
WHERE surplus_cells <= 0 AND NOT is_header
