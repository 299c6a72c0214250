WITH facts AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (
        PARTITION BY order_item_id
        ORDER BY
            days_for_shipping_real DESC NULLS LAST, delivery_status DESC NULLS LAST, sales DESC NULLS LAST,
            order_id DESC NULLS LAST, order_date DESC NULLS LAST, shipping_date DESC NULLS LAST,
            payment_type DESC NULLS LAST, order_status DESC NULLS LAST, days_for_shipment_scheduled DESC NULLS LAST,
            late_delivery_risk DESC NULLS LAST, customer_id DESC NULLS LAST, order_customer_id DESC NULLS LAST,
            customer_fname DESC NULLS LAST, customer_lname DESC NULLS LAST, customer_email DESC NULLS LAST,
            customer_password DESC NULLS LAST, customer_segment DESC NULLS LAST, customer_street DESC NULLS LAST,
            customer_zipcode DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST,
            customer_country DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
            order_city DESC NULLS LAST, order_state DESC NULLS LAST, order_country DESC NULLS LAST,
            order_region DESC NULLS LAST, market DESC NULLS LAST, order_item_quantity DESC NULLS LAST,
            order_item_product_price DESC NULLS LAST, order_item_discount_rate DESC NULLS LAST,
            order_item_discount DESC NULLS LAST, order_item_total DESC NULLS LAST, sales_per_customer DESC NULLS LAST,
            order_item_profit_ratio DESC NULLS LAST, order_profit_per_order DESC NULLS LAST,
            benefit_per_order DESC NULLS LAST, product_card_id DESC NULLS LAST, order_item_cardprod_id DESC NULLS LAST,
            product_name DESC NULLS LAST, product_description DESC NULLS LAST, product_image DESC NULLS LAST,
            product_price DESC NULLS LAST, product_status DESC NULLS LAST, category_id DESC NULLS LAST,
            product_category_id DESC NULLS LAST, category_name DESC NULLS LAST, department_id DESC NULLS LAST,
            department_name DESC NULLS LAST, shipping_mode DESC NULLS LAST
    ) = 1
), mentions AS (
    SELECT 'customer_lname' AS attribute, customer_id AS id, customer_lname AS value FROM facts
    UNION ALL SELECT 'customer_segment', customer_id, customer_segment FROM facts
    UNION ALL SELECT 'product_name', product_card_id, product_name FROM facts
    UNION ALL SELECT 'category_name', category_id, category_name FROM facts
    UNION ALL SELECT 'department_name', department_id, department_name FROM facts
), usual AS (
    SELECT attribute, id, value FROM mentions
    WHERE value IS NOT NULL
    GROUP BY attribute, id, value
    QUALIFY row_number() OVER (PARTITION BY attribute, id ORDER BY count(*) DESC, value) = 1
)
SELECT
    order_item_id, order_id, customer_id, product_card_id, category_id, department_id, sales,
    (SELECT value FROM usual WHERE attribute = 'customer_lname' AND id = customer_id) AS customer_lname,
    (SELECT value FROM usual WHERE attribute = 'customer_segment' AND id = customer_id) AS customer_segment,
    (SELECT value FROM usual WHERE attribute = 'product_name' AND id = product_card_id) AS product_name,
    (SELECT value FROM usual WHERE attribute = 'category_name' AND id = category_id) AS category_name,
    (SELECT value FROM usual WHERE attribute = 'department_name' AND id = department_id) AS department_name
FROM facts
