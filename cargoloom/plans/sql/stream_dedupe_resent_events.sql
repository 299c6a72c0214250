SELECT topic, kafka_partition, kafka_offset, kafka_timestamp, shipment_id, product_name
FROM {{good_messages}}
WINDOW alike AS (
    PARTITION BY
        shipment_id, order_id, order_date, shipping_date, delivery_date, product_name, category_name, product_price,
        order_item_quantity, customer_fname, customer_lname, customer_city, customer_state, customer_country,
        shipping_mode, order_city, order_state, order_country, days_for_shipment_scheduled, days_for_shipping_real,
        delivery_status, late_delivery_risk, sales, order_item_discount, order_item_profit_ratio, event_type
    ORDER BY kafka_timestamp, topic, kafka_partition, kafka_offset
)
QUALIFY coalesce(kafka_timestamp > lag(kafka_timestamp) OVER alike + INTERVAL 24 HOUR, true)
