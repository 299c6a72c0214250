-- The shipments with non-finite amounts as null and all times as plain UTC timestamps.
SELECT
    * REPLACE (
        CASE WHEN isfinite(sales) THEN sales END AS sales,
        CASE WHEN isfinite(product_price) THEN product_price END AS product_price,
        CASE WHEN isfinite(order_item_discount) THEN order_item_discount END AS order_item_discount,
        CASE WHEN isfinite(order_item_profit_ratio) THEN order_item_profit_ratio END AS order_item_profit_ratio,
        make_timestamp(epoch_us(inserted_at)) AS inserted_at
    ),
    CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
        THEN try_strptime(order_date, '%m/%d/%Y %H:%M') END AS ordered_at,
    CASE WHEN regexp_full_match(shipping_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
        THEN try_strptime(shipping_date, '%m/%d/%Y %H:%M') END AS shipped_at,
    CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
        THEN try_cast(event_timestamp AS TIMESTAMP) END AS event_at
FROM shipments
