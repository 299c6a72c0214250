WITH everything AS MATERIALIZED {{messages}}, good AS MATERIALIZED {{good_messages}}
SELECT 'raw_events' AS sink, count(*) AS shipments_covered, NULL::DOUBLE AS total_sales FROM everything
UNION ALL SELECT 'quarantine', count(reason), NULL FROM everything
UNION ALL SELECT 'shipments', count(*), coalesce(sum(sales), 0) FROM good
UNION ALL SELECT 'carrier_aggregations', count(*), coalesce(sum(sales), 0) FROM good
UNION ALL SELECT 'category_aggregations', count(*), coalesce(sum(sales), 0) FROM good
UNION ALL SELECT 'hourly_shipments', count(*), coalesce(sum(sales), 0) FROM good
UNION ALL SELECT 'shipment_stats', count(*), NULL FROM good
UNION ALL SELECT 'carrier_performance', count(shipping_mode), NULL FROM good
UNION ALL SELECT 'shipping_mode_stats', count(*), coalesce(sum(sales), 0) FROM good WHERE shipping_mode IS NOT NULL
UNION ALL SELECT 'category_analytics', count(*), coalesce(sum(sales), 0) FROM good WHERE category_name IS NOT NULL
UNION ALL SELECT 'city_stats', count(*), coalesce(sum(sales), 0) FROM good WHERE customer_city IS NOT NULL
UNION ALL SELECT 'route_analytics', count(*), coalesce(sum(sales), 0) FROM good
    WHERE customer_city IS NOT NULL AND order_city IS NOT NULL
UNION ALL SELECT 'delayed_shipments', count(shipment_id), NULL FROM good WHERE late_delivery_risk = 1
