WITH verdicts AS (
    SELECT
        late_delivery_risk NOT IN (0, 1) AS risk_not_binary,
        delivery_status NOT IN ('Advance shipping', 'Shipping on time', 'Late delivery', 'Shipping canceled')
            AS unknown_status,
        shipping_mode NOT IN ('Standard Class', 'Second Class', 'First Class', 'Same Day') AS unknown_mode,
        (late_delivery_risk = 1)::INTEGER + (delivery_status = 'Late delivery')::INTEGER = 1 AS risk_status_mismatch,
        (late_delivery_risk = 1)::INTEGER + (days_for_shipping_real <= days_for_shipment_scheduled)::INTEGER = 2
            AS late_within_schedule,
        days_for_shipping_real < 0 AS negative_days,
        abs(sales - product_price * order_item_quantity) > 0.005 AS sales_mismatch,
        shipped_at < ordered_at AS shipped_before_ordered
    FROM {{stored}}
), counted AS (
    SELECT [count(COLUMNS(*)), count(*) - count(COLUMNS(*)), count(nullif(COLUMNS(*), false))] FROM verdicts
)
SELECT rule_name, counts[1] AS checked_rows, counts[2] AS skipped_rows, counts[3] AS violations
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME rule_name VALUE counts)
