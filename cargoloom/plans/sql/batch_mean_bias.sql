WITH by_batch AS (
    SELECT carrier_name, count(*) AS batches, avg(avg_delivery_days) AS days, avg(late_rate) AS late_rate
    FROM {{batch_carriers}}
    GROUP BY carrier_name
), by_line AS (
    SELECT
        shipping_mode AS carrier_name,
        count(*) AS total_shipments,
        avg(days_for_shipping_real) AS days,
        100 * sum(late_delivery_risk) / count(*) AS late_rate
    FROM shipments
    GROUP BY shipping_mode
)
SELECT
    carrier_name, batches, total_shipments,
    by_batch.days AS days_by_batch, by_line.days AS days_by_line,
    by_batch.late_rate AS late_rate_by_batch, by_line.late_rate AS late_rate_by_line
FROM by_batch
JOIN by_line USING (carrier_name)
