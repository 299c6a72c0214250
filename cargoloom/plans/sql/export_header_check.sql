WITH files AS (
    SELECT file_name, headers, count(*) FILTER (is_data) AS data_lines, [
        'category name', 'customer city', 'customer country', 'customer fname', 'customer lname', 'customer state',
        'days for shipment (scheduled)', 'days for shipping (real)', 'delivery status', 'late_delivery_risk',
        'order city', 'order country', 'order date (dateorders)', 'order id', 'order item discount',
        'order item profit ratio', 'order item quantity', 'order state', 'product name', 'product price', 'sales',
        'shipping date (dateorders)', 'shipping mode'
    ] AS needed
    FROM {{export_cells}}
    GROUP BY file_name, headers
)
SELECT
    file_name,
    len(headers)::INTEGER AS header_cells,
    coalesce(array_to_string(list_filter(needed, lambda name: name NOT IN headers), '|'), '') AS missing_headers,
    len(list_filter(headers, lambda name: name NOT IN needed))::INTEGER AS unused_cells,
    data_lines,
    missing_headers = '' AS is_complete
FROM files
