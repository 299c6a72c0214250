WITH fields AS (
    SELECT column_name AS field_name, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE SELECT * EXCLUDE (record_id, inserted_at) FROM shipments)
), filled AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (record_id, inserted_at))::VARCHAR FROM shipments)
    ON COLUMNS(*) INTO NAME field_name VALUE cell
), judged AS (
    SELECT
        *,
        CASE WHEN NOT is_text THEN cell::DOUBLE END AS number,
        if(is_text, cell NOT IN ('nan', ''), isfinite(number)) AS is_real
    FROM fields
    LEFT JOIN filled USING (field_name)
)
SELECT
    field_name,
    (SELECT count(*) FROM shipments) - count(cell) AS null_rows,
    count(*) FILTER (NOT is_real) AS placeholder_rows,
    count(*) FILTER (is_real) AS real_rows,
    if(is_text, count(DISTINCT cell) FILTER (is_real), count(DISTINCT number) FILTER (is_real)) AS distinct_values,
    min(number) FILTER (is_real) AS min_value,
    max(number) FILTER (is_real) AS max_value,
    max(length(cell)::INTEGER) FILTER (is_real AND is_text) AS max_length
FROM judged
GROUP BY field_name, is_text
