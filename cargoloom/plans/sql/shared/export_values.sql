-- The data lines with maps from header to the cell as text, double, integer and time.
WITH aligned AS (
    SELECT *, list_transform(list_resize(cells, len(headers)), lambda cell: nullif(cell, '')) AS filled
    FROM {{export_cells}}
    WHERE is_data
), numeric AS (
    SELECT *, list_transform(filled, lambda cell: if(regexp_full_match(cell, '[+-]?\d+(\.\d+)?'), cell, NULL)) AS numbers
    FROM aligned
)
SELECT
    file_name, line_no, line_text, headers,
    len(cells) - len(headers) AS surplus_cells,
    cells = header_cells AS is_header,
    map(headers, filled) AS texts,
    map(headers, list_transform(numbers, lambda cell: if(isfinite(try_cast(cell AS DOUBLE)), cell::DOUBLE, NULL))) AS doubles,
    map(headers, list_transform(numbers, lambda cell: try_cast(split_part(cell, '.', 1) AS BIGINT))) AS integers,
    map(headers, list_transform(filled, lambda cell: if(
        regexp_full_match(cell, '\d\d?/\d\d?/\d{4} \d\d?:\d\d'), try_strptime(cell, '%m/%d/%Y %H:%M'), NULL
    ))) AS times
FROM numeric
