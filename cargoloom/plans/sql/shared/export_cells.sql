-- Every export line with its cells and those of its file's header. A Latin-1 byte is its own code point.
WITH decoded AS (
    SELECT file_name, line_no, coalesce(array_to_string(
        list_transform(regexp_extract_all(hex(line_bytes), '..'), lambda code: chr(('0x' || code)::INTEGER)), ''
    ), '') AS line_text
    FROM export_lines
), split AS (
    SELECT *, if(line_text = '', [], list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
    )) AS cells
    FROM decoded
)
SELECT
    *,
    line_no > first(line_no) OVER file AND line_text != '' AS is_data,
    first(cells) OVER file AS header_cells,
    list_transform(first(cells) OVER file, lambda cell: lower(trim(cell, ' '))) AS headers
FROM split
WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
