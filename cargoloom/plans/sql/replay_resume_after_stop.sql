SELECT
    file_name,
    count(line_no) AS data_lines,
    count(line_no) - count(reason) AS sent,
    count(reason) AS errors
FROM (SELECT DISTINCT file_name FROM export_lines)
LEFT JOIN {{export_events}} USING (file_name)
GROUP BY file_name
