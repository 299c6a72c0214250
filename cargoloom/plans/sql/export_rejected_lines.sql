SELECT file_name, line_no, reason, field_name, line_text FROM {{export_events}} WHERE reason IS NOT NULL
