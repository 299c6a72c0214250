-- The events of the accepted export lines without their time of publishing.
SELECT * EXCLUDE (file_name, line_no, line_text, reason, field_name), 'SHIPMENT_CREATED' AS event_type
FROM {{export_events}}
WHERE reason IS NULL
