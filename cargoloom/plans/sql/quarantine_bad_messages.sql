SELECT topic, kafka_partition, kafka_offset, kafka_timestamp, reason, bad_fields, payload_bytes
FROM {{messages}}
WHERE reason IS NOT NULL
